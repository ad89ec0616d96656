"""Column expressions shared by several operators."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
)

# In Java regexes, whitespace is the space and the five control characters from tab to CR.
WORD_PATTERN = r"\S+"


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input returns null."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("id"),
        shiftrightunsigned(F.hash("text"), 2).alias("version"),
    ).alias("document")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def exact_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction to avoid rounding errors on borderline pairs."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return ratio
