"""Integer bitmaps stored as tables of 64-bit words, and a bounded Bloom filter built on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

WORDS_SCHEMA = "word_start bigint, word bigint"

# The Bloom filter has 2**28 bits, so at most 2**22 words (64 MB) regardless of the number of keys.
_FILTER_SLOT_BITS = 28

_FOUND = "_found"


def word_start(number: Column) -> Column:
    """Round ``number`` down to the start of its 64-bit word."""
    return number.bitwiseAND(~63)


def bit_mask(number: Column) -> Column:
    """Return a 64-bit word with only the bit for ``number`` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )


def pack_bitmaps(
    rows: DataFrame, number: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``number`` into one bitmap per key, as rows of ``word_start`` and ``word``."""
    grouped = rows.groupBy(*keys, word_start(number).alias("word_start"))
    return grouped.agg(bit_or(bit_mask(number)).alias("word"))


def anti_join_bitmaps(
    rows: DataFrame, number: Column, words: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose ``number`` is not set in ``words``, which may be a union of bitmaps."""
    merged = words.groupBy(*keys, "word_start").agg(bit_or("word").alias("word"))
    return (
        _flag_bitmap_matches(rows, number, merged, keys, _FOUND)
        .filter(~col(_FOUND))
        .drop(_FOUND)
    )


def flag_probable_matches(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """Flag every row that matches ``wanted`` on all of its columns, allowing false positives.

    Broadcasts a single-hash Bloom filter to avoid shuffling ``rows``. The false positive rate grows
    with the number of keys in ``wanted``, but the broadcast size stays bounded. Keys are compared
    by hash, so their types must match on both sides.
    """
    bit_index = shiftrightunsigned(xxhash64(*wanted.columns), 64 - _FILTER_SLOT_BITS)
    return _flag_bitmap_matches(
        rows, bit_index, broadcast(pack_bitmaps(wanted, bit_index)), (), name
    )


def filter_probable_matches(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return only the rows flagged by ``flag_probable_matches``."""
    return flag_probable_matches(rows, wanted, _FOUND).filter(_FOUND).drop(_FOUND)


def _flag_bitmap_matches(
    rows: DataFrame, number: Column, words: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    renamed = words.withColumnsRenamed({"word_start": "_word_start", "word": "_word"})
    is_set = coalesce("_word", lit(0)).bitwiseAND(bit_mask(number)) != 0
    return (
        rows.withColumn("_word_start", word_start(number))
        .join(renamed, [*keys, "_word_start"], "left")
        .select(*rows.columns, is_set.alias(name))
    )
