"""Format and parse join result strings: ``lhs: (KEY,LEFT), rhs: (FK,RIGHT)``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, regexp_extract, substr, when

# Delimiters of the result string, in order. Consumers of the output topic depend on them.
RESULT_PREFIX = "lhs: ("
RESULT_SEPARATOR = "), rhs: ("
RESULT_SUFFIX = ")"

_AFTER_KEY_PATTERN = (
    rf"(?s)\A,(-?\d+)\Q{RESULT_SEPARATOR}\E(.*),(-?\d+)\Q{RESULT_SUFFIX}\E\z"
)


def render_result() -> Column:
    """Format ``record_key``, ``left_value``, ``fk`` and ``right_value`` as a result string."""
    child = _format_pair("record_key", "left_value")
    parent = _format_pair("fk", "right_value")
    return concat(
        lit(RESULT_PREFIX), child, lit(RESULT_SEPARATOR), parent, lit(RESULT_SUFFIX)
    )


def parse_result(key: Column, text: Column) -> dict[str, Column]:
    """Parse ``fk``, ``left_value`` and ``right_value`` from a result string; null if malformed.

    Keys may contain commas, parentheses or even an entire result string, so the key is stripped by
    its known length rather than matched with a regex.
    """
    prefix = concat(lit(RESULT_PREFIX), key)
    remainder = when(text.startswith(prefix), substr(text, length(prefix) + 1))
    left_value = regexp_extract(remainder, _AFTER_KEY_PATTERN, 1).try_cast("int")
    return {
        "fk": when(
            left_value.isNotNull(), regexp_extract(remainder, _AFTER_KEY_PATTERN, 2)
        ),
        "left_value": left_value,
        "right_value": regexp_extract(remainder, _AFTER_KEY_PATTERN, 3).try_cast("int"),
    }


def _format_pair(key_col: str, value_col: str) -> Column:
    return concat(col(key_col), lit(","), col(value_col).cast("string"))
