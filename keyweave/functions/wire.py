"""The wire format of topic records: UTF-8 text and four-byte big-endian signed integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    length,
    lpad,
    make_valid_utf8,
    shiftleft,
    shiftright,
    unhex,
    when,
)

INT32_BYTES = 4


def wrap_int32(number: Column) -> Column:
    """Truncate an integer to a signed 32-bit value, wrapping on overflow."""
    return shiftright(shiftleft(number.cast("bigint"), 32), 32).cast("int")


def decode_text(data: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def encode_text(text: Column) -> Column:
    """Encode a string as UTF-8 bytes."""
    return text.cast("binary")


def decode_int32(data: Column) -> Column:
    """Decode four big-endian bytes as a signed integer; return null for any other length."""
    unsigned = conv(F.hex(data), 16, 10)
    return when(length(data) == INT32_BYTES, wrap_int32(unsigned))


def encode_int32(number: Column) -> Column:
    """Encode an integer as four big-endian bytes in two's complement."""
    unsigned = number.cast("bigint").bitwiseAND(0xFFFFFFFF)
    return unhex(lpad(F.hex(unsigned), 2 * INT32_BYTES, "0"))
