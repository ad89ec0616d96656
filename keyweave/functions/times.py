"""Time arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_from_unix_date, lit, unix_micros

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    truncated_quotient = call_function("div", dividend, lit(divisor))
    return truncated_quotient - (dividend % divisor < 0).cast("bigint")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)
