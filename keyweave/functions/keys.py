"""Column expressions for record keys. A child key has the form ``ID:FK``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)

SEPARATOR = ":"

_SECOND_FIELD_PATTERN = f"{SEPARATOR}[^{SEPARATOR}]"


def has_foreign_key(key: Column) -> Column:
    """Return whether a child key has a second field, which holds the foreign key.

    Trailing empty fields are ignored, so ``a``, ``a:`` and ``a::`` have no foreign key, while
    the foreign key of ``a::c`` is the empty string.
    """
    # The regex alone is sufficient, but the cheap checks short-circuit it for almost every key.
    return key.contains(SEPARATOR) & (
        ~key.endswith(SEPARATOR) | key.rlike(_SECOND_FIELD_PATTERN)
    )


def extract_foreign_key(key: Column) -> Column:
    """Extract the foreign key from a child key that is known to have one."""
    fk = substring_index(substring_index(key, SEPARATOR, 2), SEPARATOR, -1)
    # A non-nullable column avoids parsing the key again for the null check before each join.
    return coalesce(fk, lit(""))


def foreign_key(key: Column) -> Column:
    """Return the foreign key of a child key, or null if it has none."""
    return when(has_foreign_key(key), extract_foreign_key(key))


def child_id(key: Column | str) -> Column:
    """Return the first field of a child key, which identifies the child regardless of parent."""
    return substring_index(key, SEPARATOR, 1)


def is_sampled(key: Column | str, fraction: float) -> Column:
    """Return true for about ``fraction`` of all keys, sampled deterministically by hash."""
    return shiftrightunsigned(xxhash64(key), 32) < fraction * 2**32
