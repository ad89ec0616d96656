"""Hash bucketing on a column to enable data skipping on reads.

Each write is partitioned into bucket directories by hash prefix, with the bucket count scaled to
its size, and its files are sorted by hash. Reads filter on literal hash values, so partition
pruning skips irrelevant buckets and Parquet statistics skip irrelevant pages.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from keyweave.operators.bitmaps import filter_probable_matches

BUCKET = "_bucket"
HASH = "_hash"
LAYOUT_SCHEMA = f"{HASH} bigint, {BUCKET} int"
# Keep Parquet pages small, since a lookup reads at least one full page of a file.
WRITE_OPTIONS = {"parquet.page.row.count.limit": 2048}

_ROWS_PER_BUCKET = 500_000
_HASH_BITS = 40
_MAX_BUCKET_BITS = 12
_MAX_PUSHED_RANGES = 128


def bucket_for_write(
    rows: DataFrame,
    key_column: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
) -> DataFrame:
    """Add hash and bucket columns and sort for writing by ``partition_by`` and ``BUCKET``."""
    bucket_bits = min(
        _MAX_BUCKET_BITS, math.ceil(math.log2(max(1, rows.count() / _ROWS_PER_BUCKET)))
    )
    # A leading 1 bit keeps bucket IDs distinct across writes with different bucket counts.
    bucket = (
        shiftright(_hash(key_column), _HASH_BITS - bucket_bits) + (1 << bucket_bits)
    ).cast("int")
    bucketed_df = rows.withColumns({HASH: _hash(key_column), BUCKET: bucket})
    if bucket_bits:
        bucketed_df = bucketed_df.hint("rebalance", *partition_by, BUCKET)
    return bucketed_df.sortWithinPartitions(*partition_by, BUCKET, HASH, *sort_by)


def prune_by_keys(
    rows: DataFrame, wanted: DataFrame, key_column: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return all stored rows matching ``wanted`` on its columns, with possible false positives.

    ``wanted`` must contain ``key_column`` and the ``partition_by`` columns. Regardless of its size,
    only one hash range per partition and finest-grained bucket is collected to the driver.
    """
    ranges_df = (
        wanted.withColumn(HASH, _hash(key_column))
        .groupBy(*partition_by, expr(_finest_bucket_sql(HASH)).alias("cell"))
        .agg(F.min(HASH).alias("low"), F.max(HASH).alias("high"))
    )
    ranges_by_partition = defaultdict(list)
    for hash_range in ranges_df.collect():
        ranges_by_partition[hash_range[: len(partition_by)]].append(hash_range)

    condition = lit(False)
    is_exact = set(wanted.columns) <= {key_column, *partition_by}
    for partition_values, ranges in ranges_by_partition.items():
        partition_filter = _build_hash_range_filter(ranges)
        for name, value in zip(partition_by, partition_values):
            partition_filter &= col(name) == value
        condition |= partition_filter
        is_exact &= len(ranges) <= _MAX_PUSHED_RANGES and all(
            r.low == r.high for r in ranges
        )
    return (
        rows.filter(condition)
        if is_exact
        else filter_probable_matches(rows.filter(condition), wanted)
    )


def _hash(column: str) -> Column:
    return shiftrightunsigned(xxhash64(column), 64 - _HASH_BITS)


def _build_hash_range_filter(ranges: Sequence[Row]) -> Column:
    """Build a predicate covering all hash ranges, coarsened as needed to limit expression size.

    The predicate depends only on the hash, so it keeps either all versions of a key or none.
    """
    if 2 * len(ranges) > 1 << _MAX_BUCKET_BITS:
        return lit(True)
    finest_buckets = {hash_range.cell for hash_range in ranges}
    buckets = {
        bucket >> shift
        for bucket in finest_buckets
        for shift in range(_MAX_BUCKET_BITS + 1)
    }
    if len(ranges) > _MAX_PUSHED_RANGES:
        hash_predicate = (
            f"{_finest_bucket_sql(HASH)} IN ({', '.join(map(str, finest_buckets))})"
        )
    else:
        hash_predicate = " OR ".join(
            f"{HASH} >= {hash_range.low} AND {HASH} <= {hash_range.high}"
            for hash_range in ranges
        )
    return expr(f"{BUCKET} IN ({', '.join(map(str, buckets))}) AND ({hash_predicate})")


def _finest_bucket_sql(hash_column: str) -> str:
    """Return the SQL expression for a hash's bucket ID at the finest granularity."""
    return f"shiftright({hash_column}, {_HASH_BITS - _MAX_BUCKET_BITS}) + {1 << _MAX_BUCKET_BITS}"
