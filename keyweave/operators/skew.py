"""Hot key detection and salted joins for skewed data.

These estimates only determine how work is partitioned. They never affect results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from keyweave.session import get_shuffle_partitions, get_slice_rows

# Upper limit on both the number of splits per hot key and the number of hot keys.
MAX_WAYS = 4096
# Splits are hash-partitioned across tasks, which only balances with many more splits than tasks.
MIN_WAYS = 64

BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024

LANE = "_lane"

_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class HotKeys:
    """Hot values of a set of key columns, identified by hash. Falsy when empty."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    estimated_rows: int = 0
    ways: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        """Predicate for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def lane(self, spread_by: str) -> Column:
        """Return a salt derived from the ``spread_by`` column for hot keys, or 0 for other keys."""
        salt = pmod(xxhash64(spread_by), lit(self.ways)).cast("int")
        return when(self.is_hot, salt).otherwise(0)


def compute_split_count(row_count: float, rows_per_slice: int) -> int:
    """Return the number of slices for ``row_count``, rounded up to a power of two and clamped."""
    return min(
        MAX_WAYS, 2 ** math.ceil(math.log2(max(MIN_WAYS, row_count / rows_per_slice)))
    )


def get_sample_fraction(spark: SparkSession) -> float:
    """Return a sample fraction that reliably detects any key with at least one slice of rows."""
    return min(1.0, _SAMPLES_PER_SLICE / get_slice_rows(spark))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which values of ``keys`` have too many rows for one task.

    This eagerly runs a small Spark job, so ``rows`` should be cheap to recompute.
    """
    fraction = get_sample_fraction(rows.sparkSession)
    return find_hot_keys_in_sample(rows.select(*keys).sample(fraction, seed=0), keys)


def find_hot_keys_in_sample(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys in an existing sample taken at the rate given by ``get_sample_fraction``."""
    row_count = count("*") / get_sample_fraction(sample.sparkSession)
    return find_hot_keys_by_cost(sample, keys, row_count, work=row_count)


def find_hot_keys_by_cost(
    sample: DataFrame, keys: Sequence[str], row_count: Column, work: Column
) -> HotKeys:
    """Find hot keys using aggregates that estimate each key's row count and cost (``work``).

    Cost is measured in rows. A key is hot if its cost reaches both the slice size and the average
    shuffle partition size. Splitting a cheaper key would not speed up the stage.
    """
    spark = sample.sparkSession
    slice_rows = get_slice_rows(spark)
    is_total = col("key_hash").isNull()
    top_costs = (
        sample.withColumn("key_hash", xxhash64(*keys))
        .rollup("key_hash")
        .agg(row_count.alias("rows"), work.alias("work"))
        .filter(col("work") >= slice_rows)
        .orderBy(is_total.desc(), desc("work"))
        .take(MAX_WAYS + 1)
    )
    if not top_costs:
        return HotKeys(tuple(keys))
    total, *candidates = top_costs
    avg_partition_rows = total.rows / min(MAX_WAYS, get_shuffle_partitions(spark))
    hot_keys = [key for key in candidates if key.work >= avg_partition_rows]
    return HotKeys(
        tuple(keys),
        hashes=tuple(key.key_hash for key in hot_keys),
        estimated_rows=int(sum(key.rows for key in hot_keys)),
        ways=compute_split_count(sum(key.work for key in hot_keys), slice_rows),
    )


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``hot_keys.keys``, salting the hot keys. ``right`` must be unique on the join key.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation, which is the usual case here. ``how`` is inner, left, left_semi or left_anti.
    """
    if not hot_keys:
        return left.join(right, list(hot_keys.keys), how)
    max_salt = when(hot_keys.is_hot, hot_keys.ways - 1).otherwise(0)
    replicated = right.withColumn(LANE, explode(sequence(lit(0), max_salt)))
    salted = left.withColumn(LANE, hot_keys.lane(spread_by))
    return salted.join(replicated, [*hot_keys.keys, LANE], how).drop(LANE)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Evaluate ``table`` and mark it for broadcast if it is small; otherwise return it unchanged.

    Intended for tables with one row per topic partition. These are aggregated from large inputs, so
    the optimizer overestimates their size and would shuffle all records by partition for the join.
    """
    head = table.limit(BROADCAST_MAX_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_MAX_ROWS or head.nbytes > BROADCAST_MAX_BYTES:
        return table
    return broadcast(table.sparkSession.createDataFrame(head, table.schema))
