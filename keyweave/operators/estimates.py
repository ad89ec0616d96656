"""Job size estimation using bounded-memory sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from keyweave.functions.keys import is_sampled
from keyweave.functions.times import utc_date

# A theta sketch with 2**14 entries has a standard error of 0.8%.
_THETA_LOG_ENTRIES = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a per-key count error below 0.05% of all rows.
_TRACKED_KEYS = 6_000
# Number of tasks that pre-merge the per-partition sketches before the final merge.
_MERGE_TASKS = 256


def estimate_distinct_keys_by_day(records: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct key counts per topic and UTC day.

    A theta sketch retains the smallest hashes, so the estimate depends only on the set of keys and
    not on row order.
    """
    # Hash the keys first because the sketch would skip the empty key.
    sketch = theta_sketch_agg(xxhash64("key_bytes"), _THETA_LOG_ENTRIES)
    merged_sketch = theta_union_agg("sketch", _THETA_LOG_ENTRIES)
    cumulative_sketch = merged_sketch.over(
        Window.partitionBy("topic").orderBy("record_date")
    )
    return (
        _with_merge_task(records.filter(col("key_bytes").isNotNull()))
        .groupBy("topic", utc_date("record_ts").alias("record_date"), "merge_task")
        .agg(sketch.alias("sketch"))
        .groupBy("topic", "record_date")
        .agg(merged_sketch.alias("sketch"))
        .select(
            "topic",
            "record_date",
            theta_sketch_estimate("sketch").alias("day_keys"),
            theta_sketch_estimate(cumulative_sketch).alias("total_keys"),
        )
    )


def estimate_frequent_keys(keys: DataFrame, min_share: float) -> DataFrame:
    """Estimate which ``hot_key`` values account for at least ``min_share`` of rows per ``source``."""
    if not 1 / _TRACKED_KEYS < min_share <= 1:
        raise ValueError(
            f"share must lie above 1/{_TRACKED_KEYS} and at most at 1, not {min_share}"
        )
    sketch_size = lit(_TRACKED_KEYS)
    sketches = (
        _with_merge_task(keys)
        .groupBy("source", "merge_task")
        .agg(
            call_function("approx_top_k_accumulate", col("hot_key"), sketch_size).alias(
                "sketch"
            ),
            count("*").alias("records"),
        )
        .groupBy("source")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
                "sketch"
            ),
            F.sum("records").alias("source_records"),
        )
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), sketch_size)
    return sketches.select(
        "source",
        inline(estimates).alias("hot_key", "estimated_records"),
        "source_records",
    ).filter(col("estimated_records") >= min_share * col("source_records"))


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Sequence[int],
    count_name: str,
) -> DataFrame:
    """Return the approximate percentile and exact row count per key and ``percentile_rank``.

    Rank 100 is the exact maximum.
    """
    estimates = percentile_approx(
        value_column, [rank / 100 for rank in ranks], _PERCENTILE_ACCURACY
    )
    summary = df.groupBy(*keys).agg(
        estimates.alias("estimates"),
        F.max(value_column).alias("largest"),
        count("*").alias(count_name),
    )

    def build_percentile(index: int, rank: int) -> Column:
        value = col("largest") if rank == 100 else col("estimates")[index]
        return struct(lit(rank).alias("percentile_rank"), value.alias(value_column))

    percentiles = array(
        *(build_percentile(index, rank) for index, rank in enumerate(ranks))
    )
    return summary.filter(col(count_name) > 0).select(
        *keys, inline(percentiles), count_name
    )


def sample_by_foreign_key(log: DataFrame, fraction: float) -> DataFrame:
    """Return all rows for about ``fraction`` of the foreign keys, sampled by hashing the key text.

    Parents are sampled together with their children, so joining the sample gives correct results.
    """
    return log.filter(is_sampled("fk", fraction))


def _with_merge_task(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_task", spark_partition_id() % _MERGE_TASKS)
