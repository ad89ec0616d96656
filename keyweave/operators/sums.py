"""Running totals of increments per key and of current child values per parent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from keyweave.functions.wire import wrap_int32
from keyweave.operators.join import find_hot_parents
from keyweave.operators.logs import SEQ_ORDER, LogTimelines
from keyweave.operators.timeline import Timeline, previous, running_count, running_sum


def running_totals(
    increments: DataFrame, order: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Add the running total of ``record_value`` per ``record_key``.

    ``true_total`` is exact. ``total`` wraps around like a 32-bit counter and is the value the sum
    job publishes.
    """
    timeline = Timeline.per_key(increments, ["record_key"], order)
    totals = timeline.scan(increments, true_total=running_sum(col("record_value")))
    return totals.withColumn("total", wrap_int32(col("true_total")))


def overflow_audit(increments: DataFrame) -> DataFrame:
    """Report each key's exact and 32-bit totals, overflow count and first overflow ``seq``."""
    value = col("record_value").cast("bigint")
    is_overflow = wrap_int32(col("true_total") - value) + value != col("total")
    return (
        running_totals(increments)
        .groupBy("record_key")
        .agg(
            count("*").alias("record_count"),
            wrap_int32(F.sum(value)).alias("total"),
            F.sum(value).alias("true_total"),
            count_if(is_overflow).alias("overflow_count"),
            F.min(when(is_overflow, col("seq"))).alias("first_overflow_seq"),
        )
    )


def running_parent_totals(
    children: DataFrame, order: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Add the parent's running ``child_count`` and ``left_total`` to each child changelog row.

    An upsert changes the total by the difference between the new and previous values.
    """
    timelines = LogTimelines(children, order, find_hot_parents(children))
    value = col("record_value").cast("bigint")
    previous_value = col("replaced_value")
    versions = timelines.per_child.scan(timelines.rows, replaced_value=previous(value))
    return timelines.per_parent.scan(
        versions,
        child_count=running_count(previous_value.isNull()),
        left_total=running_sum(value - coalesce(previous_value, lit(0))),
    ).drop("replaced_value")


def audit_resend_inflation(increments: DataFrame) -> DataFrame:
    """Report the counted and intended totals of keys affected by producer retries.

    Upserts are idempotent, but a resent increment is double-counted. A resend has the same key,
    value and timestamp as the original.
    """
    value = col("record_value").cast("bigint")
    send_count = col("copies")
    return (
        increments.groupBy("record_key", "record_value", "record_ts")
        .agg(count("*").alias("copies"))
        .groupBy("record_key")
        .agg(
            F.sum(send_count - 1).alias("resent_records"),
            F.sum(value * send_count).alias("counted_total"),
            F.sum(value).alias("intended_total"),
        )
        .filter(col("resent_records") > 0)
    )
