"""Deterministic ordering of records across partitions.

Offsets only order records within a partition, and producer timestamps can be out of order. The
*effective timestamp*, a partition's running maximum timestamp by offset, never decreases. Merging
on it preserves offset order within each partition and approximates send order across partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keyweave.files import materialize
from keyweave.functions.times import micros_between
from keyweave.operators.records import PARTITION, RECORD_ID
from keyweave.operators.skew import find_hot_keys
from keyweave.operators.timeline import Timeline, previous, running_count, running_max

ARRIVAL_ORDER = ("effective_ts", *RECORD_ID)


def with_effective_ts(records: DataFrame) -> DataFrame:
    """Deduplicate records and add ``effective_ts``, the partition's running maximum timestamp.

    The running maximum requires sorting by offset, which also makes duplicates adjacent, so one
    shuffle serves both steps. If duplicates are numerous enough to cause skew, they are dropped
    first.
    """
    if find_hot_keys(records, RECORD_ID):
        records = records.distinct()
    offset = col("log_offset")
    windowed = Timeline.in_blocks(records.sparkSession, PARTITION, offset).scan(
        records,
        effective_ts=running_max(col("record_ts")),
        offset_before=previous(offset),
    )
    return windowed.filter(~offset.eqNullSafe(col("offset_before"))).drop(
        "offset_before"
    )


def with_lateness(records: DataFrame) -> DataFrame:
    """Apply ``with_effective_ts`` and add ``lateness_us`` (``effective_ts - record_ts``)."""
    return with_effective_ts(records).withColumn(
        "lateness_us", micros_between("record_ts", "effective_ts")
    )


def assign_arrival_seq(records: DataFrame) -> DataFrame:
    """Return each record's ID, ``effective_ts`` and 1-based ``seq`` in arrival order."""
    timestamped = with_effective_ts(records.select(*RECORD_ID, "record_ts"))
    arrivals = materialize(timestamped.drop("record_ts"), "arrivals")
    return Timeline.few_keys(arrivals, [], ARRIVAL_ORDER).scan(
        arrivals, seq=running_count()
    )
