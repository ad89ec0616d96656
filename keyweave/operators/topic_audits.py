"""Data quality audits for raw topics. Duplicate rows count once, except in ``row_count``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from keyweave.functions.wire import decode_text
from keyweave.operators.ordering import with_lateness
from keyweave.operators.records import (
    PARTITION,
    RECORD_ID,
    count_records,
    build_record_rules,
)
from keyweave.operators.rules import passes_rules
from keyweave.operators.skew import broadcast_if_small


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report duplicate rows, offset gaps and out-of-order timestamps per partition."""
    row_counts = records.groupBy(*PARTITION).agg(count("*").alias("row_count"))
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    record_count = count("*")
    partition_stats = (
        with_lateness(records.select(*RECORD_ID, "record_ts"))
        .groupBy(*PARTITION)
        .agg(
            record_count.alias("record_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - record_count + 1).alias("missing_offsets"),
            count_if(col("lateness_us") > 0).alias("late_records"),
            F.max("lateness_us").alias("max_lateness_us"),
        )
    )
    return row_counts.join(partition_stats, list(PARTITION))


def find_strict_stop_offsets(
    records: DataFrame, child_topics: Sequence[str]
) -> DataFrame:
    """Report each partition's strict-mode stop offset and invalid, readable and blocked counts."""
    validated = records.select(
        *RECORD_ID, (~passes_rules(build_record_rules(child_topics))).alias("is_bad")
    )
    is_invalid = col("is_bad")
    offset = col("log_offset")
    stop_offset = col("stop_offset")
    stop_offsets = (
        validated.filter(is_invalid)
        .groupBy(*PARTITION)
        .agg(F.min(offset).alias("stop_offset"))
    )
    status_flags = {
        "bad_records": is_invalid,
        "readable_records": stop_offset.isNull() | (offset < stop_offset),
        "blocked_records": ~is_invalid & (offset > stop_offset),
    }
    classified = validated.join(
        broadcast_if_small(stop_offsets), list(PARTITION), "left"
    ).withColumns(status_flags)
    totals = (
        F.sum(when(col(flag), col("records")).otherwise(0)).alias(flag)
        for flag in status_flags
    )
    counts = count_records(classified, [*PARTITION, "stop_offset", *status_flags])
    return counts.groupBy(*PARTITION, "stop_offset").agg(*totals)


def find_multi_partition_keys(records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic and so have no ordering guarantee."""
    record_key = decode_text(col("key_bytes")).alias("record_key")
    partition_counts = (
        records.filter(col("key_bytes").isNotNull())
        .select(*RECORD_ID, record_key)
        .distinct()
        .groupBy(*PARTITION, "record_key")
        .agg(count("*").alias("records"))
    )
    count_desc_id_asc = struct(-col("records"), "partition_id")
    return (
        partition_counts.groupBy("topic", "record_key")
        .agg(
            count("*").alias("partition_count"),
            F.sum("records").alias("record_count"),
            min_by("partition_id", count_desc_id_asc).alias("main_partition_id"),
            (F.sum("records") - F.max("records")).alias("stray_records"),
        )
        .filter(col("partition_count") > 1)
    )


def reconcile_standby(primary: DataFrame, standby: DataFrame) -> DataFrame:
    """Count the standby's missing, surplus and not yet replicated records per partition.

    Both inputs use the same topic names. Replication assigns new offsets, so records are matched by
    content. The *tail* is all primary records after the last one that is also on the standby.
    """
    on_primary = col("on_primary")
    content_counts = (
        primary.withColumn("on_primary", lit(True))
        .unionByName(standby.withColumn("on_primary", lit(False)))
        .distinct()
        .groupBy(*PARTITION, "record_ts", "key_bytes", "value_bytes")
        .agg(
            count_if(on_primary).alias("originals"),
            count_if(~on_primary).alias("copies"),
            F.max(when(on_primary, col("log_offset"))).alias("last_offset"),
        )
    )
    primary_count = col("originals")
    standby_count = col("copies")
    totals = broadcast_if_small(
        content_counts.groupBy(*PARTITION).agg(
            F.sum(primary_count).alias("primary_records"),
            F.sum(standby_count).alias("standby_records"),
            F.sum(greatest(primary_count - standby_count, lit(0))).alias(
                "missing_records"
            ),
            F.sum(greatest(standby_count - primary_count, lit(0))).alias(
                "surplus_records"
            ),
            F.max(when(standby_count > 0, col("last_offset"))).alias("last_copied"),
        )
    )
    in_tail = col("last_copied").isNull() | (col("log_offset") > col("last_copied"))
    tail_counts = count_records(
        primary.join(totals, list(PARTITION)).filter(in_tail), PARTITION
    )
    return (
        totals.join(tail_counts, list(PARTITION), "left")
        .withColumn("tail_records", zeroifnull("records"))
        .drop("last_copied", "records")
    )
