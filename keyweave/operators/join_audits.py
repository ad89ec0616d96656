"""Audits of join state, unmatched keys and cost. Each takes a log with ``seq`` and ``record_ts``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from keyweave.functions.keys import child_id
from keyweave.functions.times import MICROS_PER_DAY, micros_between, utc_date
from keyweave.operators.join import ForeignKeyJoin, find_hot_parents
from keyweave.operators.logs import (
    ENTRY_KEY,
    SEQ_ORDER,
    get_latest_entries,
    is_left,
    is_right,
    order_parents_first,
)
from keyweave.operators.skew import find_hot_keys, join_many_to_one
from keyweave.operators.timeline import Timeline, running_count
from keyweave.operators.upserts import first_by_key


def find_unmatched_entries(log: DataFrame) -> DataFrame:
    """Find orphaned children and childless parents, which the inner join excludes."""
    entries = get_latest_entries(log, record_count=count("*"), first_seq=F.min("seq"))
    children = entries.filter(is_left())
    parents = entries.filter(is_right())
    orphans = join_many_to_one(
        children, parents.select("fk"), find_hot_parents(log), "record_key", "left_anti"
    )
    childless = parents.join(
        log.filter(is_left()).select("fk").distinct(), "fk", "left_anti"
    )
    return orphans.unionByName(childless).select(
        "side", "record_key", "fk", "record_count", "first_seq", "record_value"
    )


def find_stale_children(log: DataFrame) -> DataFrame:
    """Find child keys whose id has since been reparented, and flag those present in the view."""
    children = log.filter(is_left()).withColumn("child_id", child_id("record_key"))
    keys = children.groupBy("record_key", "child_id", "fk").agg(
        F.max("seq").alias("last_seq")
    )
    current_fks = keys.groupBy("child_id").agg(
        max_by("fk", "last_seq").alias("current_fk")
    )
    hot_keys = find_hot_keys(children, ["child_id"])
    stale = join_many_to_one(keys, current_fks, hot_keys, "record_key").filter(
        "fk != current_fk"
    )

    parents = log.filter(is_right()).select("fk", lit(True).alias("in_view")).distinct()
    return join_many_to_one(
        stale, parents, find_hot_parents(log), "record_key", "left"
    ).select(
        "record_key",
        "child_id",
        col("fk").alias("stale_fk"),
        "current_fk",
        "last_seq",
        col("in_view").isNotNull().alias("in_view"),
    )


def compute_load_per_parent(log: DataFrame) -> DataFrame:
    """Count the child keys, input records and emitted rows per foreign key.

    Emitted rows are counted without being generated: a child appears in every fan-out of its parent
    except those that precede its first record.
    """
    per_parent = Timeline.per_key(log, ["fk"], order_parents_first())
    with_counts = per_parent.scan(log, parents_seen=running_count(is_right()))
    per_key = with_counts.groupBy(*ENTRY_KEY).agg(
        count("*").alias("records"),
        count_if(col("parents_seen") > 0).alias("matched"),
        F.min("parents_seen").alias("missed"),
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    child_count = count_if(is_left())
    parent_record_count = sum_if("records", is_right())
    return per_key.groupBy("fk").agg(
        child_count.alias("left_keys"),
        sum_if("records", is_left()).alias("left_records"),
        parent_record_count.alias("right_records"),
        sum_if("matched", is_left()).alias("left_emissions"),
        (child_count * parent_record_count - sum_if("missed", is_left())).alias(
            "right_emissions"
        ),
    )


def compute_join_latency(log: DataFrame) -> DataFrame:
    """Return when each child was first joined, its latency and how many values were never emitted."""
    first_parents = first_by_key(log.filter(is_right()), ENTRY_KEY, SEQ_ORDER).select(
        "fk", col("seq").alias("parent_seq"), col("record_ts").alias("parent_ts")
    )
    records = join_many_to_one(
        log.filter(is_left()),
        first_parents,
        find_hot_parents(log),
        spread_by="seq",
        how="left",
    )
    parent_seq = col("parent_seq")
    early_records = col("early_records")
    is_early = parent_seq.isNull() | (col("seq") < parent_seq)
    first_records = first_by_key(
        records, ENTRY_KEY, SEQ_ORDER, early_records=count_if(is_early)
    )

    is_joined, zero = parent_seq.isNotNull(), lit(0)
    wait_micros = when(early_records > 0, micros_between("record_ts", "parent_ts"))
    return first_records.select(
        "record_key",
        col("seq").alias("first_seq"),
        when(is_joined, greatest("seq", parent_seq)).alias("joined_seq"),
        when(is_joined, greatest(wait_micros, zero)).alias("wait_us"),
        greatest(early_records - is_joined.cast("int"), zero).alias("unseen_values"),
    )


def daily_state_growth(log: DataFrame) -> DataFrame:
    """Return the new and cumulative key counts per side and UTC day."""
    cumulative_window = Window.partitionBy("side").orderBy("seen_date")
    return (
        first_by_key(log, ENTRY_KEY, SEQ_ORDER)
        .groupBy("side", utc_date("record_ts").alias("seen_date"))
        .agg(count("*").alias("new_keys"))
        .withColumn("total_keys", F.sum("new_keys").over(cumulative_window))
    )


def expiry_impact(
    log: DataFrame, expiry_days: Sequence[int], now: datetime
) -> DataFrame:
    """For each TTL, count the children it would have evicted by ``now`` and the output rows lost."""

    def count_expired(
        df: DataFrame, age: Column, total_name: str, expired_name: str
    ) -> DataFrame:
        counts = (
            struct(
                lit(days).alias("expiry_days"),
                count("*").alias(total_name),
                count_if(age > days * MICROS_PER_DAY).alias(expired_name),
            )
            for days in expiry_days
        )
        return df.agg(array(*counts).alias("counts")).select(inline("counts"))

    children = get_latest_entries(log.filter(is_left()))
    fan_out = ForeignKeyJoin(log).fanned_out()
    key_counts = count_expired(
        children, micros_between("record_ts", lit(now)), "left_keys", "expired_keys"
    )
    row_counts = count_expired(
        fan_out, micros_between("left_ts", "right_ts"), "fan_out_rows", "lost_rows"
    )
    return key_counts.join(row_counts, "expiry_days")
