"""Consumer group failover to a standby cluster.

Topics are mirrored to the standby as ``CLUSTER.TOPIC``, with independent offsets. The replicator
logs *checkpoints*, each of which maps a group's upstream offset to a downstream offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    substr,
    when,
    zeroifnull,
)

from keyweave.files import materialize
from keyweave.operators.offsets import (
    GROUP_PARTITION,
    build_offset_range_filter,
    with_backlog,
)
from keyweave.operators.records import (
    PARTITION,
    RECORD_COLUMNS,
    decode_records,
    in_topics,
)
from keyweave.operators.skew import broadcast_if_small, find_hot_keys, join_many_to_one
from keyweave.operators.timeline import Timeline, running_count
from keyweave.operators.upserts import latest_by_key

GROUP_TOPIC = ("source_cluster", "group_id", "topic")
CHECKPOINT_KEY = (*GROUP_TOPIC, "partition_id")


def mirrored_topic_name(cluster: str, topic: str) -> str:
    """Return the standby's name for a topic mirrored from ``cluster``."""
    return f"{cluster}.{topic}"


def with_source_names(df: DataFrame, cluster: str) -> DataFrame:
    """Filter to topics mirrored from ``cluster`` and strip the cluster prefix from their names."""
    prefix = mirrored_topic_name(cluster, "")
    mirrored = df.filter(col("topic").startswith(prefix))
    return mirrored.withColumn("topic", substr("topic", lit(len(prefix) + 1)))


def matches_group(cluster: str, group: str) -> Column:
    """Return a predicate for one group's checkpoints. Group names are scoped to their cluster."""
    return (col("source_cluster") == cluster) & (col("group_id") == group)


def translate_offsets(checkpoints: DataFrame) -> DataFrame:
    """Return each group's latest checkpoint per partition (not the highest: groups can rewind)."""
    log = checkpoints.select(
        *CHECKPOINT_KEY, "seq", "upstream_offset", "downstream_offset"
    )
    return latest_by_key(log, CHECKPOINT_KEY, ["seq"])


def failover_positions(translated: DataFrame) -> DataFrame:
    """Return each group's restart offset per topic, taking the minimum so nothing is skipped."""
    return translated.groupBy(*GROUP_TOPIC).agg(
        F.min("downstream_offset").alias("start_offset"),
        count("*").alias("partition_count"),
    )


def upstream_commits(translated: DataFrame, cluster: str) -> DataFrame:
    """Convert translated offsets to the corresponding committed offsets on ``cluster``."""
    checkpoints = with_source_names(
        translated.filter(col("source_cluster") == cluster), cluster
    )
    return checkpoints.select(
        *GROUP_PARTITION, col("upstream_offset").alias("committed_offset")
    )


def classify_checkpoint_staleness(
    committed: DataFrame, translated: DataFrame, cluster: str
) -> DataFrame:
    """Classify each commit's checkpoint on ``cluster`` as current, behind, ahead or missing."""
    checkpointed = upstream_commits(translated, cluster).withColumnRenamed(
        "committed_offset", "upstream_offset"
    )
    gap = col("committed_offset") - col("upstream_offset")
    status = when(gap == 0, "current").when(gap > 0, "behind").when(gap < 0, "ahead")
    return committed.join(checkpointed, list(GROUP_PARTITION), "left").withColumns(
        {"offset_gap": gap, "status": status.otherwise("missing")}
    )


def replay_on_standby(standby: DataFrame, translated: DataFrame) -> DataFrame:
    """Return the records that one group consumes after failover.

    ``reread`` flags records it had already consumed; it is null in partitions without a checkpoint.
    """
    checkpoints = broadcast_if_small(translated)
    start_offsets = broadcast_if_small(
        failover_positions(checkpoints).select("topic", "start_offset")
    )
    offset = col("log_offset")
    return (
        standby.filter(build_offset_range_filter(start_offsets, start="start_offset"))
        .join(start_offsets, "topic")
        .filter(offset >= col("start_offset"))
        .join(checkpoints, list(PARTITION), "left")
        .select(*RECORD_COLUMNS, (offset < col("downstream_offset")).alias("reread"))
        .distinct()
    )


def find_lost_records(
    primary: DataFrame, standby: DataFrame, translated: DataFrame, cluster: str
) -> DataFrame:
    """Return the records in ``primary`` that one group never consumes if it fails over.

    These are past the group's checkpoint and have no replica among the records it replays from the
    same standby partition. Replicas are matched on timestamp, key and value. Resent records share
    those fields, so duplicates are matched one-to-one in offset order and any excess is lost.
    """
    content = struct(*PARTITION, "record_ts", "key_bytes", "value_bytes").alias(
        "content"
    )
    offset = col("log_offset")
    committed_offsets = broadcast_if_small(upstream_commits(translated, cluster))
    start_offsets = broadcast_if_small(
        failover_positions(translated).select("topic", "start_offset")
    )
    primary_records = primary.join(committed_offsets, list(PARTITION), "left").select(
        content,
        offset,
        (offset >= coalesce("committed_offset", offset)).alias("unread"),
    )
    replica_counts = (
        with_source_names(standby.join(start_offsets, "topic"), cluster)
        .select(content, offset, (offset >= col("start_offset")).alias("replayed"))
        .distinct()
        .groupBy("content")
        .agg(count("*").alias("copies"), count_if("replayed").alias("replayed_copies"))
    )
    hot_keys = find_hot_keys(primary_records, ["content"])
    numbered = Timeline.splitting(hot_keys, primary_records, [offset]).scan(
        primary_records.distinct(),
        number=running_count(),
        unread_number=running_count(col("unread")),
    )
    is_unreplicated = col("number") > zeroifnull("copies")
    is_skipped = col("unread_number") > zeroifnull("replayed_copies")
    return (
        join_many_to_one(
            numbered.filter("unread"), replica_counts, hot_keys, "log_offset", "left"
        )
        .filter(is_unreplicated | is_skipped)
        .select("content.*", offset)
        .select(*RECORD_COLUMNS)
    )


def compute_replay_costs(standby: DataFrame, translated: DataFrame) -> DataFrame:
    """Count the reprocessed and new records after a failover, per group and topic."""
    positions = materialize(
        translated.join(failover_positions(translated), list(GROUP_TOPIC)), "positions"
    )
    offsets = positions.select(
        "*",
        posexplode(array("start_offset", "downstream_offset")).alias(
            "mark", "log_offset"
        ),
    )

    def sum_backlog(offset_index: int) -> Column:
        return F.sum(when(col("mark") == offset_index, col("unread_records")))

    start_backlog = sum_backlog(0)
    checkpoint_backlog = sum_backlog(1)
    return (
        with_backlog(offsets, standby, spread_by="group_id")
        .groupBy(*GROUP_TOPIC, "partition_count", "start_offset")
        .agg(
            (start_backlog - checkpoint_backlog).alias("reread_records"),
            checkpoint_backlog.alias("new_records"),
        )
    )


def compute_sum_drift(
    primary: DataFrame,
    standby: DataFrame,
    translated: DataFrame,
    cluster: str,
    topic: str,
) -> DataFrame:
    """Compare each key's total in ``topic`` with the total one group computes after failover.

    The group keeps its sums up to its checkpoints and adds the standby records from the failover
    position onward, or all of them if it has no checkpoint.
    """
    is_mirrored = in_topics(mirrored_topic_name(cluster, topic))
    checkpoints = broadcast_if_small(translated.filter(is_mirrored))
    start_offset = checkpoints.agg(F.min("downstream_offset")).first()[0]
    committed_offsets = broadcast_if_small(
        upstream_commits(checkpoints, cluster).drop("group_id")
    )
    offset = col("log_offset")

    primary_records = primary.filter(in_topics(topic)).join(
        committed_offsets, list(PARTITION), "left"
    )
    was_consumed = offset < col("committed_offset")
    primary_records = primary_records.select(
        *RECORD_COLUMNS, was_consumed.alias("read")
    )
    replayed = standby.filter(
        is_mirrored if start_offset is None else is_mirrored & (offset >= start_offset)
    )
    records = primary_records.unionByName(
        replayed.withColumn("read", lit(True))
    ).distinct()

    def sum_values_if(condition: Column) -> Column:
        return F.sum(when(condition, col("record_value")).otherwise(0))

    return (
        decode_records(records)
        .groupBy("record_key")
        .agg(
            sum_values_if(in_topics(topic)).alias("primary_total"),
            sum_values_if(col("read")).alias("failover_total"),
        )
        .withColumn("drift", col("failover_total") - col("primary_total"))
    )
