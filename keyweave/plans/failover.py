"""Queries for failover from the primary cluster to the standby."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyweave.files import create_scratch_folder
from keyweave.functions.wire import decode_int32
from keyweave.jobs.failover import FailoverConsumer, plan_failover
from keyweave.jobs.mirror import TopicMirror
from keyweave.operators.failover import (
    find_lost_records,
    matches_group,
    replay_on_standby,
    compute_replay_costs,
    classify_checkpoint_staleness,
    compute_sum_drift,
    translate_offsets,
    with_source_names,
)
from keyweave.operators.offsets import get_latest_commits
from keyweave.operators.records import in_topics
from keyweave.operators.topic_audits import reconcile_standby
from keyweave.operators.views import compute_view_drift, build_view_from_topics
from keyweave.plans.fleet import (
    DEPOTS,
    JOB_TOPICS,
    JOIN_GROUP,
    METERS,
    PRIMARY_CLUSTER,
    STANDBY_DEPOTS,
    STANDBY_UNITS,
    SUM_GROUP,
    TOTALS_TOPIC,
    UNITS,
    Fleet,
    create_temp_job_folder,
    create_temp_topic_folder,
    read_deduplicated_output,
)
from keyweave.sources.topics import Topic
from keyweave.streaming.consumer import Consumer
from keyweave.streaming.join_state import get_view_table
from keyweave.streaming.progress import (
    get_failover_positions_table,
    start_failover_positions,
)
from keyweave.streaming.runner import CATCH_UP


def mirror_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the job topics to an empty standby and return the resume point for each commit."""
    fleet = Fleet(spark, data_dir)
    standby_dir = create_scratch_folder(spark, "standby")
    checkpoint_log_dir = create_scratch_folder(spark, "checkpoints")
    mirror = TopicMirror(spark, PRIMARY_CLUSTER, standby_dir, checkpoint_log_dir)
    mirror.run(fleet.primary.read(), fleet.table("group_commits"), JOB_TOPICS)
    return mirror.resume_points()


def failover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the join group's translated offsets and each topic's start offset on the standby."""
    checkpoints = Fleet(spark, data_dir).table("mirror_checkpoints")
    output_dir = create_scratch_folder(spark, "failover")
    return plan_failover(checkpoints, PRIMARY_CLUSTER, JOIN_GROUP, output_dir)


def translate_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standby offsets for all consumer groups across all source clusters."""
    return translate_offsets(Fleet(spark, data_dir).table("mirror_checkpoints"))


def checkpoint_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check failover readiness by measuring how far translated offsets lag committed offsets."""
    fleet = Fleet(spark, data_dir)
    translated_offsets = translate_offsets(fleet.table("mirror_checkpoints"))
    return classify_checkpoint_staleness(
        get_latest_commits(fleet.table("group_commits")),
        translated_offsets,
        PRIMARY_CLUSTER,
    )


def failover_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standby records the join group would read, flagging those already consumed."""
    fleet = Fleet(spark, data_dir)
    return replay_on_standby(
        fleet.standby.read(), _get_translated_offsets(fleet, JOIN_GROUP)
    )


def failover_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit and depot records the join would miss on failover, so they can be resent."""
    fleet = Fleet(spark, data_dir)
    primary = fleet.primary.read(UNITS, DEPOTS)
    translated_offsets = _get_translated_offsets(fleet, JOIN_GROUP)
    return find_lost_records(
        primary, fleet.standby.read(), translated_offsets, PRIMARY_CLUSTER
    )


def failover_reread_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records each group would reprocess because a topic's partitions share a start offset."""
    fleet = Fleet(spark, data_dir)
    return compute_replay_costs(
        fleet.standby.read(), translate_offsets(fleet.table("mirror_checkpoints"))
    )


def failover_sum_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift in each meter's total from records replayed or lost in a sum job failover."""
    fleet = Fleet(spark, data_dir)
    translated_offsets = _get_translated_offsets(fleet, SUM_GROUP)
    primary = fleet.primary.read()
    standby = fleet.standby.read()
    return compute_sum_drift(
        primary, standby, translated_offsets, PRIMARY_CLUSTER, METERS
    )


def failover_join_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail over the join job to the standby, run it until caught up and return its view."""
    failover_consumer = _build_takeover(Fleet(spark, data_dir), JOIN_GROUP)
    failover_consumer.start_join(UNITS, DEPOTS).awaitTermination()
    return get_view_table(spark, failover_consumer.consumer.folder).read().drop("fk")


def failover_sum_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail over the sum job to the standby and return the totals it publishes there."""
    sink = create_temp_topic_folder(spark)
    failover_consumer = _build_takeover(Fleet(spark, data_dir), SUM_GROUP)
    failover_consumer.start_sum([METERS], Topic(sink, TOTALS_TOPIC)).awaitTermination()
    published = read_deduplicated_output(sink, TOTALS_TOPIC)
    total = decode_int32(col("value_bytes")).alias("total")
    return published.select("partition_id", "log_offset", "record_key", total)


def standby_view_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the primary view and a view rebuilt from the standby only."""
    fleet = Fleet(spark, data_dir)
    return compute_view_drift(
        primary=build_view_from_topics(fleet.primary.read(UNITS, DEPOTS), UNITS),
        standby=build_view_from_topics(
            fleet.standby.read(STANDBY_UNITS, STANDBY_DEPOTS), STANDBY_UNITS
        ),
    )


def mirror_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate standby records per partition of the jobs' input topics."""
    fleet = Fleet(spark, data_dir)
    mirrored_records = with_source_names(fleet.standby.read(), PRIMARY_CLUSTER).filter(
        in_topics(*JOB_TOPICS)
    )
    return reconcile_standby(fleet.primary.read(*JOB_TOPICS), mirrored_records)


def stream_failover_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the checkpoint log and return the stored failover positions."""
    folder = create_temp_job_folder(spark, "failover-positions")
    checkpoints = Fleet(spark, data_dir).stream("mirror_checkpoints")
    start_failover_positions(checkpoints, folder, CATCH_UP).awaitTermination()
    return get_failover_positions_table(spark, folder).read()


def _get_translated_offsets(fleet: Fleet, group: str) -> DataFrame:
    checkpoints = fleet.table("mirror_checkpoints")
    return translate_offsets(checkpoints.filter(matches_group(PRIMARY_CLUSTER, group)))


def _build_takeover(fleet: Fleet, group: str) -> FailoverConsumer:
    folder = create_temp_job_folder(fleet.spark, "takeover")
    return FailoverConsumer(
        Consumer(fleet.standby, group, folder, schedule=CATCH_UP),
        PRIMARY_CLUSTER,
        checkpoints=fleet.table("mirror_checkpoints"),
        records=fleet.primary.read(),
    )
