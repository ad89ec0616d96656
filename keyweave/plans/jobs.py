"""Queries that run the jobs on the fleet topics until all available input is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyweave.files import create_scratch_folder
from keyweave.functions.results import render_result
from keyweave.functions.wire import decode_int32, decode_text
from keyweave.jobs.backfill import backfill_join
from keyweave.jobs.join import start_join_job
from keyweave.jobs.lookup import run_batch_lookup
from keyweave.jobs.publish import SEQ_HEADER, publish_updates
from keyweave.jobs.running_sum import start_sum_job
from keyweave.operators.failover import mirrored_topic_name
from keyweave.operators.join import get_latest_results
from keyweave.operators.offsets import EARLIEST, LATEST, get_latest_commits
from keyweave.operators.records import Topics
from keyweave.operators.views import build_view_from_published
from keyweave.plans.fleet import (
    DEPOTS,
    JOIN_GROUP,
    METERS,
    MIDPOINT,
    PRIMARY_CLUSTER,
    RESULTS_TOPIC,
    RETRIED_UNITS,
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
from keyweave.session import run_concurrently
from keyweave.sources.keyed_table import SEED_VERSION
from keyweave.sources.topic_folder import TopicFolder
from keyweave.sources.topics import RoutedTopics, StartPolicy, Topic, TopicStore
from keyweave.streaming.consumer import Consumer
from keyweave.streaming.join_state import get_view_table
from keyweave.streaming.runner import CATCH_UP

REPLAY_TOPICS = {
    "left_updates": "replay.units",
    "right_updates": "replay.depots",
    "counter_updates": "replay.meters",
}


def fk_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job on all input and return each published result with its triggering record ID."""
    return _read_join_results(_run_join_job(Fleet(spark, data_dir).primary))


def fk_join_topic_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join as in ``fk_join_job``, with primary, retry and mirrored topics sharing state."""
    fleet = Fleet(spark, data_dir)
    source = RoutedTopics(
        fleet.primary, {mirrored_topic_name(PRIMARY_CLUSTER, ""): fleet.standby}
    )
    left_topics = [UNITS, RETRIED_UNITS, STANDBY_UNITS]
    right_topics = [DEPOTS, STANDBY_DEPOTS]
    return _read_join_results(_run_join_job(source, left_topics, right_topics))


def view_from_join_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job and rebuild its view from the output topic only, as a consumer would."""
    return build_view_from_published(
        _run_join_job(Fleet(spark, data_dir).primary).read(RESULTS_TOPIC)
    )


def fk_join_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job without an output topic and return its materialized view."""
    folder = create_temp_job_folder(spark, "join-view")
    consumer = Consumer(
        Fleet(spark, data_dir).primary, JOIN_GROUP, folder, schedule=CATCH_UP
    )
    start_join_job(consumer, UNITS, DEPOTS).awaitTermination()
    return get_view_table(spark, folder).read().withColumn("result", render_result())


def fk_join_job_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job with empty state from its commits as of ``MIDPOINT`` and return its view.

    Partitions without a committed offset start at the log end offset as of that time.
    """
    fleet = Fleet(spark, data_dir)
    folder = create_temp_job_folder(spark, "join")
    start_policy = _build_midpoint_start_policy(fleet, JOIN_GROUP, LATEST)
    consumer = Consumer(fleet.primary, JOIN_GROUP, folder, start_policy, CATCH_UP)
    output_topic = Topic(create_temp_topic_folder(spark), RESULTS_TOPIC)
    start_join_job(consumer, UNITS, DEPOTS, output_topic).awaitTermination()
    return get_view_table(spark, folder).read()


def fk_join_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full join changelog by day in a single batch and return its control totals."""
    records = Fleet(spark, data_dir).primary.read()
    return backfill_join(
        records, UNITS, DEPOTS, create_scratch_folder(spark, "backfill")
    )


def running_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sum job from the earliest offsets and return the total published per input record."""
    return _run_sum_job(Fleet(spark, data_dir), StartPolicy())


def running_sum_job_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sum job with empty state from its commits as of ``MIDPOINT`` and return its totals.

    Partitions without a committed offset start at the earliest offset.
    """
    fleet = Fleet(spark, data_dir)
    return _run_sum_job(
        fleet, _build_midpoint_start_policy(fleet, SUM_GROUP, EARLIEST)
    ).drop("value_bytes")


def state_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the final view of the typed updates and serve all logged lookups from it."""
    fleet = Fleet(spark, data_dir)
    folder = create_temp_job_folder(spark, "lookup-view")
    get_view_table(spark, folder).upsert(get_latest_results(fleet.log()), SEED_VERSION)
    return run_batch_lookup(
        fleet.table("lookup_requests"), folder, create_scratch_folder(spark, "answers")
    )


def publish_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three typed update tables to topics and return the records written."""
    fleet = Fleet(spark, data_dir)
    sink = create_temp_topic_folder(spark)
    publish_tasks = (
        partial(publish_updates, fleet.table(table), Topic(sink, topic))
        for table, topic in REPLAY_TOPICS.items()
    )
    run_concurrently(spark, *publish_tasks)
    return sink.read(headers=SEQ_HEADER).select(
        "topic", "headers.seq", "partition_id", "log_offset", "key_bytes", "value_bytes"
    )


def _run_join_job(
    source: TopicStore, left: Topics = UNITS, right: Topics = DEPOTS
) -> TopicFolder:
    sink = create_temp_topic_folder(source.spark)
    folder = create_temp_job_folder(source.spark, "join")
    consumer = Consumer(source, JOIN_GROUP, folder, schedule=CATCH_UP)
    start_join_job(consumer, left, right, Topic(sink, RESULTS_TOPIC)).awaitTermination()
    return sink


def _read_join_results(sink: TopicFolder) -> DataFrame:
    published = read_deduplicated_output(sink, RESULTS_TOPIC)
    return published.withColumn("result", decode_text(col("value_bytes"))).drop(
        "value_bytes"
    )


def _run_sum_job(fleet: Fleet, start: StartPolicy) -> DataFrame:
    sink = create_temp_topic_folder(fleet.spark)
    folder = create_temp_job_folder(fleet.spark, "sum")
    consumer = Consumer(fleet.primary, SUM_GROUP, folder, start, CATCH_UP)
    start_sum_job(consumer, [METERS], Topic(sink, TOTALS_TOPIC)).awaitTermination()
    total = decode_int32(col("value_bytes")).alias("total")
    published = read_deduplicated_output(sink, TOTALS_TOPIC)
    return published.select(
        "partition_id", "log_offset", "record_key", total, "value_bytes"
    )


def _build_midpoint_start_policy(fleet: Fleet, group: str, reset: str) -> StartPolicy:
    commit_filter = (col("group_id") == group) & (col("committed_at") < MIDPOINT)
    committed_offsets = get_latest_commits(
        fleet.table("group_commits").filter(commit_filter)
    )
    return StartPolicy(reset, committed_offsets, at=MIDPOINT)
