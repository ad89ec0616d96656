"""Queries on the consumer groups of the primary cluster."""

from pyspark.sql import DataFrame, SparkSession

from keyweave.operators.offsets import (
    get_latest_commits,
    compute_consumer_lag,
    rewinds,
    resolve_start_offsets,
)
from keyweave.plans.fleet import Fleet, create_temp_job_folder
from keyweave.streaming.progress import get_offsets_table, start_offset_tracking
from keyweave.streaming.runner import CATCH_UP

PROGRESS_GROUP = "progress-reader"


def group_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured consumer group's starting offset per subscribed partition."""
    fleet = Fleet(spark, data_dir)
    commits_df = get_latest_commits(fleet.table("group_commits"))
    return resolve_start_offsets(
        fleet.table("consumer_groups"), commits_df, fleet.primary.read()
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer lag per group and partition, in offsets and in records."""
    fleet = Fleet(spark, data_dir)
    return compute_consumer_lag(
        get_latest_commits(fleet.table("group_commits")), fleet.primary.read()
    )


def group_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commits that rewound a group's offset, with the number of records to reprocess."""
    fleet = Fleet(spark, data_dir)
    return rewinds(fleet.table("group_commits"), fleet.primary.read())


def stream_consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics as one consumer group and return its committed (next-to-read) offsets."""
    folder = create_temp_job_folder(spark, "progress")
    records = Fleet(spark, data_dir).stream("topic_records")
    start_offset_tracking(records, PROGRESS_GROUP, folder, CATCH_UP).awaitTermination()
    return get_offsets_table(spark, folder).read()
