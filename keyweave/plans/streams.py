"""Streaming queries on the fleet's typed updates, run until all available input is processed."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from keyweave.files import create_scratch_folder
from keyweave.jobs.lookup import lookup_entries
from keyweave.operators.logs import build_update_log, validate_updates, build_left_log
from keyweave.plans.fleet import (
    LAST_WEEK,
    MIDPOINT,
    Fleet,
    create_temp_job_folder,
    build_load_filters,
)
from keyweave.streaming import joins
from keyweave.streaming.backlog import delivery_number
from keyweave.streaming.join_state import JoinState
from keyweave.streaming.merged_view import MergedView, start_merged_view
from keyweave.streaming.new_keys import get_new_keys_output, start_new_keys
from keyweave.streaming.replay import replay_in_runs
from keyweave.streaming.runner import CATCH_UP, JobFolder, Schedule
from keyweave.streaming.sums import get_totals_output, start_running_sum


def fk_join_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming join midway, resume from its checkpoint and return the full changelog."""
    inputs = _read_join_inputs(Fleet(spark, data_dir))
    in_first_run = _arrived_before(inputs, MIDPOINT)
    folder = _replay_log(inputs, [in_first_run, ~in_first_run], joins.start_join)
    return _with_delivery_number(
        joins.get_changelog_output(spark, folder).read(), folder, "run_no"
    )


def running_sum_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming sum midway, resume from its checkpoint and return all totals."""
    inputs = [Fleet(spark, data_dir).table("counter_updates")]
    in_first_run = _arrived_before(inputs, MIDPOINT)
    folder = create_temp_job_folder(spark, "sum")
    replay_in_runs(
        inputs,
        [in_first_run, ~in_first_run],
        lambda increments: start_running_sum(
            validate_updates(increments), folder, CATCH_UP
        ),
    )
    return _with_delivery_number(
        get_totals_output(spark, folder).read(), folder, "run_no"
    )


def stream_changelog_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join changelog for input delivered in periodic loads, out of ``seq`` order.

    Loads are split by producer timestamp, so a record can follow one with a higher ``seq``. It is
    still applied as the next upsert. ``delivery_no`` is the load that produced the output row.
    """
    folder = _replay_log(
        _read_join_inputs(Fleet(spark, data_dir)),
        build_load_filters(),
        joins.start_join,
    )
    return _with_delivery_number(
        joins.get_changelog_output(spark, folder).read(), folder, "delivery_no"
    )


def stream_view_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the newest load before the older ones and return the materialized view."""
    oldest_load, middle_load, newest_load = build_load_filters()
    inputs = _read_join_inputs(Fleet(spark, data_dir))
    folder = _replay_log(
        inputs, [newest_load, oldest_load, middle_load], start_merged_view
    )
    return MergedView(spark, folder).read().drop("inserted_load", "updated_load")


def stream_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of unit updates, keeping the first record per key."""
    folder = create_temp_job_folder(spark, "new-keys")
    left_log = build_left_log(Fleet(spark, data_dir).stream("left_updates"))
    start_new_keys(left_log, folder, CATCH_UP).awaitTermination()
    return get_new_keys_output(spark, folder).read().drop("batch_id")


def stream_join_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap join state from a batch snapshot, stream the last week and return its changelog."""
    fleet = Fleet(spark, data_dir)
    folder = create_temp_job_folder(spark, "join")
    in_snapshot = _arrived_before(_read_join_inputs(fleet), LAST_WEEK)
    JoinState(spark, folder).seed(fleet.log().filter(in_snapshot))
    joins.start_join(
        fleet.streaming_log().filter(~in_snapshot), folder, CATCH_UP
    ).awaitTermination()
    return joins.get_changelog_output(spark, folder).read().drop("batch_id")


def stream_join_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming join over all input, then export its checkpointed state."""
    folder = create_temp_job_folder(spark, "join")
    joins.start_join(
        Fleet(spark, data_dir).streaming_log(), folder, CATCH_UP
    ).awaitTermination()
    return JoinState(spark, folder).export(create_scratch_folder(spark, "state-export"))


def state_entry_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming join, then look up each requested child and its parent in saved state."""
    fleet = Fleet(spark, data_dir)
    folder = create_temp_job_folder(spark, "join")
    joins.start_join(fleet.streaming_log(), folder, CATCH_UP).awaitTermination()
    return lookup_entries(fleet.table("lookup_requests"), folder)


def stream_lookup_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses to streaming lookup requests while both inputs update the join state."""
    fleet = Fleet(spark, data_dir)
    folder = create_temp_job_folder(spark, "lookup-service")
    requests = fleet.stream("lookup_requests")
    joins.start_lookup_service(
        fleet.streaming_log(), requests, folder, CATCH_UP
    ).awaitTermination()
    return joins.get_lookup_output(spark, folder).read().drop("batch_id")


def stream_join_then_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot's value, unit count and sum of unit values from a streaming aggregation."""
    log = Fleet(spark, data_dir).streaming_log()
    folder = create_temp_job_folder(spark, "join-then-sum")
    joins.start_join_then_sum(log, folder, CATCH_UP).awaitTermination()
    return joins.read_joined_totals(spark, folder)


def stream_sum_then_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unit values as increments, join the running totals to depots and return the changelog."""
    log = Fleet(spark, data_dir).streaming_log()
    folder = create_temp_job_folder(spark, "sum-then-join")
    joins.start_sum_then_join(log, folder, CATCH_UP).awaitTermination()
    changelog = joins.get_changelog_output(spark, folder).read()
    total = col("left_value").alias("left_total")
    return changelog.select("seq", "side", "record_key", total, "right_value")


def _read_join_inputs(fleet: Fleet) -> list[DataFrame]:
    return [fleet.table("left_updates"), fleet.table("right_updates")]


def _arrived_before(inputs: Sequence[DataFrame], cutoff_ts: datetime) -> Column:
    """Build a filter for rows that arrived before the first row with ``record_ts >= cutoff_ts``."""
    since_cutoff_df = reduce(DataFrame.unionByName, inputs).filter(
        col("record_ts") >= cutoff_ts
    )
    cutoff_seq = since_cutoff_df.agg(F.min("seq")).first()[0]
    return lit(True) if cutoff_seq is None else col("seq") < cutoff_seq


def _replay_log(
    inputs: Sequence[DataFrame],
    run_filters: Sequence[Column],
    start: Callable[[DataFrame, JobFolder, Schedule], StreamingQuery],
) -> JobFolder:
    folder = create_temp_job_folder(inputs[0].sparkSession, "replayed-join")
    replay_in_runs(
        inputs,
        run_filters,
        lambda left, right: start(build_update_log(left, right), folder, CATCH_UP),
    )
    return folder


def _with_delivery_number(output: DataFrame, folder: JobFolder, name: str) -> DataFrame:
    return output.withColumn(name, delivery_number(output.sparkSession, folder)).drop(
        "batch_id"
    )
