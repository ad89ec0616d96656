"""Batch queries on the join of units to depots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest

from keyweave.files import materialize
from keyweave.functions.results import render_result
from keyweave.operators.join import ForeignKeyJoin, get_latest_results
from keyweave.operators.logs import build_update_log, get_latest_entries
from keyweave.operators.lookups import resolve_lookups_as_of, union_requests
from keyweave.operators.views import VALUE_COLUMNS, compute_view_changes, view_history
from keyweave.plans.fleet import (
    LAST_WEEK,
    Fleet,
    create_temp_job_folder,
    build_load_filters,
)
from keyweave.streaming.merged_view import MergedView


def key_by_foreign_key(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Union unit and depot updates into one log, tagged with join side and foreign key."""
    fleet = Fleet(spark, data_dir)
    log = build_update_log(
        fleet.table("left_updates"), fleet.table("right_updates"), strict
    )
    return log.select("side", "seq", "record_key", "fk", "record_value")


def fk_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full join changelog, with each result as typed columns and as text."""
    log = Fleet(spark, data_dir).log().drop("record_ts")
    return ForeignKeyJoin(log).changelog().withColumn("result", render_result())


def enrich_with_latest_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each unit update with its depot's value as of the update's arrival."""
    joined_df = ForeignKeyJoin(
        Fleet(spark, data_dir).log().drop("record_ts")
    ).enriched()
    seq = col("left_seq").alias("seq")
    return joined_df.select(
        seq, "record_key", "fk", "left_value", "right_seq", "right_value"
    )


def fan_out_parent_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each depot update to its units, using their values as of that update."""
    joined_df = ForeignKeyJoin(
        Fleet(spark, data_dir).log().drop("record_ts")
    ).fanned_out()
    return joined_df.select(
        col("right_seq").alias("seq"), "record_key", "fk", "left_seq", *VALUE_COLUMNS
    )


def current_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest record and version count per key, partitioned by join side."""
    latest_df = get_latest_entries(
        Fleet(spark, data_dir).log(), version_count=count("*")
    )
    columns = ["side", "record_key", "fk", "seq", "record_value", "version_count"]
    return materialize(
        latest_df.select(columns), "current-tables", partition_by=["side"]
    )


def join_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest join result per unit, with the ``seq`` of the record that triggered it."""
    view = get_latest_results(Fleet(spark, data_dir).log())
    seq = greatest("left_seq", "right_seq").alias("seq")
    return view.select(
        "record_key", "fk", seq, *VALUE_COLUMNS, render_result().alias("result")
    )


def lookups_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time result of each logged lookup, or the reason it had no match."""
    fleet = Fleet(spark, data_dir)
    log = union_requests(fleet.log().drop("record_ts"), fleet.table("lookup_requests"))
    return resolve_lookups_as_of(log).drop("fk")


def join_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize an SCD Type 2 history of each unit's join result, skipping no-op updates."""
    changelog = ForeignKeyJoin(
        Fleet(spark, data_dir).log().drop("record_ts")
    ).changelog()
    return materialize(view_history(changelog), "view-history")


def join_view_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view rows inserted or updated in the last week."""
    return compute_view_changes(
        Fleet(spark, data_dir).log(), is_old=col("record_ts") < LAST_WEEK
    )


def incremental_view_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three loads into a stored view, tracking which inserted and last updated each row."""
    log = Fleet(spark, data_dir).log()
    view = MergedView(spark, create_temp_job_folder(spark, "merged-view"))
    for load_no, load_filter in enumerate(build_load_filters(), start=1):
        view.merge(log.filter(load_filter), load_no)
    return view.read().select(
        "record_key", "fk", *VALUE_COLUMNS, "inserted_load", "updated_load"
    )
