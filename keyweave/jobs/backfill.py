"""Backfill job: run the join over the retained records of the given topics in a single batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from keyweave.files import materialize
from keyweave.functions.times import utc_date
from keyweave.operators.join import ForeignKeyJoin
from keyweave.operators.logs import combine_join_topics, build_log_from_records
from keyweave.operators.ordering import ARRIVAL_ORDER
from keyweave.operators.records import (
    Topics,
    in_topics,
    normalize_topics,
    with_rejection_reason,
)
from keyweave.session import run_concurrently
from keyweave.sources.outputs import RunTable
from keyweave.sources.tables import RECORDS_SCHEMA


def backfilled_changelog(spark: SparkSession, output_dir: str) -> RunTable:
    """Return the table of emissions and their trigger records, partitioned by UTC record date."""
    schema = (
        "topic string, partition_id bigint, log_offset bigint, record_ts timestamp,"
        " effective_ts timestamp, side string, record_key string, fk string, left_value int,"
        " right_value int, record_date date"
    )
    return RunTable(
        spark, f"{output_dir}/changelog", schema, partition_by="record_date"
    )


def backfill_quarantine(spark: SparkSession, output_dir: str) -> RunTable:
    """Return the table of records rejected by the last backfill, each with a ``reason``."""
    return RunTable(
        spark, f"{output_dir}/quarantine", f"{RECORDS_SCHEMA}, reason string"
    )


def backfill_totals(spark: SparkSession, output_dir: str) -> RunTable:
    """Return the table of control totals for the full changelog, per trigger topic and date."""
    schema = (
        "topic string, record_date date, emission_count bigint, key_count bigint, left_sum bigint,"
        " right_sum bigint"
    )
    return RunTable(spark, f"{output_dir}/totals", schema)


def backfill_join(
    records: DataFrame, left: Topics, right: Topics, output_dir: str
) -> DataFrame:
    """Write the changelog, quarantine and control totals tables, and return the totals.

    A rerun overwrites only the date partitions it has emissions for. Other partitions are
    preserved, such as those whose source records are past retention.
    """
    spark = records.sparkSession
    records = records.filter(in_topics(*combine_join_topics(left, right)))
    changelog = backfilled_changelog(spark, output_dir)

    def write_changelog() -> None:
        log = materialize(build_log_from_records(records, left), "join-input")
        emissions = ForeignKeyJoin(log, ARRIVAL_ORDER).changelog()
        dated_emissions = emissions.withColumn("record_date", utc_date("record_ts"))
        changelog.replace(dated_emissions.hint("rebalance", "record_date"))

    def write_quarantine() -> None:
        rejected_records = with_rejection_reason(
            records, normalize_topics(left)
        ).filter(col("reason").isNotNull())
        backfill_quarantine(spark, output_dir).replace(rejected_records.distinct())

    run_concurrently(spark, write_changelog, write_quarantine)
    totals = (
        changelog.read()
        .groupBy("topic", "record_date")
        .agg(
            count("*").alias("emission_count"),
            count_distinct("record_key").alias("key_count"),
            F.sum("left_value").alias("left_sum"),
            F.sum("right_value").alias("right_sum"),
        )
    )
    return backfill_totals(spark, output_dir).replace(totals)
