"""Estimates, samples and forecasts for sizing the fleet's jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from keyweave.operators.estimates import (
    estimate_distinct_keys_by_day,
    estimate_frequent_keys,
    estimate_percentiles,
    sample_by_foreign_key,
)
from keyweave.operators.idle_keys import score_idle_keys
from keyweave.operators.logs import is_left
from keyweave.operators.ordering import with_lateness
from keyweave.operators.records import RECORD_ID
from keyweave.operators.traffic import forecast_week
from keyweave.plans.fleet import LAST_WEEK, Fleet

# A key with 1% of a source's rows overloads a worker; one below 0.5% does not. Use the midpoint.
HOT_SHARE = 0.0075
TRIAL_FRACTION = 0.1


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts per topic."""
    return estimate_distinct_keys_by_day(Fleet(spark, data_dir).primary.read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate hot keys among each join side's foreign keys and the meter keys."""
    fleet = Fleet(spark, data_dir)
    join_keys = fleet.log().select(when(is_left(), "left").otherwise("right"), "fk")
    counter_keys = fleet.increments().select(lit("counter"), "record_key")
    return estimate_frequent_keys(
        join_keys.union(counter_keys).toDF("source", "hot_key"), HOT_SHARE
    )


def approx_fan_out_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of units per depot, i.e. the fan-out of a new depot update."""
    keys = Fleet(spark, data_dir).children().select("fk", "record_key").distinct()
    fan_out_df = keys.groupBy("fk").agg(count("*").alias("fan_out"))
    return estimate_percentiles(
        fan_out_df, [], "fan_out", ranks=(50, 90, 99, 100), count_name="fk_count"
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-topic percentiles of late records' lag behind their partition's stream time."""
    timestamps_df = (
        Fleet(spark, data_dir).primary.read().select(*RECORD_ID, "record_ts")
    )
    late_df = with_lateness(timestamps_df).filter(col("lateness_us") > 0)
    return estimate_percentiles(
        late_df, ["topic"], "lateness_us", (50, 90, 99), count_name="late_records"
    )


def sample_join_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample both join inputs for the same 10% of depots, so a trial run gives exact results."""
    sample = sample_by_foreign_key(Fleet(spark, data_dir).log(), TRIAL_FRACTION)
    return sample.select("side", "seq", "record_key", "fk", "record_value")


def idle_key_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit key's predicted idle probability and actual outcome for the last week."""
    return score_idle_keys(
        Fleet(spark, data_dir).children(), LAST_WEEK, timedelta(days=7)
    )


def topic_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly traffic per topic from prior weeks, alongside actuals."""
    return forecast_week(Fleet(spark, data_dir).primary.read(), LAST_WEEK)
