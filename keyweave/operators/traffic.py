"""Hourly traffic forecasts per topic, based on daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from keyweave.files import materialize
from keyweave.functions.times import MICROS_PER_HOUR, floor_div, micros_between
from keyweave.operators.records import count_records

HOURS_PER_WEEK = 168

# All history is used, but daily weights decay exponentially with this half-life.
_HALF_LIFE_DAYS = 28
# Daily weights ramp up until a topic reaches this cumulative share of its records. Otherwise, a few
# outliers with old timestamps would add weeks of apparent zero traffic.
_RAMP_SHARE = 0.02


def forecast_week(records: DataFrame, now: datetime) -> DataFrame:
    """Forecast hourly record counts over the next 168 hours for each topic seen before ``now``.

    The model is a Poisson regression on weekday and hour of day, fitted on all history with recent
    days weighted higher. It has a closed-form solution: the weekday's weighted mean volume times
    the hour's share of daily traffic. ``actual_records`` is the observed count, included for
    evaluation; it never affects ``forecast_records``.
    """
    hour_no = floor_div(micros_between(lit(now), "record_ts"), MICROS_PER_HOUR)
    counts = count_records(records.withColumn("hour_no", hour_no), ["topic", "hour_no"])
    hourly = materialize(counts, "hourly-traffic")
    history = _with_calendar_columns(hourly.filter(col("hour_no") < 0))
    daily_counts = _compute_weighted_daily_counts(history)

    horizon = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("hour_no")
    return (
        _with_calendar_columns(
            history.select("topic").distinct().select("topic", horizon)
        )
        .join(_compute_weekday_volumes(daily_counts), ["topic", "weekday"], "left")
        .join(
            _compute_hourly_shares(history, daily_counts),
            ["topic", "hour_of_day"],
            "left",
        )
        .join(hourly, ["topic", "hour_no"], "left")
        .select(
            "topic",
            "hour_no",
            coalesce("records", lit(0)).alias("actual_records"),
            coalesce(col("volume") * col("share"), lit(0.0)).alias("forecast_records"),
        )
    )


def _with_calendar_columns(hours: DataFrame) -> DataFrame:
    """Add the day, weekday and hour of day, all relative to hour 0."""
    day_no = floor_div(col("hour_no"), 24)
    return hours.withColumns(
        {
            "day_no": day_no,
            "weekday": pmod(day_no, lit(7)),
            "hour_of_day": pmod("hour_no", lit(24)),
        }
    )


def _compute_weighted_daily_counts(history: DataFrame) -> DataFrame:
    """Return daily ``records`` and ``weight`` since each topic's first record, with empty days."""
    daily = history.groupBy("topic", "day_no").agg(F.sum("records").alias("records"))
    all_days = explode(sequence(F.min("day_no"), lit(-1))).alias("day_no")
    window = Window.partitionBy("topic")
    cumulative_share = F.sum("records").over(window.orderBy("day_no")) / F.sum(
        "records"
    ).over(window)
    ramp = least(cumulative_share / _RAMP_SHARE, lit(1.0)) ** 3
    weight = ramp * F.pow(2.0, col("day_no") / _HALF_LIFE_DAYS)
    return (
        daily.groupBy("topic")
        .agg(all_days)
        .join(daily, ["topic", "day_no"], "left")
        .fillna({"records": 0})
        # Integer weights make sums order-independent, and rounding up avoids zero weights.
        .withColumn("weight", ceil(weight * 2**30).cast("decimal(10, 0)"))
    )


def _compute_weekday_volumes(daily_counts: DataFrame) -> DataFrame:
    """Compute the weighted mean volume per weekday, using the overall mean for unseen weekdays."""

    def weighted_mean(weight: Column) -> Column:
        return F.sum(weight * col("records")).cast("double") / F.sum(weight).cast(
            "double"
        )

    weight = col("weight")
    weekday = pmod("day_no", lit(7))
    volumes = (
        coalesce(weighted_mean(when(weekday == day, weight)), weighted_mean(weight))
        for day in range(7)
    )
    topic_volumes = daily_counts.groupBy("topic").agg(array(*volumes).alias("volumes"))
    return topic_volumes.select(
        "topic", posexplode("volumes").alias("weekday", "volume")
    )


def _compute_hourly_shares(history: DataFrame, daily_counts: DataFrame) -> DataFrame:
    per_hour = (
        history.join(daily_counts.drop("records"), ["topic", "day_no"])
        .groupBy("topic", "hour_of_day")
        .agg(F.sum(col("weight") * col("records")).alias("mass"))
    )
    topic_total = F.sum("mass").over(Window.partitionBy("topic")).cast("double")
    return per_hour.select(
        "topic", "hour_of_day", (col("mass") / topic_total).alias("share")
    )
