"""Evaluate the models against naive baselines on a holdout week and check for data leakage."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from keyweave.operators.idle_keys import score_idle_keys
from keyweave.operators.traffic import forecast_week
from keyweave.plans import fleet_sql, sizing
from keyweave.plans.fleet import LAST_WEEK, Fleet
from keyweave.sources.tables import RECORDS_SCHEMA
from tests.support import (
    at,
    collect_multiset,
    create_fleet_database,
    record,
    fetch_sql_rows,
    table,
    create_updates_df,
)

WEEK = timedelta(days=7)
HOURS_AHEAD = f"epoch(record_ts - {fleet_sql.LAST_WEEK}) / 3600"


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_idle_score_auc_matches_or_exceeds_recency_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels_sql = f"""
        SELECT record_key, -max(hours) FILTER (hours < 0) AS silence,
               bool_and(hours < 0 OR hours >= 168) AS idle
        FROM (SELECT record_key, {HOURS_AHEAD} AS hours FROM {fleet_sql.LOG} WHERE side = 'L')
        GROUP BY ALL HAVING silence IS NOT NULL"""
    labels_pdf = (
        create_fleet_database(data_dir)
        .execute(labels_sql)
        .df()
        .set_index("record_key")
        .sort_index()
    )
    scores_df = sizing.idle_key_model(spark, data_dir)
    scores_pdf = scores_df.toPandas().set_index("record_key").sort_index()
    assert scores_pdf.idle.equals(labels_pdf.idle)
    assert scores_pdf.idle_score.between(0, 1).all()
    assert compute_roc_auc(scores_pdf.idle_score, labels_pdf.idle) >= compute_roc_auc(
        labels_pdf.silence, labels_pdf.idle
    )

    train_df = (
        Fleet(spark, data_dir)
        .children()
        .where(col("record_ts") < LAST_WEEK)
        .repartition(5)
    )
    assert collect_multiset(
        score_idle_keys(train_df, LAST_WEEK, WEEK).drop("idle")
    ) == collect_multiset(scores_df.drop("idle"))


def collect_idle_scores(spark, days_ago: dict[str, list[int]]) -> dict[str, float]:
    events = [
        (-24 * day, "L", key, 1) for key, days in days_ago.items() for day in days
    ]
    scores_df = score_idle_keys(create_updates_df(spark, events, "L"), at(0), WEEK)
    return dict(collect_multiset(scores_df, "record_key", "idle_score").keys())


def test_idle_scores_do_not_saturate_after_long_inactivity(spark):
    scores = collect_idle_scores(
        spark, {"active": [8, 2], "70 days": [70], "200 days": [200]}
    )
    assert 0 <= scores["active"] < scores["70 days"] < scores["200 days"] < 1


def test_training_uses_earlier_week_when_latest_has_single_class(spark, caplog):
    scores = collect_idle_scores(spark, {"recent": [15, 10], "old": [60]})
    assert scores["recent"] != scores["old"] and not caplog.messages


def test_single_class_training_data_falls_back_to_smoothed_rate_and_warns(
    spark, caplog
):
    assert collect_idle_scores(spark, {"old": [9], "new": [1]}) == {
        "old": 2 / 3,
        "new": 2 / 3,
    }
    assert "all score 0.667" in caplog.text


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    hours = fetch_sql_rows(
        data_dir, f"SELECT topic, floor({HOURS_AHEAD}) FROM {fleet_sql.PRIMARY}"
    )
    counts = Counter(hours)
    forecast_df = sizing.topic_traffic_forecast(spark, data_dir)
    rows = collect_multiset(forecast_df)
    actual_counts = {
        (t, hour, counts[t, hour]) for t, _ in counts for hour in range(168)
    }
    assert {row[:3] for row in rows} == actual_counts
    model_error = sum((predicted - actual) ** 2 for _, _, actual, predicted in rows)
    naive_error = sum(
        (counts[topic, hour - 168] - actual) ** 2 for topic, hour, actual, _ in rows
    )
    assert model_error < 0.7 * naive_error

    train_df = Fleet(spark, data_dir).primary.read().where(col("record_ts") < LAST_WEEK)
    train_only_forecast_df = forecast_week(train_df, LAST_WEEK)
    assert collect_multiset(
        train_only_forecast_df.drop("actual_records")
    ) == collect_multiset(forecast_df.drop("actual_records"))


def test_forecast_recovers_seasonality_despite_outlier_timestamp(spark):
    def get_hourly_volume(hour):
        return (1 + hour // 24 % 7) * (hour % 24 // 12 + 1)

    hours = [
        hour for hour in range(-10 * 24, 0) for _ in range(get_hourly_volume(hour))
    ] + [-50 * 24]
    rows = [
        record("t", offset, "k", 1, hours=hour) for offset, hour in enumerate(hours)
    ]
    rows += [record("not yet", 0, "k", 1, hours=0)]
    forecast = collect_multiset(
        forecast_week(table(spark, rows, RECORDS_SCHEMA), at(0)).drop("actual_records")
    )
    expected = {("t", hour): get_hourly_volume(hour) for hour in range(168)}
    predicted = {(topic, hour): count for topic, hour, count in forecast}
    assert predicted == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("weeks_old", [9, 3000])
def test_records_of_any_age_affect_forecast(spark, weeks_old):
    def forecast(*hours_ago):
        rows = [
            record("t", offset, "k", 1, hours=-age)
            for offset, age in enumerate(hours_ago)
        ]
        return (
            forecast_week(table(spark, rows, RECORDS_SCHEMA), at(0))
            .where("hour_no = 5")
            .first()[-1]
        )

    age_hours = weeks_old * 168 - 5
    assert (
        forecast(168) == 0 and forecast(168, age_hours) > 0 and forecast(age_hours) > 0
    )
