"""Approximate aggregates and samples stay within tolerance of exact results."""

import math
from collections import Counter

import pytest

from keyweave.operators.estimates import (
    estimate_distinct_keys_by_day,
    estimate_frequent_keys,
    sample_by_foreign_key,
)
from keyweave.plans import sizing
from keyweave.plans.fleet import Fleet
from keyweave.plans.fleet_sql import (
    INCREMENTS,
    LOG,
    PRIMARY,
    RECORD_DATE,
    effective_ts_sql,
)
from tests.support import collect_multiset, fetch_sql_rows


@pytest.fixture(params=["sample", "awkward"])
def fleet_dir(request, data_root, awkward_fleet):
    return f"{data_root}/sf0.01" if request.param == "sample" else awkward_fleet


def assert_near_rank(estimate, percentile, values):
    assert estimate in values
    assert 100 * sum(value <= estimate for value in values) >= (percentile - 0.5) * len(
        values
    )
    assert 100 * sum(value < estimate for value in values) <= (percentile + 0.5) * len(
        values
    )


def test_distinct_keys(spark, fleet_dir):
    exact_rows = fetch_sql_rows(
        fleet_dir,
        f"SELECT DISTINCT topic, {RECORD_DATE}, key_bytes FROM {PRIMARY} WHERE key_bytes NOT NULL",
    )
    estimates = collect_multiset(sizing.approx_distinct_keys(spark, fleet_dir))
    assert {row[:2] for row in estimates} == {row[:2] for row in exact_rows}
    for topic, day, daily_count, cumulative_count in estimates:
        keys_to_date = [
            (date, key)
            for name, date, key in exact_rows
            if name == topic and date <= day
        ]
        assert daily_count == pytest.approx(
            sum(date == day for date, _ in keys_to_date), rel=0.05
        )
        assert cumulative_count == pytest.approx(
            len({key for _, key in keys_to_date}), rel=0.05
        )


def test_high_cardinality_distinct_estimates_are_independent_of_row_order(spark):
    df = spark.range(300_000).selectExpr(
        "'t' AS topic",
        "timestamp_seconds(id) AS record_ts",
        "binary(string(id)) AS key_bytes",
    )
    estimates = collect_multiset(estimate_distinct_keys_by_day(df.coalesce(1)))
    assert estimates == collect_multiset(
        estimate_distinct_keys_by_day(df.union(df).repartition(23))
    )
    assert max(row[3] for row in estimates) == pytest.approx(300_000, rel=0.05)


def test_hot_keys(spark, fleet_dir):
    rows = fetch_sql_rows(
        fleet_dir,
        f"SELECT if(side = 'L', 'left', 'right'), fk FROM {LOG}"
        f" UNION ALL SELECT 'counter', record_key FROM {INCREMENTS}",
    )
    counts = Counter(rows)
    totals = Counter(source for source, _ in rows)
    reported = {
        row[:2]: row[2:]
        for row in collect_multiset(sizing.approx_hot_keys(spark, fleet_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(reported)
    for key, (estimate, total) in reported.items():
        assert total == totals[key[0]]
        assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    keys_df = spark.range(500_000).selectExpr("'s' AS source", f"{key_expr} AS hot_key")
    [(_, hot_key, estimate, total)] = collect_multiset(
        estimate_frequent_keys(keys_df, sizing.HOT_SHARE)
    )
    assert (hot_key, total) == ("", 500_000)
    assert estimate == pytest.approx(5_000, abs=0.0005 * total)


def test_fan_out_quantiles(spark, fleet_dir):
    fan_out_sql = (
        f"SELECT count(DISTINCT record_key) FROM {LOG} WHERE side = 'L' GROUP BY fk"
    )
    child_counts = [count for (count,) in fetch_sql_rows(fleet_dir, fan_out_sql)]
    report = sorted(collect_multiset(sizing.approx_fan_out_quantiles(spark, fleet_dir)))
    assert [row[0] for row in report] == [50, 90, 99, 100]
    assert report[-1] == (100, max(child_counts), len(child_counts))
    for percentile, fan_out, _ in report:
        assert_near_rank(fan_out, percentile, child_counts)


def test_lateness_quantiles(spark, fleet_dir):
    lateness_sql = (
        "SELECT topic, list(epoch_us(effective_ts) - epoch_us(record_ts))"
        f" FROM {effective_ts_sql(PRIMARY)} WHERE record_ts < effective_ts GROUP BY topic"
    )
    lateness = dict(fetch_sql_rows(fleet_dir, lateness_sql))
    report = collect_multiset(sizing.approx_lateness_quantiles(spark, fleet_dir))
    assert {row[:2] for row in report} == {
        (t, percentile) for t in lateness for percentile in (50, 90, 99)
    }
    for topic, percentile, estimate, late_count in report:
        assert late_count == len(lateness[topic])
        assert_near_rank(estimate, percentile, lateness[topic])


def test_sample_keeps_all_rows_for_ten_percent_of_parent_keys(spark, fleet_dir):
    sample_df = sizing.sample_join_inputs(spark, fleet_dir)
    all_rows = collect_multiset(Fleet(spark, fleet_dir).log(), *sample_df.columns)
    sampled = collect_multiset(sample_df)
    parent_keys = {row[3] for row in all_rows}
    sampled_keys = {row[3] for row in sampled}
    assert sampled == {row: 1 for row in all_rows if row[3] in sampled_keys}
    assert abs(len(sampled_keys) - len(parent_keys) / 10) <= 1 + 1.5 * math.sqrt(
        len(parent_keys)
    )


def test_sampling_is_unbiased(spark):
    parents_df = spark.range(200_000).selectExpr("concat('depot-', id) AS fk")
    assert sample_by_foreign_key(parents_df, 0.25).count() == pytest.approx(
        50_000, rel=0.02
    )
