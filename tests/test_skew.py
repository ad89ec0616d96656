"""Tests that hot keys are detected and that salting or slicing them preserves results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from keyweave.operators import skew, timeline
from keyweave.operators.bitmaps import (
    anti_join_bitmaps,
    pack_bitmaps,
    filter_probable_matches,
)
from keyweave.operators.skew import broadcast_if_small, find_hot_keys, join_many_to_one
from keyweave.operators.timeline import Timeline
from keyweave.session import DEFAULT_SLICE_ROWS
from tests.support import collect_multiset, table


def create_skewed_df(spark, num_rows):
    """Create a DataFrame in which a third of the rows have the key ``hot``."""
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 101).cast("string"))
    return spark.range(num_rows).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("value")
    )


def build_timeline_functions():
    value = col("value")
    return {
        "sum": timeline.running_sum(value),
        "count": timeline.running_count(value > 0),
        "total": timeline.total_count(value > 0),
        "max": timeline.running_max(value),
        "min": timeline.running_min(when(value > 30, value)),
        "known": timeline.last_non_null(when(value > 45, value)),
        "previous": timeline.previous(value),
        "following": timeline.following(value),
    }


def test_detects_only_hot_keys(spark):
    df = create_skewed_df(spark, 600_000)
    hot_keys = find_hot_keys(df, ["key"])
    assert collect_multiset(df.filter(hot_keys.is_hot).select("key").distinct()) == {
        ("hot",): 1
    }
    assert not find_hot_keys(create_skewed_df(spark, 6_000), ["key"])


@pytest.mark.parametrize(
    "order",
    [
        pytest.param(["id"], id="even"),
        pytest.param(["if(id = 0, 9000000000000000000, id)"], id="far outlier"),
        pytest.param(["timestamp_micros(1234567)", "'same'", "id"], id="stuck clock"),
    ],
)
def test_hot_key_slice_size_is_bounded(spark, order):
    df = create_skewed_df(spark, 2_400_000)
    plan = Timeline.per_key(df, ["key"], [expr(column) for column in order])
    slice_sizes = (
        df.filter("key = 'hot'")
        .select(plan.slice_no.alias("slice"))
        .groupBy("slice")
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 2 * DEFAULT_SLICE_ROWS


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "slicing", ["quantiles", "with nulls", "blocks", "overall", "all keys", "elsewhere"]
)
def test_sliced_scans_match_unsliced_windows(spark, slicing):
    df = create_skewed_df(spark, 900)
    plan = {
        "quantiles": lambda: Timeline.per_key(df, ["key"], ["id"]),
        "with nulls": lambda: Timeline.per_key(
            df, ["key"], [expr("nullif(id % 2, 0)"), "id"]
        ),
        "blocks": lambda: Timeline.in_blocks(spark, ["key"], 450 - col("id")),
        "overall": lambda: Timeline.few_keys(df, [], ["key", "id"]),
        "all keys": lambda: Timeline.few_keys(df, ["key"], ["id"]),
        "elsewhere": lambda: Timeline.per_key(
            create_skewed_df(spark, 200), ["key"], ["id"]
        ),
    }[slicing]()
    assert plan.is_sliced is not None
    unsliced_plan = Timeline(plan.keys, plan.order)
    assert collect_multiset(
        plan.scan(df, **build_timeline_functions())
    ) == collect_multiset(unsliced_plan.scan(df, **build_timeline_functions()))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["hot", "1", "stranger"], ["1"]])
def test_salted_join_matches_unsalted_join(spark, how, keys):
    skewed_df = create_skewed_df(spark, 300)
    lookup_df = table(
        spark, [(key, key.upper()) for key in keys], "key string, label string"
    )
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert len(collect_multiset(skewed_df, hot_keys.lane("id"))) > 4
    assert collect_multiset(
        join_many_to_one(skewed_df, lookup_df, hot_keys, "id", how)
    ) == collect_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("limit", ["BROADCAST_MAX_ROWS", "BROADCAST_MAX_BYTES"])
def test_table_over_limit_is_not_broadcast(spark, monkeypatch, limit):
    df = spark.range(50)
    broadcast_df = broadcast_if_small(df)
    assert broadcast_df is not df and collect_multiset(
        broadcast_df
    ) == collect_multiset(df)
    monkeypatch.setattr(skew, limit, 49)
    assert broadcast_if_small(df) is df


def test_bitmap_anti_join_is_exact(spark):
    def create_numbers_df(rows):
        return table(spark, rows, "key string, n bigint")

    def create_bitmaps_df(rows):
        return pack_bitmaps(create_numbers_df(rows), col("n"), ["key"])

    first_batch = [("a", 0), ("a", 63), ("a", -1), ("b", 2**40)]
    second_batch = [("a", 1), ("a", 64)]
    new_rows = [("a", 2), ("a", 127), ("a", -64), ("a", 2**40), ("b", 0)]
    seen_bitmaps = create_bitmaps_df(first_batch).union(create_bitmaps_df(second_batch))
    unseen_df = anti_join_bitmaps(
        create_numbers_df(first_batch + second_batch + new_rows),
        col("n"),
        seen_bitmaps,
        ["key"],
    )
    assert collect_multiset(unseen_df) == dict.fromkeys(new_rows, 1)


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    matches = collect_multiset(
        filter_probable_matches(spark.range(100_000), spark.range(1_000))
    )
    assert all(matches[(key,)] == 1 for key in range(1_000))
    assert matches.total() < 1_010
