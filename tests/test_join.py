from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, spark_partition_id

from keyweave.operators import join
from keyweave.operators.join import (
    ForeignKeyJoin,
    find_high_load_parents,
    get_latest_results,
)
from keyweave.operators.logs import LogTimelines, build_update_log, order_parents_first
from keyweave.operators.lookups import resolve_lookups_as_of, union_requests
from keyweave.operators.views import view_history
from keyweave.session import SLICE_ROWS_CONF, setting
from tests import model
from tests.support import collect_multiset, create_changelog_df, create_updates_df

EMISSION_COLUMNS = ("seq", "side", "record_key", "fk", "left_value", "right_value")

EXAMPLE_EVENTS = [
    (1, "L", "a:x", 10),
    (2, "L", "a:x", 11),
    (3, "R", "x", 40),
    (4, "L", "b:x", 100),
    (5, "L", "a:y", 7),
    (6, "L", "b:x", 90),
    (7, "R", "x", 41),
    (8, "R", "x", 41),
    (9, "R", "z", 1),
    (10, "R", "y", -2),
]


def emissions(
    spark, events, columns=("seq", "record_key", "left_value", "right_value")
):
    return collect_multiset(
        ForeignKeyJoin(create_changelog_df(spark, events)).changelog(), *columns
    )


def test_join_buffers_children_and_fans_out_parent_updates_without_retractions(spark):
    assert emissions(spark, EXAMPLE_EVENTS) == Counter(
        [
            (3, "a:x", 11, 40),
            (4, "b:x", 100, 40),
            (6, "b:x", 90, 40),
            (7, "a:x", 11, 41),
            (7, "b:x", 90, 41),
            (8, "a:x", 11, 41),
            (8, "b:x", 90, 41),
            (10, "a:y", 7, -2),
        ]
    )


def test_view_contains_latest_result_per_child(spark):
    view = collect_multiset(
        get_latest_results(create_changelog_df(spark, EXAMPLE_EVENTS)),
        "record_key",
        "left_value",
        "right_value",
    )
    assert view == Counter([("a:x", 11, 41), ("b:x", 90, 41), ("a:y", 7, -2)])


def test_parent_update_is_applied_first_on_seq_tie(spark):
    events = [(1, "L", "a:x", 1), (2, "L", "a:x", 2), (2, "R", "x", 9)]
    assert emissions(spark, events, ("side", "left_value")) == Counter(
        [("R", 1), ("L", 2)]
    )


def test_null_value_is_not_a_tombstone_and_parent_keys_are_not_split(spark):
    events = [
        (1, "L", "a:x", 1),
        (2, "L", "a:x", None),
        (3, "R", "b:x", 5),
        (4, "R", "x", 9),
    ]
    assert emissions(spark, events) == {(4, "a:x", 1, 9): 1}


@pytest.mark.parametrize(
    ("event", "reason"),
    [
        ((7, "L", None, 1), "null_key"),
        ((7, "L", "a::", 1), "no_fk"),
        ((7, "L", "a:x", None), "null_value"),
        ((7, "R", None, 1), "null_key"),
    ],
)
def test_strict_mode_error_identifies_invalid_update(spark, event, reason):
    def build_strict_log(events):
        return build_update_log(
            create_updates_df(spark, events, "L"),
            create_updates_df(spark, events, "R"),
            strict=True,
        )

    assert build_strict_log(EXAMPLE_EVENTS).count() == len(EXAMPLE_EVENTS)
    with pytest.raises(SparkRuntimeException, match=f'{reason}.*"seq":7'):
        build_strict_log([event]).count()


@pytest.mark.usefixtures("tiny_slices")
def test_skewed_parent_and_child_keys_match_sequential_model(spark, monkeypatch):
    monkeypatch.setattr(join, "_PAGES_PER_STRIDE", 2)
    events = model.generate_random_events(seed=3, steps=300)
    log_df = create_changelog_df(spark, events)
    assert (
        LogTimelines(
            log_df, order_parents_first(), find_high_load_parents(log_df)
        ).per_child.is_sliced
        is not None
    )
    assert emissions(spark, events, EMISSION_COLUMNS) == Counter(
        model.changelog(events)
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    updates=st.dictionaries(
        st.tuples(st.integers(-20, 20), st.sampled_from("LR")),
        st.tuples(st.sampled_from("ab"), st.sampled_from("xy"), st.integers(-2, 2)),
        min_size=12,
    ),
    rows_per_slice=st.sampled_from([2, 5, 1000]),
)
def test_generated_logs_match_sequential_model(spark, updates, rows_per_slice):
    events = model.sort_events(
        (seq, side, parent if side == "R" else f"{child}:{parent}", value)
        for (seq, side), (child, parent, value) in updates.items()
    )
    with setting(spark, SLICE_ROWS_CONF, rows_per_slice):
        assert emissions(spark, events, EMISSION_COLUMNS) == Counter(
            model.changelog(events)
        )


def test_hot_key_on_both_sides_avoids_join_explosion(spark):
    """A naive join of these updates would produce ten billion intermediate rows."""
    num_updates = 100_000
    updates_df = spark.range(num_updates).withColumn(
        "record_value", col("id").cast("int")
    )
    left_df = updates_df.selectExpr(
        "2 * id AS seq", "'only:hub' AS record_key", "record_value"
    )
    right_df = updates_df.selectExpr(
        "2 * id + 1 AS seq", "'hub' AS record_key", "record_value"
    )
    changelog_df = ForeignKeyJoin(build_update_log(left_df, right_df)).changelog()
    value_diff = col("left_value") - col("right_value")
    assert collect_multiset(changelog_df, "side", value_diff) == {
        ("L", 1): num_updates - 1,
        ("R", 0): num_updates,
    }


def test_small_key_group_with_high_fan_out_is_distributed_across_tasks(spark):
    def make_updates(start, stop, key_expr):
        df = spark.range(start, stop)
        return df.selectExpr(
            "id AS seq", f"{key_expr} AS record_key", "1 AS record_value"
        )

    children_df = make_updates(
        0, 200_000, "concat(id, ':', if(id < 8000, 'hub', string(id)))"
    )
    joined_df = ForeignKeyJoin(
        build_update_log(children_df, make_updates(200_000, 200_500, "'hub'"))
    ).fanned_out()
    rows_per_task = (
        joined_df.groupBy(spark_partition_id()).count().toArrow()["count"].to_pylist()
    )
    assert sum(rows_per_task) == 8_000 * 500
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_as_of_lookups_report_miss_reason(spark):
    requests = [
        (0, "Q", "a:x", 0),
        (2, "Q", "a:x", 0),
        (3, "Q", "a:x", 0),
        (11, "Q", None, 0),
    ]
    results_df = resolve_lookups_as_of(
        union_requests(
            create_changelog_df(spark, EXAMPLE_EVENTS),
            create_updates_df(spark, requests, "Q"),
        )
    )
    assert set(
        collect_multiset(results_df, "seq", "status", "left_value", "right_value")
    ) == {
        (0, "unknown", None, None),
        (2, "waiting", None, None),
        (3, "found", 11, 40),
        (11, "unknown", None, None),
    }


def test_history_deduplicates_only_consecutive_results(spark):
    events = [
        (1, "L", "a:x", 1),
        *((seq, "R", "x", v) for seq, v in enumerate([5, 5, 6, 5], 2)),
    ]
    history_df = view_history(
        ForeignKeyJoin(create_changelog_df(spark, events)).changelog()
    )
    versions = collect_multiset(
        history_df, "version_no", "right_value", "valid_from_seq", "valid_to_seq"
    )
    assert versions == Counter([(1, 5, 2, 4), (2, 6, 4, 5), (3, 5, 5, None)])
