"""Tests that typed update streams match the sequential model across restarts and batch replays."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from keyweave.operators.logs import build_update_log, build_left_log
from keyweave.sources.outputs import BatchLog
from keyweave.sources.tables import CHECKPOINTS_SCHEMA, RECORDS_SCHEMA, UPDATES_SCHEMA
from keyweave.streaming import joins, progress
from keyweave.streaming.backlog import delivery_number
from keyweave.streaming.join_state import JoinState
from keyweave.streaming.merged_view import MergedView, start_merged_view
from keyweave.streaming.new_keys import get_new_keys_output, start_new_keys
from keyweave.streaming.runner import CATCH_UP, Schedule
from keyweave.streaming.sums import SumState, get_totals_output, start_running_sum
from tests import model
from tests.support import (
    at,
    collect_multiset,
    delete_last_commit,
    create_changelog_df,
    record,
    table,
    create_updates_df,
)

EVENTS = model.generate_random_events(seed=11)
VIEW_COLUMNS = ("record_key", "fk", "left_value", "right_value")
SINGLE_RECORD_SCHEDULE = Schedule(None, batch_records=1)


def split_into_three_batches(events):
    seq_ranges = (range(0, 4), range(4, 50), range(50, 999))
    return [
        [event for event in events if event[0] in seq_range] for seq_range in seq_ranges
    ]


@pytest.fixture
def run_in_parts(spark, tmp_path, folder):
    """Run a query once per input batch, replaying the second batch after a simulated crash."""

    def run(batches, start_query, schema=UPDATES_SCHEMA):
        sources = [
            BatchLog(spark, str(tmp_path / f"in{n}"), schema)
            for n in range(len(batches[0]))
        ]
        for batch_id, batch_dfs in enumerate(batches):
            for source, df in zip(sources, batch_dfs):
                source.append(df, batch_id)
            start_query(*(source.stream() for source in sources)).awaitTermination()
            if batch_id == 1:
                delete_last_commit(folder)
                replay_query = start_query(*(source.stream() for source in sources))
                replay_query.awaitTermination()
                assert [batch.batchId for batch in replay_query.recentProgress] == [1]

    return run


@pytest.fixture
def run_events(spark, run_in_parts):
    def run(batches, sides, start_query):
        run_in_parts(
            [
                [create_updates_df(spark, batch, side) for side in sides]
                for batch in batches
            ],
            start_query,
        )

    return run


@pytest.fixture
def run_log(run_events, folder):
    def run(batches, start_query):
        run_events(
            batches,
            "LR",
            lambda left, right: start_query(
                build_update_log(left, right), folder, CATCH_UP
            ),
        )

    return run


@pytest.mark.usefixtures("tiny_slices")
def test_join_emits_changelog_and_exports_latest_state(
    spark, tmp_path, folder, run_log
):
    run_log(split_into_three_batches(EVENTS), joins.start_join)
    changelog_df = joins.get_changelog_output(spark, folder).read().drop("batch_id")
    assert collect_multiset(changelog_df) == Counter(model.changelog(EVENTS))

    exported_df = JoinState(spark, folder).export(str(tmp_path / "export"))
    latest_values = {(side, key): value for _, side, key, value in EVENTS}
    assert collect_multiset(
        exported_df, "side", "record_key", "record_value"
    ) == Counter((*key, value) for key, value in latest_values.items())


def test_seeded_join_applies_late_records_as_new_upserts(spark, folder, run_log):
    early, middle, late = split_into_three_batches(EVENTS)
    JoinState(spark, folder).seed(create_changelog_df(spark, middle))
    run_log([late, early], joins.start_join)
    changelog_df = joins.get_changelog_output(spark, folder).read().drop("batch_id")
    expected = model.changelog(middle + late + early)[len(model.changelog(middle)) :]
    assert collect_multiset(changelog_df) == Counter(expected)


@pytest.mark.usefixtures("tiny_slices")
def test_running_sum_matches_model(spark, folder, run_events):
    run_events(
        split_into_three_batches(EVENTS),
        "L",
        lambda df: start_running_sum(df, folder, CATCH_UP),
    )
    expected = [
        (seq, key, total)
        for seq, side, key, total in model.apply_running_sums(EVENTS)
        if side == "L"
    ]
    assert collect_multiset(
        get_totals_output(spark, folder).read().drop("batch_id")
    ) == Counter(expected)


def test_sum_then_join(spark, folder, run_log):
    run_log(split_into_three_batches(EVENTS), joins.start_sum_then_join)
    changelog_df = joins.get_changelog_output(spark, folder).read().drop("batch_id")
    assert collect_multiset(changelog_df) == Counter(
        model.changelog(model.apply_running_sums(EVENTS))
    )


def test_join_then_sum(spark, folder, run_log):
    unchanged_parent_events = [(1, "R", "quiet", 4), (60, "L", "z:quiet", 2)]
    late_parent_events = [(2, "L", "z:late", 3), (61, "R", "late", 5)]
    events = model.sort_events(EVENTS + unchanged_parent_events + late_parent_events)
    run_log(split_into_three_batches(events), joins.start_join_then_sum)
    child_values_by_parent = {}
    for _, fk, left, right in model.view(events):
        child_values_by_parent.setdefault((fk, right), []).append(left)
    assert collect_multiset(joins.read_joined_totals(spark, folder)) == Counter(
        (fk, len(values), sum(values), right)
        for (fk, right), values in child_values_by_parent.items()
    )


def test_lookup_service_matches_model(spark, folder, run_events):
    events = model.generate_random_events(seed=12, sides="LRQQ")

    def start_query(left, right, requests):
        return joins.start_lookup_service(
            build_update_log(left, right), requests, folder, CATCH_UP
        )

    run_events(split_into_three_batches(events), "LRQ", start_query)
    assert collect_multiset(
        joins.get_lookup_output(spark, folder).read().drop("batch_id")
    ) == Counter(
        (seq, key, f"lhs: ({key},{left}), rhs: ({fk},{right})")
        for seq, side, key, fk, left, right in model.changelog(events)
        if side == "Q"
    )


def test_single_record_batches_preserve_tie_break_order(spark, folder, run_events):
    events = [
        (1, "Q", "a:x", None),
        (1, "L", "a:x", 2),
        (1, "R", "x", 5),
        (0, "Q", "a:x", None),
    ]

    def start_query(left, right, requests):
        return joins.start_lookup_service(
            build_update_log(left, right), requests, folder, SINGLE_RECORD_SCHEDULE
        )

    run_events([events], "LRQ", start_query)
    assert collect_multiset(joins.get_lookup_output(spark, folder).read()) == {
        (1, "a:x", "lhs: (a:x,2), rhs: (x,5)", 3): 1
    }


def test_split_backlog_matches_single_batch_output(spark, folder, run_events):
    three_batch_schedule = Schedule(None, batch_records=-(-len(EVENTS) // 3))
    run_events(
        [EVENTS],
        "LR",
        lambda *streams: joins.start_join(
            build_update_log(*streams), folder, three_batch_schedule
        ),
    )
    changelog_df = joins.get_changelog_output(spark, folder).read()
    assert collect_multiset(changelog_df.drop("batch_id")) == Counter(
        model.changelog(EVENTS)
    )
    assert set(collect_multiset(changelog_df, "batch_id")) == {(0,), (1,), (2,)}


def test_split_backlog_resumes_from_failed_batch(spark, tmp_path, folder, monkeypatch):
    source = BatchLog(spark, str(tmp_path / "in"), UPDATES_SCHEMA)
    attempted_batch_ids = []
    original_save = SumState.save

    def fail_on_second_save(state, df, batch_id):
        attempted_batch_ids.append(batch_id)
        if len(attempted_batch_ids) == 2:
            raise OSError("store is down")
        original_save(state, df, batch_id)

    def run(batch_id, seqs):
        source.append(
            create_updates_df(spark, [(n, "L", "k", 10**n) for n in seqs], "L"),
            batch_id,
        )
        start_running_sum(
            source.stream(), folder, SINGLE_RECORD_SCHEDULE
        ).awaitTermination()

    monkeypatch.setattr(SumState, "save", fail_on_second_save)
    with pytest.raises(StreamingQueryException, match="is down"):
        run(0, [2, 0, 1])
    run(1, [3])
    assert attempted_batch_ids == [0, 1, 1, 2, 3]
    totals = collect_multiset(
        get_totals_output(spark, folder).read(), "total", delivery_number(spark, folder)
    )
    assert totals == Counter([(1, 1), (11, 1), (111, 1), (1111, 2)])


def test_new_keys_are_emitted_once_despite_out_of_order_records(
    spark, folder, run_events
):
    early, middle, late = split_into_three_batches(EVENTS)
    batches = [early, late, middle]
    run_events(
        batches, "L", lambda df: start_new_keys(build_left_log(df), folder, CATCH_UP)
    )
    first_record_by_key = {}
    for seq, side, key, value in early + late + middle:
        if side == "L":
            first_record_by_key.setdefault(
                key, (key, model.extract_foreign_key(key), seq, value, at(seq))
            )
    assert collect_multiset(
        get_new_keys_output(spark, folder).read().drop("batch_id")
    ) == Counter(first_record_by_key.values())


def test_merged_view_handles_out_of_order_and_duplicate_records(spark, folder, run_log):
    shuffled = random.Random(0).sample(EVENTS, len(EVENTS))
    run_log([shuffled[:60], shuffled[40:], EVENTS[:30]], start_merged_view)
    assert collect_multiset(
        MergedView(spark, folder).read(), *VIEW_COLUMNS
    ) == model.view(EVENTS)


def test_merge_is_idempotent(spark, folder):
    first_df = create_changelog_df(spark, [(5, "L", "a:x", 1)])
    second_df = create_changelog_df(spark, [(2, "L", "a:x", 0), (3, "R", "x", 9)])
    for load_id, load_df in [
        (1, first_df),
        (2, second_df),
        (2, second_df),
        (1, first_df),
        (3, second_df),
    ]:
        MergedView(spark, folder).merge(load_df, load_id)
    view = MergedView(spark, folder).read()
    assert collect_multiset(view, *VIEW_COLUMNS, "inserted_load", "updated_load") == {
        ("a:x", "x", 1, 9, 2, 2): 1
    }


def test_tracked_offsets_never_decrease(spark, folder, run_in_parts):
    batches = [
        [record("t", 9, None, None), record("u", 1, "k", 1)],
        [record("t", 3, "k", 1), record("u", 5, "k", 1)],
        [record("u", 2, "k", 1)],
    ]
    run_in_parts(
        [[table(spark, batch, RECORDS_SCHEMA)] for batch in batches],
        lambda records: progress.start_offset_tracking(records, "g", folder, CATCH_UP),
        RECORDS_SCHEMA,
    )
    offsets = progress.get_offsets_table(spark, folder).read()
    assert collect_multiset(offsets) == Counter([("g", "t", 0, 10), ("g", "u", 0, 6)])


def test_failover_positions_can_advance_and_rewind(spark, folder, run_in_parts):
    def create_checkpoint_batch(*rows):
        checkpoint_rows = [
            (seq, "c", group, "c.t", partition, 0, downstream_offset, at(0))
            for seq, group, partition, downstream_offset in rows
        ]
        return [table(spark, checkpoint_rows, CHECKPOINTS_SCHEMA)]

    run_in_parts(
        [
            create_checkpoint_batch(
                (2, "rises", 0, 10), (3, "rises", 1, 30), (4, "falls", 0, 50)
            ),
            create_checkpoint_batch((5, "rises", 0, 40), (6, "falls", 0, 20)),
            create_checkpoint_batch((1, "rises", 0, 0)),
        ],
        lambda checkpoints: progress.start_failover_positions(
            checkpoints, folder, CATCH_UP
        ),
        CHECKPOINTS_SCHEMA,
    )
    positions = progress.get_failover_positions_table(spark, folder).read()
    assert collect_multiset(
        positions, "group_id", "start_offset", "partition_count"
    ) == Counter([("rises", 30, 2), ("falls", 20, 1)])


def test_rejects_existing_output_without_checkpoint(spark, tmp_path, folder):
    source = BatchLog(spark, str(tmp_path / "in"), UPDATES_SCHEMA)
    source.append(create_updates_df(spark, EVENTS, "L"), 0)
    old_results = table(
        spark, [(1, "k", 1)], "seq bigint, record_key string, total int"
    )
    get_totals_output(spark, folder).append(old_results, 0)
    with pytest.raises(ValueError, match="no checkpoint"):
        start_running_sum(source.stream(), folder, CATCH_UP)


def test_default_trigger_interval_is_one_minute():
    assert Schedule().trigger() == {"processingTime": "60 seconds"}
