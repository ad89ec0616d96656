"""Test the audit queries on small synthetic datasets with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from keyweave.plans.catalog import discover_queries
from keyweave.plans.fleet import (
    DEPOTS,
    HISTORY_END,
    METERS,
    STANDBY_DEPOTS,
    STANDBY_UNITS,
    UNITS,
)
from tests.awkward_fleet import write_fleet_tables
from tests.support import INT_MAX, at, collect_multiset, record

HOUR_US = 3_600_000_000


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on tables passed by keyword and collects its rows."""
    return lambda name, **tables: collect_multiset(
        discover_queries()[name](spark, write_fleet_tables(tmp_path, **tables))
    )


def update(seq: int, key, value, march: float = 10) -> tuple:
    return seq, key, value, HISTORY_END + timedelta(days=march - 31)


def commit(seq: int, group: str, topic: str, partition: int, offset) -> tuple:
    return seq, group, topic, partition, offset, at(-seq)


def checkpoint(
    seq, topic, partition, upstream, downstream, group="join-service", cluster="north"
):
    return seq, cluster, group, topic, partition, upstream, downstream, at(-seq)


# Partition 0 was rewound from offset 9 to 1, partition 1 is at 3, and partition 2 has no checkpoint.
CHECKPOINTS = [
    checkpoint(1, STANDBY_UNITS, 0, 90, 9),
    checkpoint(2, STANDBY_UNITS, 0, 10, 1),
    checkpoint(3, STANDBY_UNITS, 1, 30, 3),
    checkpoint(4, STANDBY_UNITS, 0, 50, 5, cluster="west"),
]


def make_mirror_record(partition: int, offset: int) -> tuple:
    return record(STANDBY_UNITS, offset, None, b"bad", partition=partition)


MIRROR_RECORDS = [
    *(
        make_mirror_record(*position)
        for position in [(0, 0), (0, 1), (0, 1), (1, 2), (1, 3), (2, 0), (2, 1)]
    ),
    record(STANDBY_DEPOTS, 7, "x", 1),
]


def test_replay_starts_all_partitions_at_min_latest_checkpoint(result):
    actual = result(
        "failover_replay", mirror_checkpoints=CHECKPOINTS, mirror_records=MIRROR_RECORDS
    )
    assert actual == Counter(
        [
            (*make_mirror_record(0, 1), False),
            (*make_mirror_record(1, 2), True),
            (*make_mirror_record(1, 3), False),
            (*make_mirror_record(2, 1), None),
        ]
    )


def test_reread_cost_counts_only_checkpointed_partitions(result):
    actual = result(
        "failover_reread_cost",
        mirror_checkpoints=CHECKPOINTS,
        mirror_records=MIRROR_RECORDS,
    )
    assert actual == Counter(
        [
            ("north", "join-service", STANDBY_UNITS, 2, 1, 1, 2),
            ("west", "join-service", STANDBY_UNITS, 1, 5, 0, 0),
        ]
    )


@pytest.mark.parametrize(
    ("upstream", "downstream", "lost"),
    [(10, 0, [12]), (11, 0, [12]), (10, 1, [10, 12]), (13, 2, [])],
)
def test_resent_record_without_its_own_mirror_copy_is_lost(
    result, upstream, downstream, lost
):
    source_records = {
        offset: record(UNITS, offset, "a:x", value, hours=value)
        for offset, value in {10: 1, 11: 2, 12: 1}.items()
    }
    actual = result(
        "failover_lost_records",
        topic_records=[*source_records.values(), source_records[10]],
        mirror_records=[
            record(STANDBY_UNITS, offset, "a:x", offset + 1, hours=offset + 1)
            for offset in (0, 0, 1)
        ],
        mirror_checkpoints=[checkpoint(1, STANDBY_UNITS, 0, upstream, downstream)],
    )
    assert actual == Counter(source_records[offset] for offset in lost)


def test_checkpoints_are_classified_as_current_behind_ahead_or_missing(result):
    partition_offsets = [(0, 99), (0, 10), (1, 12), (2, 7), (3, 5), (4, 8), (4, None)]
    actual = result(
        "checkpoint_staleness",
        group_commits=[
            commit(seq, "g", "t", *position)
            for seq, position in enumerate(partition_offsets)
        ],
        mirror_checkpoints=[
            *(checkpoint(n, "north.t", n, 10, 0, "g") for n in (0, 1, 2, 4)),
            checkpoint(9, "north.t", 3, 5, 0, "g", "west"),
        ],
    )
    assert actual == Counter(
        [
            ("g", "t", 0, 10, 10, 0, "current"),
            ("g", "t", 1, 12, 10, 2, "behind"),
            ("g", "t", 2, 7, 10, -3, "ahead"),
            ("g", "t", 3, 5, None, None, "missing"),
        ]
    )


def test_reconciliation_compares_record_counts_by_content(result):
    def make_records(topic, keys):
        return [
            record(topic, offset, key, 1, hours=0) for offset, key in enumerate(keys)
        ]

    actual = result(
        "mirror_reconciliation",
        topic_records=make_records(UNITS, ["a", "a", None, "", "z"]) * 2
        + make_records(METERS, "m"),
        mirror_records=make_records(STANDBY_UNITS, ["a", None, None])
        + make_records(STANDBY_DEPOTS, "d"),
    )
    assert actual == Counter(
        [
            (UNITS, 0, 5, 3, 3, 1, 2),
            (METERS, 0, 1, 0, 1, 0, 1),
            (DEPOTS, 0, 0, 1, 0, 1, 0),
        ]
    )


def test_view_drift_reports_different_missing_and_extra_rows(result):
    def make_records(units_topic, depots_topic, key_values):
        children = [
            record(units_topic, offset, key, value)
            for offset, (key, value) in enumerate(key_values)
        ]
        return [record(depots_topic, 0, "x", 7), *children]

    actual = result(
        "standby_view_drift",
        topic_records=make_records(
            UNITS, DEPOTS, [("a:x", 1), ("a:x", 2), ("b:x", 3), ("same:x", 0)]
        ),
        mirror_records=make_records(
            STANDBY_UNITS,
            STANDBY_DEPOTS,
            [("a:x", 1), ("c:x", 4), ("same:x", 0), ("d:y", 5)],
        ),
    )
    assert actual == Counter(
        [
            ("a:x", "different", 2, 7, 1, 7),
            ("b:x", "missing", 3, 7, None, None),
            ("c:x", "extra", None, None, 4, 7),
        ]
    )


def test_groups_start_at_committed_offset_or_fall_back_to_reset_policy(result):
    actual = result(
        "group_start_offsets",
        topic_records=[record("t", 4, "k", 1), record("t", 8, "k", 1)],
        group_commits=[
            commit(1, "in a hole", "t", 0, 6),
            commit(2, "cancelled", "t", 0, 6),
            commit(3, "cancelled", "t", 0, None),
        ],
        consumer_groups=[
            ("in a hole", ["t", "t", None, "empty"], "latest"),
            ("cancelled", ["t"], "earliest"),
            ("misspelt", ["t"], "Earliest"),
            ("unset", ["t"], None),
            ("unsubscribed", None, "earliest"),
        ],
    )
    assert actual == Counter(
        [
            ("in a hole", "t", 0, 6, "commit"),
            ("cancelled", "t", 0, 4, "earliest"),
            ("misspelt", "t", 0, 9, "latest"),
            ("unset", "t", 0, 9, "latest"),
        ]
    )


def test_missing_foreign_key_stops_only_the_units_topic(result):
    key_values = [("a:x", 1), ("a::", 1), ("a::c", 1), ("b:x", 1)]
    rows = [
        record(topic, offset, *key_value)
        for topic in (UNITS, DEPOTS)
        for offset, key_value in enumerate(key_values)
    ]
    rows += [record(UNITS, 9, "b:x", b"123"), record("fleet.notes", 0, None, None)]
    assert result("strict_stop_positions", topic_records=rows * 2) == Counter(
        [(UNITS, 0, 1, 2, 1, 2), (DEPOTS, 0, None, 0, 4, 0)]
    )


def test_lateness_is_measured_against_max_preceding_timestamp(result):
    offset_hours = [(3, 9), (4, 9), (7, 2), (7, 2), (8, 5)]
    rows = [record("t", offset, None, None, hours) for offset, hours in offset_hours]
    assert result(
        "partition_health", topic_records=[*rows, record("u", 5, "k", 1)]
    ) == Counter(
        [("t", 0, 5, 4, 3, 8, 2, 2, 7 * HOUR_US), ("u", 0, 1, 1, 5, 5, 0, 0, 0)]
    )


def test_split_keys_compare_as_strings_and_break_ties_by_lowest_partition(result):
    key_partitions = [
        (b"\xfe", 5),
        (b"\xff", 2),
        ("", 1),
        ("", 3),
        ("", 3),
        (None, 0),
        (None, 1),
        ("k", 0),
    ]
    rows = [
        record(METERS, offset, key, None, partition=p)
        for offset, (key, p) in enumerate(key_partitions)
    ]
    rows += [rows[0], record(UNITS, 0, "k", 1, partition=1)]
    assert result("keys_split_across_partitions", topic_records=rows) == Counter(
        [(METERS, "�", 2, 2, 2, 1), (METERS, "", 2, 3, 3, 1)]
    )


def test_diff_ignores_reverted_values_and_updates_superseded_by_higher_seq(result):
    actual = result(
        "join_view_diff",
        left_updates=[
            *(
                update(seq, "back:x", value, march)
                for seq, value, march in [(1, 1, 9), (2, 2, 25), (3, 1, 26)]
            ),
            update(4, "outranked:x", 9, march=25),
            update(5, "outranked:x", 1),
            update(6, "a:y", 3),
            update(7, "b:z", 4),
        ],
        right_updates=[
            update(1, "x", 0),
            update(2, "y", 5),
            update(3, "y", 6, 24),
            update(4, "z", 7, 24),
        ],
    )
    assert actual == Counter(
        [("a:y", "updated", 3, 5, 3, 6), ("b:z", "inserted", None, None, 4, 7)]
    )


def test_unmatched_keys_ignores_null_valued_updates(result):
    actual = result(
        "unmatched_keys",
        left_updates=[
            update(1, "a:x", 5),
            update(2, "a:x", 4),
            update(3, "b:y", None),
            update(4, "c:z", 1),
        ],
        right_updates=[update(5, "x", None), update(6, "y", 8), update(7, "z", 1)],
    )
    assert actual == Counter([("L", "a:x", "x", 2, 1, 4), ("R", "y", "y", 1, 6, 8)])


def test_original_foreign_key_is_current_after_child_moves_back(result):
    keys = ["a:x", "a:y", "a:z", "a:y", "a:x:more"]
    actual = result(
        "moved_children",
        left_updates=[
            *(update(seq, key, 1) for seq, key in enumerate(keys)),
            update(9, "a:q", None),
        ],
        right_updates=[update(1, "y", 1), update(2, "z", None)],
    )
    assert actual == Counter(
        [("a:y", "a", "y", "x", 3, True), ("a:z", "a", "z", "x", 2, False)]
    )


# Both updates for "a" precede the parent's first update, which has the same seq as that of "b".
PENDING_JOIN_TABLES = {
    "left_updates": [
        update(1, "a:x", 1, march=10),
        update(2, "a:x", 1, march=11),
        update(3, "b:x", 1),
        update(5, "c:none", 1),
        update(6, "c:none", 2),
        update(7, "d:y", 1, march=20),
    ],
    "right_updates": [
        update(3, "x", 1, 12),
        update(4, "x", 1),
        update(8, "y", 1),
        update(9, "z", 1),
    ],
}


def test_state_profile_counts_emissions_by_trigger(result):
    assert result("join_state_profile", **PENDING_JOIN_TABLES) == Counter(
        [
            ("x", 2, 3, 2, 1, 3),
            ("none", 1, 2, 0, 0, 0),
            ("y", 1, 1, 1, 0, 1),
            ("z", 0, 0, 1, 0, 0),
        ]
    )


def test_first_join_delay_is_non_negative_and_zero_for_equal_seq(result):
    assert result("first_join_delay", **PENDING_JOIN_TABLES) == Counter(
        [
            ("a:x", 1, 3, 48 * HOUR_US, 1),
            ("b:x", 3, 3, 0, 0),
            ("c:none", 5, None, None, 2),
            ("d:y", 7, 8, 0, 0),
        ]
    )


def test_state_entry_expires_only_when_ttl_is_exceeded(result):
    actual = result(
        "state_expiry_impact",
        left_updates=[
            update(1, "a:x", 1, 10),
            update(3, "a:x", 1, 24),
            update(4, "b:x", 1, 30),
        ],
        right_updates=[update(2, "x", 1, 24), update(5, "x", 1, 31)],
    )
    assert actual == Counter([(1, 2, 1, 3, 2), (7, 2, 0, 3, 1), (14, 2, 0, 3, 0)])


def test_key_first_seen_date_comes_from_lowest_seq(result):
    actual = result(
        "state_growth_by_day",
        left_updates=[
            update(1, "a:x", 1, 12),
            update(2, "a:x", 1, 5),
            update(3, "b:x", 1, 9.999),
            update(4, "c:x", 1, 12),
        ],
        right_updates=[update(1, "x", None, 3), update(2, "x", 1, 4)],
    )
    assert actual == Counter(
        [
            ("L", date(2025, 3, 9), 1, 1),
            ("L", date(2025, 3, 12), 2, 3),
            ("R", date(2025, 3, 4), 1, 1),
        ]
    )


def test_equal_increments_are_resends_only_when_timestamps_match(result):
    increments = [("m", INT_MAX, 1)] * 3 + [
        ("m", -1, 1),
        ("n", 5, 1),
        ("n", 5, 2),
        ("o", None, 1),
        ("o", None, 1),
    ]
    rows = [update(seq, *increment) for seq, increment in enumerate(increments)]
    assert result("sum_resend_inflation", counter_updates=rows) == Counter(
        [("m", 2, 3 * INT_MAX - 1, INT_MAX - 1)]
    )
