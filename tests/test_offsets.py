from collections import Counter

import pytest

from keyweave.jobs.failover import plan_failover
from keyweave.operators.failover import compute_sum_drift, translate_offsets
from keyweave.operators.offsets import (
    get_latest_commits,
    compute_consumer_lag,
    build_start_offset_filter,
    rewinds,
)
from keyweave.sources.tables import CHECKPOINTS_SCHEMA, COMMITS_SCHEMA, RECORDS_SCHEMA
from tests.executions import recording
from tests.support import at, collect_multiset, record, table

START_OFFSETS_SCHEMA = "topic string, partition_id bigint, start_offset bigint"
RECORDS_WITH_OFFSET_GAPS = [
    record("t", 10, "k", 1),
    record("t", 13, "k", 1),
    record("t", 14, None, 1, hours=2),
]


def commit_log(spark, *commits):
    rows = [
        (seq, group, "t", 0, offset, at(-seq))
        for seq, (group, offset) in enumerate(commits)
    ]
    return table(spark, rows, COMMITS_SCHEMA)


def test_unread_record_count_excludes_offset_gaps(spark):
    commits_df = commit_log(
        spark, ("hole", 11), ("ahead", 99), ("deleted", 10), ("deleted", None)
    )
    lag_df = compute_consumer_lag(
        get_latest_commits(commits_df),
        table(spark, RECORDS_WITH_OFFSET_GAPS * 2, RECORDS_SCHEMA),
    )
    assert collect_multiset(
        lag_df, "group_id", "offset_lag", "unread_records", "oldest_unread_ts"
    ) == Counter([("hole", 4, 2, at(2)), ("ahead", 0, 0, None)])


def test_rewind_is_detected_across_offset_tombstone(spark):
    commits_df = commit_log(
        spark, ("g", 14), ("g", None), ("g", 10), ("g", 10), ("g", 15)
    )
    rewinds_df = rewinds(
        commits_df, table(spark, RECORDS_WITH_OFFSET_GAPS, RECORDS_SCHEMA)
    )
    assert collect_multiset(rewinds_df, "seq", "previous_offset", "reread_records") == {
        (2, 14, 2): 1
    }


@pytest.mark.parametrize("partitions", [3, 60, 1000])
def test_start_offset_filter_size_is_bounded_for_any_partition_count(
    spark, tmp_path, partitions
):
    topic_partitions = [(topic, n) for topic in "tu" for n in range(partitions)]
    start_offsets_df = table(
        spark,
        [(topic, n, 100 + n) for topic, n in topic_partitions],
        START_OFFSETS_SCHEMA,
    )
    rows = [
        record(t, offset, "k", 1, partition=n)
        for t, n in topic_partitions
        for offset in (99, 100 + n)
    ]
    table(spark, rows, RECORDS_SCHEMA).write.parquet(path := str(tmp_path / "records"))
    unread_df = spark.read.parquet(path).filter(
        build_start_offset_filter(start_offsets_df, "start_offset")
    )
    with recording(spark) as executions:
        filtered_rows = collect_multiset(
            unread_df, "topic", "partition_id", "log_offset"
        )
    assert filtered_rows == collect_multiset(start_offsets_df)
    (condition,) = executions.lines("Condition")
    assert 1 <= condition.count("log_offset") <= 8 and len(condition) < 1200


@pytest.mark.parametrize("gap_every", [2, 7, 30])
def test_start_offset_filter_keeps_all_unread_records(spark, gap_every):
    offsets = {n: n * 37 % 11 for n in range(60) if n % gap_every}
    start_offsets_df = table(
        spark,
        [("t", 0, None), *(("t", *start) for start in offsets.items())],
        START_OFFSETS_SCHEMA,
    )
    record_ids = [
        (topic, n, offset) for topic in "tu" for n in range(62) for offset in range(11)
    ]
    rows = [
        record(topic, offset, "k", 1, partition=n) for topic, n, offset in record_ids
    ]
    filtered_df = table(spark, rows, RECORDS_SCHEMA).filter(
        build_start_offset_filter(start_offsets_df, "start_offset")
    )
    unread_ids = {
        (t, n, offset)
        for t, n, offset in record_ids
        if t == "u" or offset >= offsets.get(n, 0)
    }
    assert unread_ids <= set(
        collect_multiset(filtered_df, "topic", "partition_id", "log_offset")
    )


def test_failover_uses_latest_checkpoints_and_their_minimum_offset(spark, tmp_path):
    rows = [
        (1, "c1", "g", "c1.t", 0, 100, 90),
        (2, "c1", "g", "c1.t", 1, 80, 70),
        (3, "c1", "g", "c1.t", 0, 50, 45),
        (4, "c1", "other", "c1.t", 1, 5, 5),
        (5, "c2", "g", "c2.t", 0, 9, 9),
    ]
    checkpoints_df = table(
        spark, [(*row, at(-row[0])) for row in rows], CHECKPOINTS_SCHEMA
    )
    plan_df = plan_failover(checkpoints_df, "c1", "g", str(tmp_path))
    assert collect_multiset(plan_df) == Counter(
        [("c1.t", 0, 45, 45), ("c1.t", 1, 70, 45)]
    )
    assert plan_failover(checkpoints_df, "c1", "unknown", str(tmp_path)).isEmpty()


def test_sum_without_checkpoints_restarts_from_zero_on_standby(spark):
    primary_df = table(
        spark, [record("t", 0, "k", 5), record("t", 1, "k", 7)], RECORDS_SCHEMA
    )
    standby_df = table(spark, [record("c.t", 0, "k", 7)], RECORDS_SCHEMA)
    empty_offsets_df = translate_offsets(table(spark, [], CHECKPOINTS_SCHEMA))
    assert collect_multiset(
        compute_sum_drift(primary_df, standby_df, empty_offsets_df, "c", "t")
    ) == {("k", 12, 7, -5): 1}
