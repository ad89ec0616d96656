"""Tests for incremental topic mirroring and failover to the mirrored topics."""

from collections import Counter

import pytest

from keyweave.jobs.failover import plan_failover
from keyweave.jobs.mirror import TopicMirror
from keyweave.sources.keyed_table import KeyedTable
from keyweave.sources.tables import (
    CHECKPOINTS_SCHEMA,
    COMMITS_SCHEMA,
    RECORDS_SCHEMA,
    read_table,
)
from keyweave.sources.topic_folder import TopicFolder
from tests.support import at, collect_multiset, record, table

RECORD_ROWS = [
    record("t", offset, f"k{offset}", None) for offset in (10, 10, 14, 20, 21)
]
COMMIT_ROWS = [
    (seq, "g", "t", 0, offset, at(0))
    for seq, offset in enumerate([3, 15, None, 21, 12])
]


@pytest.mark.parametrize(
    "failing_step", [None, (KeyedTable, "upsert"), (TopicMirror, "_translated")]
)
def test_incremental_run_appends_only_new_records(
    spark, tmp_path, monkeypatch, failing_step
):
    standby_dir = str(tmp_path / "standby")
    checkpoints_dir = str(tmp_path / "checkpoints")

    def run_mirror(num_rows: int) -> TopicMirror:
        mirror = TopicMirror(spark, "north", standby_dir, checkpoints_dir)
        records_df = table(
            spark, [*RECORD_ROWS[:num_rows], record("other", 0, "k", 1)], RECORDS_SCHEMA
        )
        mirror.run(
            records_df, table(spark, COMMIT_ROWS[:num_rows], COMMITS_SCHEMA), ["t"]
        )
        return mirror

    def simulate_crash(*_):
        raise OSError("crashed")

    if failing_step:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
            patch.setattr(*failing_step, simulate_crash)
            run_mirror(3)
    else:
        run_mirror(3)
    resume_points_df = run_mirror(5).resume_points()

    assert collect_multiset(
        TopicFolder(spark, standby_dir).read(), "topic", "log_offset", "key_bytes"
    ) == Counter(
        ("north.t", offset, key)
        for offset, key in enumerate([b"k10", b"k14", b"k20", b"k21"])
    )
    assert collect_multiset(
        resume_points_df,
        "seq",
        "upstream_offset",
        "downstream_offset",
        "next_key_bytes",
    ) == Counter(
        [(0, 3, 0, b"k10"), (1, 15, 2, b"k20"), (3, 21, 3, b"k21"), (4, 12, 1, b"k14")]
    )
    plan_df = plan_failover(
        read_table(spark, checkpoints_dir, CHECKPOINTS_SCHEMA),
        "north",
        "g",
        str(tmp_path / "plan"),
    )
    assert collect_multiset(plan_df) == {("north.t", 0, 1, 1): 1}
