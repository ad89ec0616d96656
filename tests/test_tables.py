from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from keyweave import files
from keyweave.operators import bitmaps
from keyweave.sources import buckets, keyed_table
from keyweave.sources.keyed_table import KeyedTable
from keyweave.sources.outputs import BatchLog, RunTable
from tests.support import collect_multiset, table

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda **values: table(spark, values.items(), SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], bucket_by="key")


def content(df):
    return sorted(collect_multiset(df).elements())


def test_upserts_replace_rows_by_key(open_table, rows):
    assert content(open_table().read()) == []
    open_table().upsert(rows(a=1, b=1), 0)
    open_table().upsert(rows(b=None, c=2), 1)
    assert content(open_table().read()) == [("a", 1), ("b", None), ("c", 2)]
    assert content(open_table().read(before=1)) == [("a", 1), ("b", 1)]
    assert content(open_table().read(wanted=rows(c=0).select("key"))) == [("c", 2)]


def test_key_filter_is_pushed_down_to_parquet_scan(open_table, rows, capsys):
    for version in (0, 1):
        open_table().upsert(rows(a=version), version)
    open_table().read().filter("key = 'a'").explain("formatted")
    assert "EqualTo(key,a)" in capsys.readouterr().out


@pytest.mark.parametrize("n_wanted", [0, 1, 100, 1000, 9000])
def test_read_returns_requested_keys_across_upsert_sizes(
    open_table, rows, monkeypatch, n_wanted
):
    monkeypatch.setattr(buckets, "_ROWS_PER_BUCKET", 1000)
    monkeypatch.setattr(bitmaps, "_FILTER_SLOT_BITS", 12)
    latest_values = {}
    for version, step in enumerate([50, 1, 7]):
        updates = {f"k{i}": version for i in range(0, 10_000, step)}
        open_table().upsert(rows(**updates), version)
        latest_values |= updates
    requested = {f"k{i}": 0 for i in range(n_wanted)}
    actual = dict(content(open_table().read(wanted=rows(**requested).select("key"))))
    assert requested.keys() <= actual.keys() and actual.items() <= latest_values.items()


def test_upsert_ignores_replayed_version_and_rejects_skipped_version(open_table, rows):
    open_table().upsert(rows(a=1), 5)
    open_table().upsert(rows(a=2), 5)
    assert content(open_table().read()) == [("a", 1)]
    with pytest.raises(ValueError, match="beyond 4"):
        open_table().upsert(rows(a=3), 4)


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, open_table, rows):
    failing_expr = "if(id = 99, raise_error('lost'), 1) AS value"
    with pytest.raises(SparkRuntimeException, match="lost"):
        open_table().upsert(
            spark.range(100).selectExpr("string(id) AS key", failing_expr), 0
        )
    assert open_table().last_version() is None
    open_table().upsert(rows(a=1), 0)
    assert content(open_table().read()) == [("a", 1)]


def test_compaction_retains_versions_needed_by_readers_and_replays(
    open_table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_FOLDERS_PER_MERGE", 3)
    open_table().upsert(rows(oldest=0), 0)
    target_table = open_table()
    expected = {"oldest": 0}
    for version in range(1, 15):
        updates = {f"k{version % 5}": version}
        snapshot_df = target_table.read()
        target_table.upsert(rows(**updates), version)
        assert (
            content(snapshot_df)
            == content(target_table.read(before=version))
            == sorted(expected.items())
        )
        expected |= updates
    assert content(open_table().read()) == sorted(expected.items())

    folders = {path.name for path in tmp_path.glob("versions=*")}
    assert "versions=0_to_8" in folders and len(folders) < 10
    assert (
        "versions=0_to_0" in folders
    ), "another run wrote it, so this one may not remove it"


def test_batch_log_append_is_idempotent(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(rows(a=7), batch_id)
    assert collect_multiset(log.read()) == Counter([("a", 7, 0), ("a", 7, 1)])


def test_replace_overwrites_whole_table_or_matching_partitions(spark, tmp_path, rows):
    unpartitioned = RunTable(spark, str(tmp_path / "whole"), SCHEMA)
    partitioned = RunTable(spark, str(tmp_path / "by-key"), SCHEMA, partition_by="key")
    for output in (unpartitioned, partitioned):
        output.replace(rows(a=1, b=1))
    assert content(unpartitioned.replace(rows(b=2))) == [("b", 2)]
    assert content(partitioned.replace(rows(b=2))) == [("a", 1), ("b", 2)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = files.create_scratch_folder(spark, "x")
    second = files.create_scratch_folder(spark, "x")
    checkpoint_dir = (
        spark.conf.get(files.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and Path(first).parent == Path(checkpoint_dir)


def test_cluster_does_not_fall_back_to_local_scratch(spark, monkeypatch):
    monkeypatch.setattr(files, "CHECKPOINT_DIR", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        files.create_scratch_folder(spark, "x")
