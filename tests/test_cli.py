"""End-to-end tests that run CLI commands in typical operational sequences."""

import pytest

from keyweave.cli import main
from keyweave.jobs.backfill import backfilled_changelog
from keyweave.plans import failover_sql, jobs_sql, sums_sql, topics_sql
from keyweave.sources.outputs import RunTable
from keyweave.sources.tables import COMMITS_SCHEMA, RECORDS_SCHEMA
from keyweave.sources.topic_folder import TopicFolder
from keyweave.streaming.join_state import ENTRY_SCHEMA, get_view_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    record,
    fetch_sql_rows,
    table,
    create_updates_df,
)


def run(command):
    return main(command.split())


def test_publish_join_lookup_and_sum(spark, tmp_path, capsys):
    events = [(1, "L", "unit-0:depot-0", 0), (2, "R", "depot-0", 15)]
    topics_dir = tmp_path / "topics"
    job_dir = tmp_path / "join"
    for side in "LR":
        create_updates_df(spark, events, side).write.parquet(f"{tmp_path}/{side}")
        run(
            f"publish --table {tmp_path}/{side} --sink {topics_dir} --sink-topic {side}"
        )

    consumer_args = f"--source {topics_dir} --group g --catch-up --batch-records 1"
    run(
        f"join {consumer_args} --folder {job_dir} --left L unused --right R --reset earliest"
    )
    assert run(f"lookup --folder {job_dir} --key unit-0:depot-0") == 0
    assert capsys.readouterr().out == "lhs: (unit-0:depot-0,0), rhs: (depot-0,15)\n"
    assert run(f"lookup --folder {job_dir} --key unknown") == 1
    assert run(f"lookup-entry --folder {job_dir} --key unit-0:depot-0") == 0
    assert run(f"lookup-entry --folder {job_dir} --side R --key depot-0") == 0
    assert capsys.readouterr().out == "0\n15\n"

    run(f"export-state --folder {job_dir} --output {tmp_path}/state")
    exported_df = RunTable(
        spark, f"{tmp_path}/state", ENTRY_SCHEMA, partition_by="side"
    ).read()
    assert collect_multiset(exported_df, "side") == {("L",): 1, ("R",): 1}

    run(
        f"sum {consumer_args} --folder {tmp_path}/sum --topics R --sink {topics_dir} --sink-topic totals"
    )
    totals_df = spark.read.parquet(f"{topics_dir}/totals", recursiveFileLookup=True)
    assert collect_multiset(totals_df, "key_bytes", "value_bytes") == {
        (b"depot-0", b"\0\0\0\x0f"): 1
    }


def test_archive_then_backfill_screen_and_compact(
    spark, tmp_path, awkward_fleet, capsys
):
    archive_dir = tmp_path / "archive"
    run(
        f"archive --source {awkward_fleet}/topic_records.parquet --topics fleet.units fleet.depots"
        f" --folder {tmp_path}/job --output {archive_dir} --catch-up"
    )
    run(
        f"backfill --records {archive_dir} --left fleet.units --right fleet.depots --output {tmp_path}"
    )
    expected_count = len(fetch_sql_rows(awkward_fleet, jobs_sql.FK_JOIN_JOB))
    assert backfilled_changelog(spark, str(tmp_path)).read().count() == expected_count

    run(
        f"screen --records {archive_dir} --left fleet.units --output {tmp_path}/screened"
    )
    assert "no_fk" in capsys.readouterr().out

    run(
        f"compact --records {archive_dir} --topics fleet.units fleet.depots --output {tmp_path}/small"
    )
    compacted_df = spark.read.parquet(f"{tmp_path}/small")
    assert_matches_sql(compacted_df, topics_sql.COMPACT_TOPICS, awkward_fleet)


def test_failover_then_resume(spark, tmp_path, folder, awkward_fleet, capsys):
    group_args = "--cluster north --group join-service"
    checkpoint_args = f"--checkpoints {awkward_fleet}/mirror_checkpoints.parquet"
    run(f"failover {group_args} {checkpoint_args} --output {tmp_path}/plan")
    assert "north.fleet.units" in capsys.readouterr().out

    for _ in range(2):
        run(
            f"resume-join {group_args} {checkpoint_args} --records {awkward_fleet}/topic_records.parquet"
            f" --source {awkward_fleet}/mirror_records.parquet --folder {folder.path}"
            " --left fleet.units --right fleet.depots --catch-up"
        )
    view_df = get_view_table(spark, folder).read().drop("fk")
    assert_matches_sql(view_df, failover_sql.FAILOVER_JOIN_RESUME, awkward_fleet)


def test_resume_sum_is_idempotent(spark, tmp_path, folder, awkward_fleet):
    for _ in range(2):
        run(
            "resume-sum --cluster north --group sum-service --topics fleet.meters --catch-up"
            f" --checkpoints {awkward_fleet}/mirror_checkpoints.parquet --folder {folder.path}"
            f" --records {awkward_fleet}/topic_records.parquet --sink {tmp_path}/out"
            f" --source {awkward_fleet}/mirror_records.parquet --sink-topic totals"
        )
    published_df = TopicFolder(spark, f"{tmp_path}/out").read("totals")
    assert published_df.count() == len(
        fetch_sql_rows(awkward_fleet, failover_sql.FAILOVER_SUM_RESUME)
    )


def test_query_command_writes_named_query_result(spark, tmp_path, awkward_fleet):
    run(f"query running_sum --data {awkward_fleet} --output {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), sums_sql.RUNNING_SUM, awkward_fleet
    )


@pytest.mark.usefixtures("spark")
def test_sum_command_requires_sink(tmp_path):
    with pytest.raises(SystemExit, match="--sink and --sink-topic"):
        run(f"sum --source {tmp_path} --topics t --group g --folder {tmp_path}")


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command",
    [
        "sum --source {0} --topics t --group g --folder {0}/job --after-job {0}/mistyped",
        "lookup --folder {0}/mistyped --key k",
        "export-state --folder {0}/mistyped --output {0}/out",
    ],
)
def test_missing_job_folder_raises_file_not_found(tmp_path, command):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        run(command.format(tmp_path))


def test_mirror_then_sum_over_both_clusters(spark, tmp_path):
    table(spark, [record("t", 5, "k", 3)], RECORDS_SCHEMA).write.parquet(
        f"{tmp_path}/north"
    )
    table(spark, [], COMMITS_SCHEMA).write.parquet(f"{tmp_path}/commits")
    run(
        f"mirror --records {tmp_path}/north --commit-log {tmp_path}/commits --topics t"
        f" --cluster north --standby {tmp_path}/standby --checkpoints {tmp_path}/checkpoints"
    )
    run(
        f"sum --source {tmp_path}/north --source-for north.={tmp_path}/standby --topics t north.t"
        f" --group g --catch-up --folder {tmp_path}/sum --sink {tmp_path}/out --sink-topic totals"
    )
    totals_df = spark.read.parquet(f"{tmp_path}/out", recursiveFileLookup=True)
    assert set(collect_multiset(totals_df, "value_bytes")) == {
        (b"\0\0\0\3",),
        (b"\0\0\0\6",),
    }
