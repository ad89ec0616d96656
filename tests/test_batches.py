"""Batches scan only the state they need, and results are independent of batch boundaries."""

import itertools
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from keyweave.functions.wire import decode_int32, decode_text
from keyweave.jobs.join import bootstrap_join_job, start_join_job
from keyweave.jobs.lookup import lookup_entry, lookup_key
from keyweave.jobs.running_sum import start_sum_job
from keyweave.operators.records import RECORD_ID
from keyweave.plans import failover, jobs, jobs_sql
from keyweave.plans.fleet import DEPOTS, METERS, UNITS, Fleet, read_deduplicated_output
from keyweave.sources import keyed_table
from keyweave.sources.outputs import BatchLog
from keyweave.sources.tables import RECORDS_SCHEMA
from keyweave.sources.topic_folder import TopicFolder
from keyweave.sources.topics import Topic
from keyweave.streaming.consumer import Consumer
from keyweave.streaming.join_state import get_view_table
from keyweave.streaming.progress import get_offsets_table
from keyweave.streaming.runner import JobFolder, Schedule
from tests.executions import recording
from tests.support import (
    collect_multiset,
    delete_last_commit,
    read_published_records,
    record,
    run_sum,
    fetch_sql_rows,
)


def test_single_key_updates_and_lookups_avoid_full_state_scan(
    spark, deliver, consumer, output
):
    history_df = spark.range(1_010_000).selectExpr(
        "if(id < 10000, 'p', 'c') AS topic",
        "id % 8 AS partition_id",
        "id AS log_offset",
        "timestamp_seconds(0) AS record_ts",
        "binary(if(id < 10000, string(id), concat(id, ':', id % 10000))) AS key_bytes",
        "X'00000007' AS value_bytes",
    )
    bootstrap_join_job(history_df, "c", consumer.folder)
    for input_record in (record("c", 0, "new:42", 1), record("p", 1, "42", 8)):
        deliver(input_record)
        with recording(spark) as batch:
            start_join_job(consumer, "c", "p", output).awaitTermination()
        assert batch.rows_read < 20_000
        scanned_sides = set(
            re.findall(r"side#\d+ = (\w)", "".join(batch.lines("PartitionFilters")))
        )
        assert scanned_sides == ({"R"} if input_record[0] == "c" else {"L"})
    assert len(read_published_records(output, decode_text)) == 1 + 101

    with recording(spark) as lookups:
        assert (
            lookup_key(spark, consumer.folder, "20042:42")
            == "lhs: (20042:42,7), rhs: (42,8)"
        )
        assert lookup_entry(spark, consumer.folder, "L", "20043:43") == 7
    assert lookups.rows_read < 20_000


@pytest.mark.parametrize("late", [[], [1], [0, 1], [3], [2]])
def test_late_partition_does_not_overwrite_newer_view_rows(
    spark, deliver, consumer, late
):
    records = [
        record("p", 0, "x", 5, hours=0),
        record("c", 0, "a:x", 1, hours=1, partition=1),
        record("c", 0, "a:x", 2, hours=2),
        record("p", 0, "x", 4, hours=-1, partition=1),
    ]
    for is_late in (False, True):
        deliver(
            *(row for index, row in enumerate(records) if (index in late) == is_late)
        )
        start_join_job(consumer, "c", "p").awaitTermination()
    assert collect_multiset(get_view_table(spark, consumer.folder).read()) == {
        ("a:x", "x", 2, 5): 1
    }


def test_view_is_independent_of_per_partition_batch_boundaries(
    spark, awkward_fleet, consumer
):
    records_df = Fleet(spark, awkward_fleet).primary.read().distinct()
    progress = expr(
        "cume_dist() OVER (PARTITION BY topic, partition_id ORDER BY log_offset)"
    )
    boundaries = (
        pmod(xxhash64("topic", "partition_id", lit(n)), 100) / 100 for n in range(3)
    )
    batched_df = records_df.withColumn(
        "run", sum((progress > boundary).cast("int") for boundary in boundaries)
    )
    for batch_id in range(4):
        BatchLog(spark, consumer.source.path, RECORDS_SCHEMA).append(
            batched_df.filter(f"run = {batch_id}"), batch_id
        )
        start_join_job(consumer, UNITS, DEPOTS).awaitTermination()
    expected = fetch_sql_rows(awkward_fleet, jobs_sql.VIEW_FROM_JOIN_OUTPUT)
    assert collect_multiset(get_view_table(spark, consumer.folder).read()) == Counter(
        expected
    )


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_published_rows_are_independent_of_batch_size(
    spark, tmp_path, awkward_fleet, caplog, batches
):
    source = Fleet(spark, awkward_fleet).primary
    sink = TopicFolder(spark, str(tmp_path / "out"))
    limits = {
        "join": source.read(UNITS, DEPOTS).count(),
        "sum": source.read(METERS).count(),
    }
    limits = {name: -(-row_count // batches) for name, row_count in limits.items()}
    join_consumer, sum_consumer = (
        Consumer(
            source,
            name,
            JobFolder(str(tmp_path / name)),
            schedule=Schedule(None, limit),
        )
        for name, limit in limits.items()
    )
    with caplog.at_level("INFO", "keyweave"):
        start_join_job(
            join_consumer, UNITS, DEPOTS, Topic(sink, "results")
        ).awaitTermination()
        start_sum_job(sum_consumer, [METERS], Topic(sink, "totals")).awaitTermination()

    value = col("value_bytes")
    results = collect_multiset(
        read_deduplicated_output(sink, "results"),
        *RECORD_ID,
        "record_key",
        decode_text(value),
    )
    assert results == Counter(fetch_sql_rows(awkward_fleet, jobs_sql.FK_JOIN_JOB))
    columns = ("partition_id", "log_offset", "record_key", decode_int32(value), value)
    totals = collect_multiset(read_deduplicated_output(sink, "totals"), *columns)
    assert totals == Counter(fetch_sql_rows(awkward_fleet, jobs_sql.RUNNING_SUM_JOB))
    for name, limit in limits.items():
        batch_sizes = [
            entry.args[2] for entry in caplog.records if entry.args[0] == name
        ]
        assert len(batch_sizes) == batches and max(batch_sizes) <= limit
        assert len(list((tmp_path / name / "offsets").iterdir())) == batches


def test_backlog_resumes_after_last_completed_batch(
    spark, monkeypatch, deliver, consumer, output
):
    call_counter = itertools.count()
    original_append = TopicFolder.append

    def fail_on_second_append(*args):
        if next(call_counter) == 1:
            raise OSError("sink is down")
        original_append(*args)

    deliver(*(record("t", n, "k", 10**n, partition=int(n == 1)) for n in range(5)))
    monkeypatch.setattr(TopicFolder, "append", fail_on_second_append)
    with pytest.raises(StreamingQueryException, match="is down"):
        run_sum(replace(consumer, schedule=Schedule(None, batch_records=2)), output)
    assert set(collect_multiset(get_offsets_table(spark, consumer.folder).read())) == {
        ("g", "t", 0, 1),
        ("g", "t", 1, 2),
    }

    run_sum(consumer, output)
    delete_last_commit(consumer.folder)
    deliver(record("t", 5, "k", 10**5))
    assert run_sum(consumer, output) == [(n, int("1" * (n + 1))) for n in range(6)]


def test_consumed_offsets_state_is_compacted_as_it_grows(
    monkeypatch, deliver, consumer, output
):
    monkeypatch.setattr(keyed_table, "_FOLDERS_PER_MERGE", 2)
    deliver(*(record("t", offset, "k", 1) for offset in range(1, 6)))
    run_sum(replace(consumer, schedule=Schedule(None, batch_records=1)), output)
    assert Path(consumer.folder.state("offsets-read"), "versions=0_to_2").exists()
    deliver(record("t", 1, "k", 1), record("t", 0, "k", 10))
    assert run_sum(consumer, output)[4:] == [(5, 5), (0, 15)]


@pytest.mark.parametrize(
    "query",
    [
        jobs.fk_join_job_from_commits,
        jobs.running_sum_job_from_commits,
        failover.failover_join_resume,
        failover.failover_replay,
    ],
)
def test_start_offset_filters_are_pushed_down(spark, data_root, query):
    with recording(spark) as executions:
        query(spark, f"{data_root}/sf0.001").count()
    offset_filters = [
        line
        for line in executions.lines("PushedFilters")
        if "ThanOrEqual(log_offset" in line
    ]
    assert offset_filters and all("EqualTo(topic" in line for line in offset_filters)
