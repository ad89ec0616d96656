"""End-to-end tests for the jobs that read raw topics. The corrupt records are synthetic."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col

from keyweave.functions.wire import decode_int32, decode_text
from keyweave.jobs.archive import archive_records, read_archive, start_archive
from keyweave.jobs.backfill import backfill_join, backfill_quarantine, backfill_totals
from keyweave.jobs.join import start_join_job
from keyweave.jobs.lookup import run_batch_lookup, lookup_entry, lookup_key
from keyweave.jobs.running_sum import start_sum_job
from keyweave.operators.ordering import with_effective_ts
from keyweave.operators.records import RECORD_ID
from keyweave.operators.views import parse_published_results, build_view_from_published
from keyweave.plans import jobs_sql
from keyweave.plans.fleet import (
    DEPOTS,
    METERS,
    MIDPOINT,
    UNITS,
    Fleet,
    read_deduplicated_output,
)
from keyweave.sources.outputs import BatchLog, RunTable
from keyweave.sources.tables import RECORD_ID_SCHEMA, RECORDS_SCHEMA
from keyweave.sources.topic_folder import TopicFolder
from keyweave.sources.topics import StartPolicy, Topic
from keyweave.streaming.consumer import Consumer, quarantine
from keyweave.streaming.join_state import get_view_table
from keyweave.streaming.progress import get_offsets_table
from keyweave.streaming.runner import CATCH_UP, JobFolder, Schedule
from tests.support import (
    INT_MAX,
    INT_MIN,
    at,
    collect_multiset,
    delete_last_commit,
    read_published_records,
    record,
    run_sum,
    fetch_sql_rows,
    table,
)


def commits(spark, *rows):
    return table(
        spark, rows, "topic string, partition_id bigint, committed_offset bigint"
    )


def test_join_job_resumes_and_serves_lookups(
    spark, tmp_path, deliver, consumer, output
):
    child_record = record("kids", 1, "a:x", 1)
    invalid_record = record("kids", 3, "orphan", 1)
    deliver(
        child_record,
        child_record,
        invalid_record,
        record("parents", 2, "y", 20),
        record("kids.retry", 0, "c:y", 0),
    )
    start_join_job(consumer, "kids", "parents", output).awaitTermination()
    assert lookup_key(spark, consumer.folder, "a:x") is None

    deliver(
        child_record,
        invalid_record,
        record("parents", 4, "x", 10),
        record("kids", 5, "b:y", 2),
    )
    start_join_job(consumer, "kids", "parents", output).awaitTermination()
    expected = ["lhs: (a:x,1), rhs: (x,10)", "lhs: (b:y,2), rhs: (y,20)"]
    assert read_published_records(output, decode_text) == list(zip([4, 5], expected))
    assert collect_multiset(quarantine(spark, consumer.folder).read()) == {
        (*invalid_record, "no_fk", 0): 1
    }
    assert collect_multiset(
        get_offsets_table(spark, consumer.folder).read()
    ) == Counter([("g", "kids", 0, 6), ("g", "parents", 0, 5)])

    assert lookup_key(spark, consumer.folder, "a:x") == expected[0]
    requests = table(
        spark, [(1, "b:y"), (2, "B:y"), (3, None)], "seq bigint, record_key string"
    )
    matched_df = run_batch_lookup(requests, consumer.folder, str(tmp_path / "lookups"))
    assert collect_multiset(matched_df) == {(1, "b:y", expected[1]): 1}
    unmatched_df = RunTable(
        spark, str(tmp_path / "lookups/unanswered"), "seq bigint"
    ).read()
    assert set(collect_multiset(unmatched_df)) == {(2,), (3,)}


def test_child_topics_share_key_space_across_restart(spark, deliver, consumer, output):
    def run():
        start_join_job(
            consumer, ["c", "retry", "unused"], ["p"], output
        ).awaitTermination()

    deliver(
        record("c", 0, "a:x", 1),
        record("retry", 1, "a:x", 2),
        record("retry", 2, "b:y", 0),
    )
    run()
    deliver(
        record("p", 3, "x", 9), record("retry", 4, "no fk", 3), record("p", 5, "", 6)
    )
    run()
    assert read_published_records(output, decode_text) == [
        (3, "lhs: (a:x,2), rhs: (x,9)")
    ]
    assert collect_multiset(quarantine(spark, consumer.folder).read(), "topic") == {
        ("retry",): 1
    }
    expected_state = {("L", "b:y"): 0, ("R", ""): 6, ("R", "y"): None, ("L", "x"): None}
    assert {
        state_key: lookup_entry(spark, consumer.folder, *state_key)
        for state_key in expected_state
    } == expected_state
    with pytest.raises(ValueError, match="different topics"):
        start_join_job(consumer, ["c", "p"], "p")


def test_incremental_runs_on_ordered_input_match_reference_sql(
    spark, tmp_path, awkward_fleet
):
    records = with_effective_ts(Fleet(spark, awkward_fleet).primary.read())
    is_before_midpoint = col("effective_ts") < MIDPOINT
    sink = TopicFolder(spark, str(tmp_path / "out"))
    input_log = BatchLog(spark, str(tmp_path / "in"), RECORDS_SCHEMA)

    def create_consumer(name):
        source = TopicFolder(spark, str(tmp_path / "in"))
        folder = JobFolder(str(tmp_path / name))
        return Consumer(source, name, folder, schedule=CATCH_UP)

    for batch_id, batch_filter in enumerate([is_before_midpoint, ~is_before_midpoint]):
        input_log.append(records.filter(batch_filter), batch_id)
        start_join_job(
            create_consumer("join"), UNITS, DEPOTS, Topic(sink, "results")
        ).awaitTermination()
        start_sum_job(
            create_consumer("sum"), [METERS], Topic(sink, "totals")
        ).awaitTermination()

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


def test_replayed_batch_is_republished_but_counted_once(deliver, consumer, output):
    deliver(record("t", 0, "k", INT_MAX))
    run_sum(consumer, output)
    deliver(record("t", 1, "k", 1))
    run_sum(consumer, output)
    delete_last_commit(consumer.folder)
    deliver(record("t", 2, "k", 1))
    assert run_sum(consumer, output) == [
        (0, INT_MAX),
        (1, INT_MIN),
        (1, INT_MIN),
        (2, INT_MIN + 1),
    ]


def test_consumers_can_deduplicate_redelivered_join_results(
    spark, deliver, consumer, output
):
    deliver(record("p", 0, "x", 5), record("c", 1, "a:x", 1), record("c", 2, "a:x", 2))
    start_join_job(consumer, "c", "p", output).awaitTermination()
    delete_last_commit(consumer.folder)
    deliver(record("p", 3, "x", 6))
    start_join_job(consumer, "c", "p", output).awaitTermination()

    records = output.store.read(output.name, headers=RECORD_ID_SCHEMA)
    parsed = collect_multiset(
        parse_published_results(records), "log_offset", "left_value", "deliveries"
    )
    assert parsed == Counter([(1, 1, 2), (2, 2, 2), (3, 2, 1)])
    view = collect_multiset(get_view_table(spark, consumer.folder).read())
    assert (
        collect_multiset(build_view_from_published(records))
        == view
        == {("a:x", "x", 2, 6): 1}
    )


def test_sink_failure_does_not_commit_offsets_or_lose_records(
    spark, monkeypatch, deliver, consumer, output
):
    def raise_sink_error(*_):
        raise OSError("sink is down")

    deliver(record("t", 0, "k", 5))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is down"
    ):
        patch.setattr(TopicFolder, "append", raise_sink_error)
        run_sum(consumer, output)
    assert get_offsets_table(spark, consumer.folder).read().isEmpty()
    assert run_sum(consumer, output) == [(0, 5)]


def test_processes_late_records_and_skips_duplicates(deliver, consumer, output):
    first_record = record("t", 70, "k", 1)
    late_record = record("t", 69, "k", 10)
    for batch in ([first_record], [first_record, late_record], [late_record]):
        deliver(*batch)
        totals = run_sum(consumer, output)
    assert totals == [(70, 1), (69, 11)]


def test_partition_effective_timestamps_persist_across_batches(
    deliver, consumer, output
):
    deliver(record("t", 0, None, None, hours=9))
    run_sum(consumer, output)
    deliver(
        record("t", 1, "k", 1, hours=1), record("t", 50, "k", 10, hours=5, partition=1)
    )
    assert run_sum(consumer, output) == [(50, 10), (1, 11)]


def test_logs_record_counts_per_batch(caplog, deliver, consumer, output):
    deliver(record("t", 0, "k", 1), record("t", 1, None, 1))
    with caplog.at_level("INFO", "keyweave"):
        run_sum(consumer, output)
    assert "g, batch 0: 2 records, 1 of them quarantined" in caplog.messages


def test_strict_mode_fails_before_publishing(tmp_path, deliver, consumer, output):
    deliver(record("t", 0, "k", 1), record("t", 1, "k", b"12345"))
    with pytest.raises(StreamingQueryException, match="bad_length"):
        run_sum(replace(consumer, strict=True), output)
    assert not (tmp_path / "out").exists()
    assert run_sum(consumer, output) == [(0, 1)]


def test_checkpoint_overrides_committed_offsets_on_restart(
    spark, deliver, consumer, output
):
    skipped_record = record("t", 0, "k", 100)
    deliver(
        skipped_record, record("t", 1, "k", 1), record("t", 20, "k", 100, partition=1)
    )
    start_policy = StartPolicy("latest", commits(spark, ("t", 0, 1)))
    assert run_sum(replace(consumer, start=start_policy), output) == [(1, 1)]

    deliver(
        skipped_record, record("t", 2, "k", 1), record("t", 21, "k", 1, partition=1)
    )
    restart_policy = StartPolicy("latest", commits(spark, ("t", 0, 99)))
    assert run_sum(replace(consumer, start=restart_policy), output) == [
        (1, 1),
        (2, 2),
        (21, 3),
    ]


def test_new_job_starts_from_previous_job_offsets(
    spark, tmp_path, deliver, consumer, output
):
    deliver(record("t", 0, "k", 5))
    run_sum(consumer, output)
    deliver(record("t", 1, "k", 7))
    start_policy = StartPolicy(
        committed=get_offsets_table(spark, consumer.folder).read()
    )
    new_consumer = replace(
        consumer, folder=JobFolder(str(tmp_path / "successor")), start=start_policy
    )
    assert run_sum(new_consumer, output) == [(0, 5), (1, 7)]


def test_missing_source_path_raises_error(consumer, output):
    with pytest.raises(FileNotFoundError):
        start_sum_job(consumer, ["t"], output)


def test_running_job_discovers_new_topics(deliver, consumer, output):
    Path(consumer.source.path).mkdir()
    live_consumer = replace(
        consumer, start=StartPolicy("latest"), schedule=Schedule(interval_seconds=1)
    )
    query = start_sum_job(live_consumer, ["t", "u"], output)
    try:
        for offset, topic in enumerate("tu"):
            deliver(record(topic, offset, "k", 2))
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_published_records(output, decode_int32) == [(0, 2), (1, 4)]


def test_archive_deduplicates_records(spark, tmp_path, deliver, consumer):
    archive_path = str(tmp_path / "archive")
    original = record("t", 1, "k", 1)
    resent = record("t", 2, "k", 1, hours=1)
    late = record("t", 0, None, None, hours=-500)
    undecodable = record("7", 30, b"\xff", b"")

    def run():
        records = consumer.source.stream(["t", "7"])
        start_archive(
            records, archive_path, consumer.folder, CATCH_UP
        ).awaitTermination()

    deliver(original, original, undecodable, record("t.retry", 0, "k", 1))
    run()
    deliver(original, resent, late)
    run()
    delete_last_commit(consumer.folder)
    deliver(record("t.retry", 1, "k", 1))
    run()
    expected = Counter(
        (*row, row[3].date()) for row in (original, resent, late, undecodable)
    )
    assert collect_multiset(read_archive(spark, archive_path)) == expected
    assert Path(archive_path, "topic=t", "record_date=2025-01-01").is_dir()


def test_temporary_files_from_failed_write_do_not_duplicate_archived_records(
    spark, tmp_path
):
    archive_path = str(tmp_path / "archive")
    records = table(spark, [record("t", 1, "k", 1)], RECORDS_SCHEMA)
    committed_task_path = f"{archive_path}/_temporary/0/task_1_0001_m_000000"
    records.drop("topic").write.parquet(
        f"{committed_task_path}/topic=t/record_date=2025-01-01"
    )
    archive_records(records, archive_path)
    assert read_archive(spark, archive_path).count() == 1


def test_archive_can_be_used_as_job_source(spark, consumer, output):
    rows = [record("t", 0, "k", 1), record("t", 30, "k", 2), record("u", 0, "k", 4)]
    archive_records(table(spark, rows, RECORDS_SCHEMA), consumer.source.path)
    assert run_sum(consumer, output) == [(0, 1), (30, 3)]


def test_backfill_overwrites_input_dates_and_preserves_older_partitions(
    spark, tmp_path
):
    first_day = [record("p", 0, "x", 5), record("c", 1, "a:x", 1)]
    second_day = [
        record("p", 24, "x", 6),
        record("c", 25, "a:x", 2),
        record("c", 26, "a", 2),
    ]
    for retained_records in (first_day + second_day, second_day):
        totals = backfill_join(
            table(spark, retained_records, RECORDS_SCHEMA), "c", "p", str(tmp_path)
        )
    assert collect_multiset(totals) == {
        ("c", at(0).date(), 1, 1, 1, 5): 1,
        ("c", at(24).date(), 1, 1, 2, 6): 1,
    }
    assert collect_multiset(
        backfill_quarantine(spark, str(tmp_path)).read(), "reason"
    ) == {("no_fk",): 1}
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path / "changelog"))


def test_long_backfill_stores_totals_for_every_day(spark, tmp_path):
    rows = [
        record(topic, 24 * day, key, 1)
        for day in range(60)
        for topic, key in ["px", ("c", "a:x")]
    ]
    backfill_join(table(spark, rows, RECORDS_SCHEMA), "c", "p", str(tmp_path))
    assert backfill_totals(spark, str(tmp_path)).read().count() == 119
