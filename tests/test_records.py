import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from keyweave.jobs.screening import validate_records
from keyweave.operators.ordering import assign_arrival_seq, with_effective_ts
from keyweave.operators.records import compact_records, decode_records
from keyweave.sources.tables import RECORDS_SCHEMA
from keyweave.sources.topic_folder import TopicFolder
from tests.support import at, collect_multiset, record, table

# Synthetic test records, some intentionally malformed.
VALID_RECORDS = [
    record("kids", 0, "a::c", 1),
    record("kids", 1, b"\xff:\xfe", 1),
    record("other", 0, "", 1),
]
INVALID_RECORDS = {
    record("kids", 2, None, b"123"): "bad_length",
    record("kids", 3, None, None): "null_key",
    record("kids", 4, "a::", None): "no_fk",
    record("kids", 5, b"\xe2:", 1): "no_fk",
    record("other", 1, "a::", None): "null_value",
}


def test_validation_accepts_each_record_or_quarantines_it_with_first_error(
    spark, tmp_path
):
    records_df = table(spark, [*VALID_RECORDS, *INVALID_RECORDS] * 2, RECORDS_SCHEMA)
    result = validate_records(records_df, ["kids"], str(tmp_path / "out"))
    assert collect_multiset(result.accepted) == Counter(VALID_RECORDS)
    assert collect_multiset(result.quarantined) == Counter(
        (*row, reason) for row, reason in INVALID_RECORDS.items()
    )


def test_strict_decoding_error_identifies_invalid_record(spark):
    assert decode_records(
        table(spark, VALID_RECORDS, RECORDS_SCHEMA), strict=True
    ).count() == len(VALID_RECORDS)
    with pytest.raises(SparkRuntimeException, match='bad_length.*"log_offset":9'):
        decode_records(
            table(spark, [record("t", 9, "k", b"")], RECORDS_SCHEMA), strict=True
        ).count()


def test_strict_decoding_ignores_unselected_topics(spark, tmp_path):
    table(
        spark, [*VALID_RECORDS, record("notes", 0, "k", b"text!")], RECORDS_SCHEMA
    ).write.parquet(f"{tmp_path}/t")
    records_df = TopicFolder(spark, f"{tmp_path}/t").read("kids", "other").distinct()
    assert decode_records(records_df, strict=True).count() == len(VALID_RECORDS)


def test_arrival_seq_preserves_offset_order_with_out_of_order_timestamps(spark):
    rows = [
        record("b", 1, "k", 0, hours=5),
        record("b", 2, "k", 0, hours=1),
        record("a", 7, "k", 0, hours=3),
        record("a", 9, "k", 0, hours=5),
    ]
    sequenced_df = assign_arrival_seq(table(spark, rows * 2, RECORDS_SCHEMA))
    assert collect_multiset(
        sequenced_df, "seq", "topic", "log_offset", "effective_ts"
    ) == Counter(
        [(1, "a", 7, at(3)), (2, "a", 9, at(5)), (3, "b", 1, at(5)), (4, "b", 2, at(5))]
    )


def test_heavily_duplicated_records_are_deduplicated_before_shuffle(spark, capsys):
    def make_records(offset_expr):
        columns = "'t' AS topic", "0 AS partition_id", f"{offset_expr} AS log_offset"
        return spark.range(300_000).selectExpr(
            *columns, "timestamp_seconds(0) AS record_ts"
        )

    for offset_expr, expected_count, expect_preaggregation in [
        ("id", 300_000, False),
        ("least(id, 9)", 10, True),
    ]:
        result_df = with_effective_ts(make_records(offset_expr))
        assert result_df.count() == expected_count
        result_df.explain()
        plan = capsys.readouterr().out
        assert (
            bool(re.search(r"HashAggregate\(keys=\[[^]]*log_offset", plan))
            == expect_preaggregation
        )


def test_compaction_keeps_latest_valid_record_and_is_idempotent(spark):
    expected = [record("t", 2, "k", 2, hours=0), record("t", 1, "k", 9, partition=1)]
    rows = [record("t", 1, "k", 1), record("t", 3, "k", None), *expected]
    compacted_df = compact_records(table(spark, rows, RECORDS_SCHEMA))
    assert (
        collect_multiset(compacted_df)
        == collect_multiset(compact_records(compacted_df))
        == Counter(expected)
    )
