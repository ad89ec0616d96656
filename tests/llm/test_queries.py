"""Test corpus queries for SQL parity, empty-table handling and held-out label leakage."""

import zlib

import pytest

from keyweave.llm import queries, queries_sql
from keyweave.llm.__main__ import main
from tests.executions import recording
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_matches_sql, collect_multiset

EXACT_QUERIES = [
    queries.archive_round_trip,
    queries.repeated_passages,
    queries.similar_lines,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
]
BUILTIN_ONLY_QUERIES = [queries.source_mix, queries.document_fingerprints]
HELD_OUT_FOLDS = {
    queries.toxicity_scores: (1, 3),
    queries.quality_scores: (0, 5),
    queries.predicted_languages: (2, 4),
}


def read_sample_tables(data_dir: str) -> dict[str, list[tuple]]:
    return {
        name: read_sample_rows(data_dir, name, *schema.split()[::2])
        for name, schema in TABLE_SCHEMAS.items()
    }


@pytest.fixture(scope="module")
def odd_corpus(spark, data_root, tmp_path_factory):
    """Write the smallest sample dataset with edge-case texts added and return its path."""
    tables = read_sample_tables(f"{data_root}/sf0.001")
    for row_id, text in enumerate(
        EDGE_CASE_TEXTS * 2 + [tables["pages"][0][2]] * 2, 1000
    ):
        tables["documents"].append((row_id, text, None, None, None))
        tables["pages"].append((row_id, None, text))
        tables["benchmark"].append((row_id - 910, text))
    return write_corpus(spark, tmp_path_factory.mktemp("odd-corpus"), **tables)


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, odd_corpus, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(
        query(spark, odd_corpus), statement, odd_corpus, tables=TABLE_SCHEMAS
    )


@pytest.mark.parametrize(
    "query", [*EXACT_QUERIES, *HELD_OUT_FOLDS, *BUILTIN_ONLY_QUERIES]
)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path)).collect() == []


@pytest.mark.parametrize("query", HELD_OUT_FOLDS)
def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path, query):
    fold, n_folds = HELD_OUT_FOLDS[query]
    tables = read_sample_tables(f"{data_root}/sf0.01")
    held_out = {
        n
        for n, *_ in tables["documents"]
        if zlib.crc32(str(n).encode()) % n_folds == fold
    }
    tables["labels"] = [
        (n, 1 - a, 1 - b) if n in held_out else (n, a, b)
        for n, a, b in tables["labels"]
    ]
    tables["documents"] = [
        (n, text, "xx" if n in held_out else lang, None, 0)
        for n, text, lang, *_ in tables["documents"]
    ]
    baseline = query(spark, f"{data_root}/sf0.01")
    perturbed = query(spark, write_corpus(spark, tmp_path, **tables))
    assert collect_multiset(perturbed, "doc_id", "score") == collect_multiset(
        baseline, "doc_id", "score"
    )
    assert set(collect_multiset(baseline.where("held_out"), "doc_id")) == set(
        zip(held_out)
    )


@pytest.mark.parametrize("query", [*BUILTIN_ONLY_QUERIES, queries.similar_lines])
def test_plans_contain_no_python_operators_or_cross_joins(spark, odd_corpus, query):
    with recording(spark) as metrics:
        query(spark, odd_corpus).collect()
    forbidden_ops = (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert (
        metrics.plans
        and [name for name in forbidden_ops if name in "".join(metrics.plans)] == []
    )


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(["document_fingerprints", "--data", odd_corpus, "--output", f"{tmp_path}/out"])
    actual = spark.read.parquet(f"{tmp_path}/out")
    assert collect_multiset(actual) == collect_multiset(
        queries.document_fingerprints(spark, odd_corpus)
    )
