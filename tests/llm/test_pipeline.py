"""Test the pipeline on a synthetic corpus with one injected case per stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from keyweave.llm.queries import read
from keyweave.llm.tables import materialize_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    documents,
    generate_words,
    write_corpus,
)

TOXIC, COPY, QUOTING, REWRAPPED, LEAKED, VERY_LONG = range(200, 206)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)

    def generate_text(n_toxic: int = 0, n_lines: int = 4) -> str:
        body = [
            "\n".join(" ".join(generate_words(rng, 30, 10**6)) for _ in range(n_lines))
        ]
        # "zork" is a synthetic toxic term.
        return " ".join(body + ["zork"] * n_toxic)

    texts = {n: generate_text(3 * (n % 5 == 0)) for n in range(100)} | dict(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    benchmark_text = generate_text(n_lines=1)
    texts |= {
        TOXIC: generate_text(4),
        COPY: texts[1],
        QUOTING: "\n".join([texts[2].split("\n")[0] + " more", "a line of its own"]),
        REWRAPPED: texts[3].replace("\n", " "),
        LEAKED: f"{generate_text()}\n{benchmark_text.upper()}",
        VERY_LONG: generate_text(n_lines=3000),
    }
    return texts, write_corpus(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, t, None, [None, "a", "b"][n % 3], len(t or ""))
            for n, t in texts.items()
        ],
        labels=[(n, None, int(n % 5 == 0)) for n in range(100)],
        benchmark=[(1, benchmark_text)],
    )


def test_each_stage_drops_only_its_injected_cases(spark, corpus):
    texts, data_dir = corpus
    rows = read(spark, data_dir, "documents").collect()
    duplicate_row = next(row for row in rows if row.doc_id == 7)
    docs = documents(spark, [*rows, duplicate_row], TABLE_SCHEMAS["documents"])
    columns = docs.columns
    remaining = Counter([*texts, 7])
    dropped_by_stage = [
        [*range(0, 100, 5), TOXIC],
        [COPY],
        [REWRAPPED, 100 + EDGE_CASE_TEXTS.index("ONE")],
        [LEAKED],
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs = materialize_table(stage(spark, docs, data_dir), name)
        remaining -= Counter(dropped_ids)
        assert (docs.columns, Counter(row.doc_id for row in docs.collect())) == (
            columns,
            remaining,
        )
    changed = [
        row[:2] + (row.n_chars,)
        for row in docs.collect()
        if row.text != texts[row.doc_id]
    ]
    assert changed == [(QUOTING, "a line of its own", 17)]


def test_full_pipeline_emits_one_or_two_copies_per_selected_document(spark, data_root):
    mix = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert set(Counter(row.doc_id for row in mix).values()) == {1, 2}
    assert len({(row.doc_id, row.copy_no) for row in mix}) == len(mix)


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
