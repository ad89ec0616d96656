"""Test nearest-neighbour search against dense dot products, and scores against held-out labels."""

import random

import numpy as np
import pytest

from keyweave.llm import queries
from keyweave.llm.block_max import BlockMaxIndex, SparseRows
from keyweave.llm.tables import sample_labelled_docs
from keyweave.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import table

LABELS_SCHEMA = "doc_id long, label int"


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    row_ids, term_ids = np.nonzero(dense)
    return SparseRows(
        np.searchsorted(row_ids, np.arange(len(dense) + 1)),
        term_ids,
        dense[row_ids, term_ids],
    )


@pytest.mark.parametrize(
    ("n_rows", "density"), [(0, 0.5), (3, 0.5), (900, 0.02), (900, 0.3)]
)
def test_search_returns_exact_top_k_with_stable_tie_breaking(n_rows, density):
    rng = np.random.default_rng(0)
    doc_vectors, query_vectors = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < density)
        for n in (n_rows, 200)
    )
    neighbours, scores = BlockMaxIndex(to_sparse_rows(doc_vectors / 4), 40).search(
        to_sparse_rows(query_vectors / 4), 7
    )
    for products, top_ids, top_scores in zip(
        query_vectors @ doc_vectors.T / 16, neighbours, scores
    ):
        expected_ids = [
            row for row in np.argsort(-products, kind="stable")[:7] if products[row]
        ]
        assert top_ids.tolist() == expected_ids + [-1] * (7 - len(expected_ids))
        assert (
            top_scores[: len(expected_ids)].tolist() == products[expected_ids].tolist()
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_by_id = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    cases = [
        (row.score, row.predicted, labels_by_id[row.doc_id])
        for row in scored
        if row.doc_id in labels_by_id
    ]
    scores, predicted, labels = np.array(cases).T
    assert labels[predicted == 1].mean() > 0.95
    assert predicted[labels == 1].mean() > 0.9
    assert ((scores - labels) ** 2).mean() < 0.01


def test_flags_unseen_inflections_with_evidence_but_not_edge_case_rows(spark):
    rng = random.Random(0)

    # The synthetic toxic terms all start with "zork".
    def generate_text(n_toxic: int, n_words: int = 60) -> str:
        toxic_words = [
            f"Zork{rng.choice('aeiou')}{rng.choice('lmnr')}" for _ in range(n_toxic)
        ]
        return " ".join(generate_words(rng, n_words) + toxic_words)

    train_rows = [(n, generate_text(3 * (n % 5 == 0))) for n in range(200)] + [
        (200, None),
        (201, "x"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (200, 0),
        (201, None),
        (None, 1),
        (0, 1),
    ]
    model = fit_toxicity(
        documents(spark, train_rows * 2), documents(spark, labels, LABELS_SCHEMA)
    )
    texts = [
        generate_text(0) + " zorkyx, ZORKQ!",
        generate_text(300, 200_000),
        generate_text(0),
        generate_text(0, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = (
        model.score(documents(spark, list(enumerate(texts)) * 2))
        .orderBy("doc_id")
        .collect()
    )
    assert scored[::2] == scored[1::2]
    assert [round(row.score) for row in scored[::2]] == [1, 1] + [0] * (len(texts) - 2)
    assert scored[0].terms == ["zor*"]
    assert {(n.doc_id % 5, n.toxic_share) for n in scored[0].neighbours} == {(0, 1.0)}


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0.5), ([0] * 8, 0.1), ([1] * 8, 0.9)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, rate):
    docs = documents(spark, [(n, "word " * n) for n in range(9)])
    model = fit_toxicity(docs, table(spark, enumerate(labels), LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [rate] * 9, abs=0.01
    )


def test_sampling_respects_limit_and_is_deterministic(spark):
    docs = documents(spark, [(n, "text") for n in range(3000)])
    labels = table(spark, [(n, n % 2) for n in range(3000)], LABELS_SCHEMA)
    first, second = (
        sample_labelled_docs(docs, labels.repartition(n), 50).collect() for n in (2, 7)
    )
    assert len(first) == 50 and sorted(first) == sorted(second)
