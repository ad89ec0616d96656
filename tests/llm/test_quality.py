"""Test text statistics, lasso optimality conditions and rule accuracy on held-out labels."""

import random

import numpy as np
import pytest

from keyweave.llm import queries
from keyweave.llm.logistic import fit_lasso, sigmoid
from keyweave.llm.quality import fit_quality, score_quality
from keyweave.llm.rules import fit_rules
from keyweave.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import table

LABELS_SCHEMA = "doc_id long, label int"


def test_computes_statistics_for_text_between_null_and_empty_rows(spark):
    rows = [(0, None), (1, "Go go go go\n\n| 42 café.\r\nGo go go go"), (2, "")]
    docs = table(spark, rows, "doc_id long, text string").coalesce(1)
    null_stats, text_stats, empty_stats = text_statistics(docs).collect()
    assert not any(null_stats[1:]) and not any(empty_stats[1:])
    assert text_stats.asDict() == pytest.approx(
        {
            "doc_id": 1,
            "n_bytes": 37,
            "n_words": 11,
            "n_lines": 3,
            "bytes_per_word": 25 / 11,
            "words_per_line": 11 / 3,
            "upper_case_share": 2 / 37,
            "digit_share": 2 / 37,
            "punctuation_share": 1 / 37,
            "symbol_share": 1 / 37,
            "non_ascii_share": 2 / 37,
            "short_word_share": 10 / 11,
            "letterless_word_share": 2 / 11,
            "distinct_word_share": 4 / 11,
            "top_word_share": 8 / 11,
            "doubled_word_share": 6 / 11,
            "distinct_trigram_share": 6 / 9,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 1 / 3,
        }
    )


def test_lasso_converges_and_drops_noise_features():
    rng = np.random.default_rng(0)
    features = rng.random((30, 2000)) < 0.3
    labels = (rng.random(2000) < sigmoid(3.0 * features[0] - 2.0 * features[1])).astype(
        int
    )
    intercept, weights = fit_lasso(features, labels, penalty=25)
    gradients = features @ (sigmoid(intercept + weights @ features) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradients[:2] == pytest.approx([-25, 25], abs=0.2)
    assert np.abs(gradients[2:]).max() <= 25


def test_rules_learn_conjunction_and_evaluate_as_column_expression(spark):
    def is_positive(a, b, _):
        return (a > 0.3) & (b <= 0.6)

    train_data, test_data = np.random.default_rng(0).random((2, 3, 1500))
    rules = fit_rules(
        dict(zip("abc", train_data)), is_positive(*train_data).astype(int)
    )
    df = table(spark, test_data.T.tolist(), "a double, b double, c double")
    probabilities = np.array(df.select(rules.chance()).collect()).ravel()
    assert ((probabilities > 0.5) == is_positive(*test_data)).mean() > 0.99
    assert len(rules.weights) < 20 and " and " in str(rules)


def test_held_out_predictions_are_accurate(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_by_id = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, data_dir).filter("held_out").collect()
    predicted, labels = np.array(
        [
            (r.predicted, labels_by_id[r.doc_id])
            for r in scored
            if r.doc_id in labels_by_id
        ]
    ).T
    assert predicted[labels == 1].mean() > 0.98
    assert predicted[labels == 0].mean() < 0.1


def test_handles_edge_case_duplicate_and_very_long_rows(spark):
    rng = random.Random(0)

    def generate_text(is_high_quality: int, n_words: int = 80) -> str:
        return (" " if is_high_quality else " | ").join(generate_words(rng, n_words))

    train_rows = [(n, generate_text(n % 2, 20 + 9 * n)) for n in range(100)] + [
        (100, None),
        (None, "x"),
    ]
    labels = [(n, n % 2) for n in range(100)] + [(100, None), (None, 1), (1, 1)]
    rules = fit_quality(
        documents(spark, train_rows * 2), documents(spark, labels, LABELS_SCHEMA)
    )
    rows = list(
        enumerate(
            [
                generate_text(1),
                generate_text(0),
                generate_text(0, 200_000),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    scored = (
        score_quality(documents(spark, rows * 2), rules).orderBy("doc_id").collect()
    )
    scores = [row.score for row in scored[::2]]
    assert scored[::2] == scored[1::2] and all(0 < score < 1 for score in scores)
    assert list(map(round, scores[:3])) == [1, 0, 0] and scores[3] == scores[4]


@pytest.mark.parametrize(
    ("labels", "rate"), [([], 0.5), ([0] * 8, 0.1), ([1] * 8, 0.9)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, rate):
    docs = documents(spark, [(n, "word " * n) for n in range(9)])
    scored = score_quality(
        docs, fit_quality(docs, table(spark, enumerate(labels), LABELS_SCHEMA))
    )
    assert [row.score for row in scored.collect()] == pytest.approx([rate] * 9)
