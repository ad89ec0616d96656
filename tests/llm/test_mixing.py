"""Test source mixing against per-source targets computed with exact fractions."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from keyweave.llm import queries
from keyweave.llm.mixing import plan_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows, split
from tests.support import collect_multiset

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(
    rows, weight_cycle, budget: Fraction, max_repeats: int
) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[n % len(weight_cycle)] for n, source in enumerate(sources)
    }
    capped = {}
    while True:
        remaining = budget * sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            w for source, w in weights.items() if source not in capped
        )
        shares = {
            s: remaining * w / uncapped_weight
            for s, w in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: max_repeats * sizes[s]
            for s in shares
            if shares[s] > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(result, rows, targets):
    assert Counter((r.doc_id, r.size) for r in result) == Counter(
        (doc_id, len(split(text))) for doc_id, text, _ in rows
    )
    by_source = defaultdict(list)
    for row in result:
        by_source[row.source].append(row)
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
    for source, group in by_source.items():
        assert group[0].target == pytest.approx(float(targets[source]))
        assert group[0].source_size == sum(row.size for row in group)
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(r.size for r in group) / 2
        )


def test_meets_targets_deterministically_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text", "source")
    result = queries.source_mix(spark, data_dir).collect()
    assert_meets_targets(
        result, rows, compute_expected_targets(rows, (5, 2, 1), Fraction(3, 2), 2)
    )
    assert sorted(result) == sorted(queries.source_mix(spark, data_dir).collect())


def test_skewed_and_edge_case_sources_meet_targets_at_document_granularity(
    spark, tiny_slices
):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randrange(1, 5), "hot") for n in range(20_000)]
    sources = [None, "", "Z", "~", "é", "～", "🙂"]
    rows += [
        (-n, text, sources[n % 7]) for n, text in enumerate(EDGE_CASE_TEXTS * 7, 1)
    ]
    rows += [(-100, None, "no words"), (None, "w " * 100_000, "long")]
    result = (
        plan_mix(documents(spark, rows, SCHEMA), (5, 2, 1), [1.5])
        .allocation()
        .collect()
    )
    assert_meets_targets(
        result, rows, compute_expected_targets(rows, (5, 2, 1), Fraction(3, 2), 2)
    )


def test_allocation_is_monotonic_in_budget_and_excludes_unlisted_sources(spark):
    rows = [(n, "w " * (1 + n % 7), ["a", None, "c"][n % 3]) for n in range(300)]
    docs = documents(spark, [*rows, rows[0]], SCHEMA)
    mix = plan_mix(docs, {"a": 3, None: 1}, budgets=[0.2, 0.7, 9.0], max_repeats=3)
    copies = {
        (row.budget, row.doc_id): row.copies for row in mix.allocation().collect()
    }
    for doc_id, _, source in rows:
        assert copies[0.2, doc_id] <= copies[0.7, doc_id] <= copies[9.0, doc_id]
        assert copies[9.0, doc_id] == (0 if source == "c" else 3)
    sampled_docs = mix.apply(docs, 0.7)
    assert sampled_docs.columns == docs.columns
    assert collect_multiset(sampled_docs, "doc_id", "copy_no") == Counter(
        (n, copy + 1) for n, _, _ in [*rows, rows[0]] for copy in range(copies[0.7, n])
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, [], SCHEMA), [1, -1])
