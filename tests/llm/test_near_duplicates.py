"""Test near-duplicate groups against an all-pairs reference, and check signature statistics."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from keyweave.llm import queries
from keyweave.llm.components import connected_components
from keyweave.llm.minmax import MinMaxHasher
from keyweave.llm.near_duplicates import group_near_duplicates
from keyweave.llm.tables import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lowercase_ascii,
    generate_words,
    read_sample_rows,
    split,
)
from tests.support import collect_multiset, table


def find_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def compute_expected_duplicate_groups(rows, width: int) -> Counter:
    def build_shingles(text):
        words = split(lowercase_ascii(text))
        return {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    group_ids = find_connected_components(
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2)
        if 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set))
    )
    return Counter(
        (n, len(shingles), group_ids.get(n, n), group_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    )


@pytest.mark.parametrize("width", [2, 5])
def test_groups_transitive_chains_large_clusters_and_borderline_pairs(
    spark, tiny_slices, width
):
    rng = random.Random(width)
    cluster_base = generate_words(rng, 40 * width)
    chain_words = generate_words(rng, 40 * width)
    texts = [
        apply_random_edits(rng, cluster_base, rng.randrange(6)) for _ in range(200)
    ]
    for _ in range(25):
        texts.append(chain_words := apply_random_edits(rng, chain_words, 3))
    for n_shared in range(35, 45):
        words = [f"s{n_shared}-{n}" for n in range(49 + width)]
        texts += [words, words[: n_shared + width - 1]]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    result = group_near_duplicates(documents(spark, rows), hasher=MinMaxHasher(width))
    assert collect_multiset(result) == compute_expected_duplicate_groups(rows, width)


def test_handles_edge_case_duplicate_and_very_long_rows(spark):
    rng = random.Random(0)
    long_doc = generate_words(rng, 200_000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                " ".join(long_doc),
                " ".join(apply_random_edits(rng, long_doc, 99)),
            ]
        )
    )
    rows += [rows[3], (None, "one"), (50, "one two"), (50, "three"), (51, "three")]
    assert collect_multiset(
        group_near_duplicates(documents(spark, rows))
    ) == compute_expected_duplicate_groups(rows, 5)


def test_matches_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = compute_expected_duplicate_groups(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), 2
    )
    assert collect_multiset(queries.near_duplicate_groups(spark, data_dir)) == expected


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    hasher = MinMaxHasher()
    unions = rng.integers(0, 2**63, (4000, 5)).astype(np.uint64)
    estimates = hasher.signatures(list(unions[:, :4])) == hasher.signatures(
        list(unions[:, 1:])
    )
    assert estimates.mean() == pytest.approx(0.6, abs=0.003)
    assert estimates.mean(axis=1).var() < 0.9 * 0.6 * 0.4 / hasher.length


def test_finds_connected_components_in_path_and_star_graphs(spark, tiny_slices):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((n, 999) for n in range(200, 300)),
        (5000, 5000),
        (-1, -2),
    ]
    with ScratchSpace(spark, "test") as scratch:
        actual = dict(
            connected_components(
                table(spark, edges, "a long, b long"), scratch
            ).collect()
        )
    assert actual == {
        node: min_id
        for node, min_id in find_connected_components(edges).items()
        if node != min_id
    }
