"""Test benchmark contamination detection against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from keyweave.llm.contamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lowercase_ascii,
    generate_words,
    find_contiguous_spans,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def meets_containment_threshold(window, candidate, containment: Fraction) -> bool:
    if containment == 1:
        return window == candidate
    offsets = range(max(len(window) - 1, 1))
    matching_bigrams = sum(window[n : n + 2] == candidate[n : n + 2] for n in offsets)
    return matching_bigrams >= containment * len(offsets)


def compute_expected_contamination(
    rows, items, width: int = 13, containment: Fraction = Fraction(1)
) -> Counter:
    windows = [
        (item_id, words[start : start + width])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    expected = Counter()
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if meets_containment_threshold(
                    window, words[start : start + len(window)], containment
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        item_ids = tuple(sorted(matched_ids - {None}))
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(find_contiguous_spans(hit_positions)),
            item_ids,
            is_contaminated,
        ] += 1
    return expected


def outcome(spark, rows, items, *args, **kwargs) -> Counter:
    docs = documents(spark, rows)
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    return Counter(
        (
            *row[:3],
            tuple(map(tuple, row.hit_spans)),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in find_contamination(docs, benchmark, *args, **kwargs).collect()
    )


@pytest.mark.parametrize(
    ("containment", "block_bytes"), [("1", 1 << 20), ("1", 400), ("0.6", 1 << 20)]
)
def test_full_truncated_and_edited_items_match_reference_across_block_sizes(
    spark, containment, block_bytes
):
    rng = random.Random(4)
    passages = [
        generate_words(rng, size, 300) for size in (1, 2, 5, 12, 13, 14, 30, 30, 60)
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(passages, 5)]
    items += [items[6], (100, items[7][1]), (None, "no id"), (101, None), (102, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        "No, ID",
        " ".join(passages[4][:7]),
        " ".join(passages[4][7:]),
    ]
    for _ in range(60):
        fragments = [
            apply_random_edits(rng, p, rng.randrange(2))[rng.randrange(3) :]
            for p in rng.sample(passages, 2)
        ]
        words = (
            generate_words(rng, rng.choice([0, 9, 300]), 10**6)
            + fragments[0]
            + fragments[1]
        )
        texts.append(rng.choice([" ", ", ", "_\n"]).join(words).upper())
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21]), (None, texts[22])]
    result = outcome(
        spark, rows, items, 13, float(containment), block_bytes=block_bytes
    )
    assert result == compute_expected_contamination(
        rows, items, 13, Fraction(containment)
    )


@pytest.mark.parametrize("width", [1, 4])
def test_small_vocabulary_matches_reference(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randrange(30)))) for n in range(50)]
    items = [(n, " ".join(rng.choices("abc", k=rng.randrange(2, 8)))) for n in range(6)]
    assert outcome(spark, rows, items, width) == compute_expected_contamination(
        rows, items, width
    )


def test_flags_five_percent_overlap_and_scans_long_texts_in_full(spark):
    rows = [(1, "x " * 38 + "a b"), (2, "x " * 39 + "a b"), (3, "a b " * 400_000)]
    assert set(outcome(spark, rows, [(7, "A-B")])) == {
        (1, 40, 2, ((38, 40),), (7,), True),
        (2, 41, 2, ((39, 41),), (7,), False),
        (3, 800_000, 800_000, ((0, 800_000),), (7,), True),
    }


def test_empty_benchmark_produces_no_matches(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    assert outcome(spark, rows, []) == compute_expected_contamination(rows, [])
