"""Test repeated-passage removal against a brute-force count of sliding windows."""

import random
from collections import Counter

import pytest

from keyweave.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    get_executed_plan,
    find_contiguous_spans,
    split,
)


def compute_expected_passages(rows, width: int) -> Counter:
    def build_windows(words):
        return [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]

    counts = Counter(
        window for _, text in rows for window in build_windows(split(text))
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split(text)
        repeat_starts = (
            n for n, window in enumerate(build_windows(words)) if counts[window] > 1
        )
        removed = {
            pos for start in repeat_starts for pos in range(start, start + width)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected[
            doc_id,
            len(words),
            len(removed),
            tuple(find_contiguous_spans(removed)),
            kept_text,
        ] += 1
    return expected


def outcome(spark, rows, width: int, **options) -> Counter:
    result = remove_repeated_passages(
        documents(spark, rows), width, **options
    ).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed_spans)), row.kept_text)
        for row in result
    )


def test_detects_repeats_of_at_least_35_words_at_every_alignment(spark):
    rows = []
    for shift in range(19):
        for length in (34, 35, 36):
            passage = [f"p{shift}-{length}-{n}" for n in range(length)]
            for offset in (shift, 1):
                filler = [f"f{len(rows)}-{n}" for n in range(offset + 3)]
                rows.append(
                    (len(rows), " ".join(filler[:offset] + passage + filler[offset:]))
                )
    result = outcome(spark, rows, 35)
    assert result == compute_expected_passages(rows, 35)
    assert Counter(row[2] for row in result) == {0: 38, 35: 38, 36: 38}


@pytest.mark.parametrize("width", [1, 2, 7, 12])
def test_matches_reference_with_small_vocabulary(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(40)]
    assert outcome(spark, rows, width, shard_bytes=100) == compute_expected_passages(
        rows, width
    )


def test_handles_edge_cases_duplicates_long_rows_and_frequent_passage(spark):
    rng = random.Random(1)
    shared_passage = generate_words(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 35,
        "b " * 36,
        "\n".join(generate_words(rng, 250_000) + shared_passage),
    ]
    texts += [
        " ".join(generate_words(rng, n) + shared_passage + generate_words(rng, 5))
        for n in range(99)
    ]
    duplicate_row = (-1, " ".join(generate_words(rng, 50)))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, " ".join(shared_passage[:40])),
    ]
    assert outcome(spark, rows, 35) == compute_expected_passages(rows, 35)


def test_texts_are_scanned_once(spark, data_root):
    result = remove_repeated_passages(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    result.collect()
    assert get_executed_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
