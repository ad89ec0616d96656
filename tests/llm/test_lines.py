"""Test similar-line removal against a brute-force pairwise comparison."""

import math
import random
from contextlib import ExitStack
from fractions import Fraction
from functools import reduce
from operator import xor

import pytest

from keyweave.llm import queries
from keyweave.llm.columns import document_key
from keyweave.llm.jaccard import JaccardBounds
from keyweave.llm.line_sets import build_line_sets
from keyweave.llm.lines import remove_similar_lines
from tests.executions import recording
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    get_executed_plan,
    read_sample_rows,
    split,
)
from tests.support import collect_multiset


def compute_expected_similar_lines(rows, threshold: Fraction) -> dict:
    seen_sets, expected = [], {}
    for doc_id, text in sorted(rows):
        lines, removed, n_nonblank = (text or "").split("\n"), [], 0
        for line_no, words in enumerate(set(split(line)) for line in lines):
            if words:
                n_nonblank += 1
                overlaps = (
                    (len(words & other), len(words) + len(other)) for other in seen_sets
                )
                if any(
                    n * threshold.denominator >= (m - n) * threshold.numerator
                    for n, m in overlaps
                ):
                    removed.append(line_no)
                seen_sets.append(words)
        kept_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected[doc_id] = (text and kept_text, n_nonblank, len(removed), removed)
    return expected


def outcome(df) -> dict:
    return {
        r.doc_id: (r.text, r.n_lines, r.n_removed, r.removed_lines)
        for r in df.collect()
    }


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_matches_reference_near_threshold_across_line_lengths(spark, threshold):
    rng = random.Random(2)
    lines = []
    for size in [1, 2, 4, 5, 9, 10, 20, 45, 70, 130, 400] * 3:
        base = generate_words(rng, size, vocabulary=10**5)
        for _ in range(8):
            words = apply_random_edits(rng, base, rng.randrange(size // 6 + 2))[
                rng.randrange(size // 5 + 1) :
            ]
            lines.append(rng.choice(" \t").join(rng.sample(words, len(words))))
    lines += [" ".join(rng.sample("abcdefgh", rng.randrange(7))) for _ in range(150)]
    rng.shuffle(lines)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *("\n".join(lines[n::50]) for n in range(50))], -5)
    )
    result = remove_similar_lines(documents(spark, rows), float(threshold))
    assert outcome(result) == compute_expected_similar_lines(rows, Fraction(threshold))


def test_handles_large_near_duplicate_cluster_with_outliers(spark, tiny_slices):
    rng = random.Random(3)
    base = [f"w{n}" for n in range(40)]
    rows = [
        (n, " ".join(apply_random_edits(rng, base, rng.choice([1, 1, 2, 3, 4]))))
        for n in range(900)
    ]
    result = remove_similar_lines(documents(spark, rows))
    assert outcome(result) == compute_expected_similar_lines(rows, Fraction(4, 5))


def test_matches_against_removed_lines_and_handles_edge_case_rows(spark):
    many_lines = "\n".join(f"line{n % 20_000}" for n in range(40_000))
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e\r\n\nb c d e"),
        (None, "d c b a\nnew"),
    ]
    docs = documents(spark, [*rows, (3, many_lines), (4, "one text"), (4, "another")])
    result = remove_similar_lines(docs)
    assert result.columns == [*docs.columns, "n_removed", "removed_lines"]
    assert collect_multiset(result, "doc_id", "text", "n_removed", "row") == {
        (1, "a b c d", 0, "x"): 2,
        (2, "", 2, "x"): 1,
        (3, many_lines[: len(many_lines) // 2], 20_000, "x"): 1,
        (4, "one text", 0, "x"): 1,
        (4, "another", 0, "x"): 1,
        (None, "new", 1, "x"): 1,
    }


def test_splits_words_on_ascii_whitespace_only(spark):
    delimiters = " \t\v\f\r"
    non_delimiters = "\x00\x1c\x85\xa0\u2003\u2028"
    rows = [
        (n, f"{char}one{char * 2}two")
        for n, char in enumerate(delimiters + non_delimiters)
    ]
    result = outcome(remove_similar_lines(documents(spark, rows)))
    assert [result[n][2] for n, _ in rows] == [0, 1, 1, 1, 1] + [0] * len(
        non_delimiters
    )


def test_frequency_table_is_not_embedded_in_plan_or_rows(spark):
    texts = documents(spark, [(1, "rare" + " common" * 9)]).select(
        document_key(), "text"
    )
    line_sets = build_line_sets(texts, JaccardBounds(Fraction(1, 2)))
    assert len(
        get_executed_plan(line_sets)
    ) < 10_000 and " AS levels" not in get_executed_plan(line_sets)
    assert [word >> 56 for word in line_sets.first().prefix] == [2, 6]


def test_frequency_count_reads_no_rows_for_unused_slots(spark):
    texts = documents(spark, [(1, "a few words")]).select(document_key(), "text")
    with recording(spark) as metrics:
        build_line_sets(texts, JaccardBounds(Fraction(4, 5)))
    assert metrics.plans and metrics.rows_read < 1_000


def test_each_word_flips_a_bit_and_only_long_lines_get_second_bitmap(spark):
    def compute_bitmap(words) -> int:
        return reduce(xor, (1 << (word >> 32) % 64 for word in words), 0)

    sizes = [0, 1, 79, 80, 81, 300]
    text = "\n".join(
        "  ".join(f"w{n % size}" for n in range(2 * size)) for size in sizes
    )
    texts = documents(spark, [(1, text)]).select(document_key(), "text")
    # With a threshold this low, the prefix contains the entire word set.
    line_sets = (
        build_line_sets(texts, JaccardBounds(Fraction(1, 10_000)))
        .orderBy("spot")
        .collect()
    )
    assert [(row.size, len(row.prefix)) for row in line_sets] == [
        (size, size) for size in sizes
    ]
    assert [row.bits % 2**64 for row in line_sets] == [
        compute_bitmap(row.prefix) for row in line_sets
    ]
    assert [row.half_bits for row in line_sets[:4]] == [None] * 4
    for row in line_sets[4:]:
        assert row.half_bits % 2**64 == compute_bitmap(
            word for word in row.prefix if word % 2
        )


def test_single_bitmap_lines_match_double_bitmap_lines(spark):
    sizes = [(80, 81), (81, 80), (80, 100), (100, 80), (80, 101), (65, 81), (81, 64)]
    rows = [
        (
            doc_id,
            "\n".join(" ".join(f"w{doc_id}-{n}" for n in range(size)) for size in pair),
        )
        for doc_id, pair in enumerate(sizes)
    ]
    result = outcome(remove_similar_lines(documents(spark, rows)))
    assert result == compute_expected_similar_lines(rows, Fraction(4, 5))
    assert [result[doc_id][2] for doc_id, _ in rows] == [1, 1, 1, 1, 0, 1, 0]


def test_prefix_words_are_shuffled_once_for_both_join_sides(spark):
    rng = random.Random(4)
    rows = [
        (n, " ".join(f"w{w}" for w in rng.sample(range(20_000), 50)))
        for n in range(10_000)
    ]
    docs = documents(spark, rows).coalesce(1)
    with recording(spark) as metrics:
        assert (
            remove_similar_lines(docs).filter("n_lines = 1 AND n_removed = 0").count()
            == 10_000
        )
    # Each 50-word line has 11 probe words, 6 of which are also indexed.
    # Other stages shuffle one row per line or distinct word.
    large_shuffles = [
        count for count in metrics.rows_shuffled_by_stage.values() if count > 20_000
    ]
    assert len(large_shuffles) == 1 and 110_000 <= large_shuffles[0] < 120_000


def test_counts_and_ranks_words_in_one_scan_and_releases_cache(spark, tmp_path):
    rows = [(n, f"w{n} w{n % 7}\nw{n % 50}  w{n % 7}") for n in range(2_000)]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    texts = spark.read.parquet(f"{tmp_path}/docs").select(document_key(), "text")
    bounds = JaccardBounds(Fraction(4, 5))
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with recording(spark) as metrics, ExitStack() as cleanup:
        line_sets = build_line_sets(texts, bounds, cleanup)
        assert " AS levels" not in get_executed_plan(line_sets)
        actual = line_sets.collect()
    assert 2_000 <= metrics.rows_read < 2_100
    assert set(get_cached_rdds()) <= cached_before
    assert sorted(actual) == sorted(build_line_sets(texts, bounds).collect())


def test_frequency_level_matches_each_word_count(spark):
    counts = [1 + n % 37 for n in range(600)]
    text = "\n".join(" ".join([f"w{n}"] * count) for n, count in enumerate(counts))
    texts = documents(spark, [(1, text)]).select(document_key(), "text")
    line_sets = (
        build_line_sets(texts, JaccardBounds(Fraction(4, 5))).orderBy("spot").collect()
    )
    assert [row.prefix[0] >> 56 for row in line_sets] == [
        int(2 * math.log2(n + 1)) for n in counts
    ]


def test_resolved_cluster_lines_remove_longer_and_shorter_unresolved_lines(
    spark, tiny_slices
):
    base = [f"w{n}" for n in range(120)]
    cluster = [base + [f"own{n}-{k}" for k in range(n % 21)] for n in range(600)]
    cluster += [base[n:] for n in range(1, 21)]
    # These lines do not match the cluster's first lines, and only some match a later member.
    longer = [
        cluster[20 + 21 * n] + [f"more{n}-{k}" for k in range(30 + n)]
        for n in range(10)
    ]
    shorter = [base[40:], base[20:100], base[20:60] + base[81:]]
    lines = [*cluster, *longer, *shorter, base[20:] + [f"new{k}" for k in range(25)]]
    rows = [(n, " ".join(words)) for n, words in enumerate(lines)]
    result = outcome(remove_similar_lines(documents(spark, rows)))
    assert result == compute_expected_similar_lines(rows, Fraction(4, 5))
    assert [result[n][2] for n, _ in rows[len(cluster) :]] == [1] * 6 + [0] * 4 + [
        1,
        1,
        0,
        1,
    ]


def test_matches_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = compute_expected_similar_lines(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), Fraction(4, 5)
    )
    assert outcome(queries.similar_lines(spark, data_dir)) == expected
