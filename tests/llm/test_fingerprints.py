"""Test fingerprints against a reference implementation and exact shingle-set Jaccard similarity."""

import random
from statistics import mean

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from keyweave.llm.fingerprints import Fingerprinter
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, get_executed_plan, split
from tests.support import table


def spark_xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state - (state >> 63 << 64)


def compute_expected_fingerprint(text: str | None, bins: int, bits: int) -> str:
    def encode_int(number: int, size: int) -> bytes:
        return number.to_bytes(size, "little", signed=True)

    word_hashes = [encode_int(spark_xxhash64(word.encode()), 8) for word in split(text)]
    min_hashes = {}
    for shingle_hash in sorted(
        spark_xxhash64(*word_hashes[n : n + 5])
        for n in range(max(len(word_hashes) - 4, 1))
    ):
        min_hashes.setdefault(shingle_hash * bins >> 64, shingle_hash)
    packed = 0
    for bin_id in range(-bins // 2, bins // 2):
        probes = sorted(
            range(-bins // 2, bins // 2),
            key=lambda n: spark_xxhash64(encode_int(bin_id, 4), encode_int(n, 4)),
        )
        source_bin = next(probe for probe in [bin_id, *probes] if probe in min_hashes)
        packed = (
            packed << bits
            | spark_xxhash64(
                encode_int(min_hashes[source_bin], 8), encode_int(bin_id, 4)
            )
            % 2**bits
        )
    return f"{packed:0{bins * bits // 4}x}"


def compute_similarities(spark, pairs, fingerprinter: Fingerprinter) -> list[float]:
    fingerprints = table(spark, pairs, "a string, b string").select(
        *(fingerprinter.fingerprint(col(name)).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in fingerprints.select(
            fingerprinter.likeness(fingerprints.a, fingerprints.b)
        ).collect()
    ]


@pytest.mark.parametrize(("bins", "bits"), [(128, 4), (32, 1), (64, 16)])
def test_edge_case_short_and_long_texts_match_reference(spark, bins, bits):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, n)) for n in (5, 6, 40, 300, 100_000)),
    ]
    fingerprints = table(spark, zip(texts), "text string").select(
        Fingerprinter(bins=bins, bits=bits).fingerprint(col("text"))
    )
    assert [row[0] for row in fingerprints.collect()] == [
        compute_expected_fingerprint(t, bins, bits) for t in texts
    ]


@pytest.mark.parametrize(("shingles", "bits"), [(12, 4), (12, 1), (600, 2)])
def test_similarity_is_unbiased_with_sparse_bins_and_few_bits(spark, shingles, bits):
    texts = (
        [f"{pair}-{n}" for n in range(shingles * 4 // 3 + 4)] for pair in range(300)
    )
    pairs = [
        (" ".join(words[: shingles + 4]), " ".join(words[-shingles - 4 :]))
        for words in texts
    ]
    assert mean(
        compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    ) == pytest.approx(0.5, abs=0.02)


def test_similarity_is_one_for_equivalent_texts_and_low_for_distinct_words(spark):
    pairs = [(None, ""), ("a b", "a\n b "), *((f"a{n}", f"b{n}") for n in range(200))]
    similarities = compute_similarities(spark, pairs, Fingerprinter())
    assert similarities[:2] == [1, 1]
    assert all(0 <= similarity < 0.15 for similarity in similarities[2:])


def test_plan_tokenizes_once_and_has_no_shuffle(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    fingerprints = docs.select(Fingerprinter().fingerprint(docs.text).alias("print"))
    assert get_executed_plan(fingerprints).count("regexp_extract_all") == 1
    assert "Exchange" not in get_executed_plan(fingerprints)


def test_similarity_is_null_for_null_fingerprint(spark):
    similarity = Fingerprinter().likeness(lit("0" * 128), lit(None).cast("string"))
    assert spark.range(1).select(similarity).first()[0] is None
