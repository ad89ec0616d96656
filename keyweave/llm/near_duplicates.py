"""Cluster near-duplicate documents using LSH banding of min-max hash signatures.

Documents with identical shingle sets are merged first. Each bucket's remaining members are then
compared with a single leader, which connects a cluster of near duplicates in a linear number of
comparisons. Only documents still in different components are compared further, so no connection
within a bucket is missed and no component is ever expanded into all of its pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial, reduce
from itertools import count
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from keyweave.files import empty_dataframe
from keyweave.llm.columns import exact_ratio
from keyweave.llm.components import connected_components
from keyweave.llm.minmax import (
    PARITY_LONGS,
    SIGNATURE_SCHEMA,
    SKETCH_PLANES,
    MinMaxHasher,
)
from keyweave.llm.tables import (
    ScratchSpace,
    select_ids_and_texts,
    salted_join,
    salted_join_pairs,
    materialize_table,
)

# Skip exact verification if a pair's sketch distance is more than this many standard deviations
# above the expected distance for a pair at the threshold.
_SKETCH_TOLERANCE = 5.5
_COMPARISONS_PER_SALT = 1_000_000
# Shingle set summary stored with each bucket member.
_SUMMARY_COLUMNS = ("n_shingles", "sketch", "parity")


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Cluster documents whose word shingle sets have Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. Every match is verified on the full
    shingle sets. With the default bands, the false negative rate is about three in a million at
    similarity 0.8 and far lower for more similar pairs. A lower threshold needs shorter bands.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether the row has that id). A text shorter than a
    shingle counts as one shingle. Rows with no words or a null id are never matched and are kept.
    Rows that share an id are treated as one document with the matches of all its texts. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    exact_threshold = exact_ratio(threshold)
    texts = select_ids_and_texts(docs)
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.table(texts.mapInArrow(hasher.sign, SIGNATURE_SCHEMA))
        valid_signatures = signatures.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        distinct_sets = scratch.table(
            valid_signatures.groupBy("digest", "buckets", *_SUMMARY_COLUMNS).agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        canonical_ids = distinct_sets.filter(col("copies") > 1).select(
            "digest", col("doc_id").alias("first")
        )
        duplicates = salted_join(
            valid_signatures.select("digest", "doc_id"),
            canonical_ids,
            ["digest"],
            "doc_id",
        )
        edges = _find_similarity_edges(
            distinct_sets, texts, exact_threshold, hasher, scratch
        )
        components = connected_components(
            edges.union(duplicates.select("doc_id", "first")), scratch
        )
        result = signatures.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            isnull("component_id").alias("kept"),
        )
        return materialize_table(result, "near-duplicates")


def _find_similarity_edges(
    distinct_sets: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    hasher: MinMaxHasher,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return enough verified edges to connect all similar shingle sets that share a bucket."""
    members = _shared_bucket_members(distinct_sets, scratch)
    texts = scratch.table(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    components = empty_dataframe(
        distinct_sets.sparkSession, "doc_id long, component_id long"
    )
    compared_pairs = empty_dataframe(
        distinct_sets.sparkSession, "doc_id long, other_id long, similar boolean"
    )
    prev_n_pending_pairs = math.inf
    for iteration in count():
        labelled_members = members.join(components, "doc_id", "left").withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        buckets = scratch.table(
            _find_multi_component_buckets(labelled_members, iteration)
        )
        n_pending_pairs, n_pending_members = buckets.agg(
            F.sum(col("outsiders").cast("double") * col("size")), F.sum("size")
        ).first()
        if not n_pending_pairs:
            return components
        pending = salted_join(labelled_members, buckets, ["bucket"], "doc_id")
        # Try new leaders while that saves work. The last iteration covers all remaining pairs.
        is_last = (
            iteration > 0
            and not 2 * n_pending_members < n_pending_pairs < prev_n_pending_pairs / 2
        )
        candidates = (
            _pair_across_components(scratch.table(pending))
            if is_last
            else _pair_with_leaders(pending)
        )
        pairs = candidates.filter(_may_be_similar(threshold, hasher)).select(
            greatest("doc_id", "other.doc_id").alias("doc_id"),
            least("doc_id", "other.doc_id").alias("other_id"),
        )
        pairs = scratch.table(
            pairs.distinct().join(compared_pairs, ["doc_id", "other_id"], "left_anti")
        )
        pair_results = scratch.table(
            _verify_pairs(pairs, texts, threshold, hasher.shingle_words)
        )
        edges = components.union(pair_results.filter("similar").drop("similar"))
        if is_last:
            return edges
        components = connected_components(edges, scratch)
        compared_pairs = compared_pairs.union(pair_results)
        prev_n_pending_pairs = n_pending_pairs


def _shared_bucket_members(
    distinct_sets: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the summary columns for buckets with multiple members."""
    entries = distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = scratch.table(
        entries.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    members = salted_join(entries, shared_buckets, ["bucket"], "doc_id")
    return scratch.table(
        members.join(distinct_sets.select("doc_id", *_SUMMARY_COLUMNS), "doc_id")
    )


def _member_struct() -> Column:
    return struct("doc_id", "component_id", *_SUMMARY_COLUMNS)


def _find_multi_component_buckets(members: DataFrame, iteration: int) -> DataFrame:
    """Return buckets that span multiple components, each with a ``leader`` from its largest one.

    The first iteration picks the smallest id, so a cluster's buckets share a leader and produce
    the same candidate pairs.
    """
    sort_key = xxhash64("doc_id", lit(iteration)) if iteration else col("doc_id")
    bucket_components = members.groupBy("bucket", "component_id").agg(
        F.count("*").alias("size"),
        F.min(struct(sort_key.alias("turn"), _member_struct().alias("member"))).alias(
            "first"
        ),
    )
    return (
        bucket_components.groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
            min_by("first.member", struct(-col("size"), "first.turn")).alias("leader"),
        )
        .filter(col("outsiders") > 0)
    )


def _is_outside_leader_component(component_col: str) -> Column:
    return col(component_col) != col("leader.component_id")


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each member outside its bucket's largest component with the leader, as ``other``."""
    return members.filter(_is_outside_leader_component("component_id")).withColumn(
        "other", col("leader")
    )


def _pair_across_components(members: DataFrame) -> DataFrame:
    """Pair members outside a bucket's largest component with each ``other`` in a different one."""
    n_comparisons = col("outsiders").cast("double") * col("size")
    n_salts = least(ceil(n_comparisons / _COMPARISONS_PER_SALT), col("outsiders"))
    salted = members.filter(_is_outside_leader_component("component_id")).withColumn(
        "lane", pmod(xxhash64("doc_id"), n_salts)
    )
    replicated = members.select(
        "bucket",
        explode(sequence(lit(0), n_salts - 1)).alias("lane"),
        _member_struct().alias("other"),
    )
    return salted.join(replicated, ["bucket", "lane"]).filter(
        (col("other.component_id") < col("component_id"))
        | ~_is_outside_leader_component("other.component_id")
    )


def _may_be_similar(threshold: Fraction, hasher: MinMaxHasher) -> Column:
    """Check from their summaries whether a member and ``other`` could meet the threshold.

    Set sizes and parity bits give a guaranteed bound, which is tight for short texts. Long texts
    can only be pruned by their sketches.
    """

    def count_sketch_mismatches(long_index: int) -> Column:
        indices = range(
            long_index, SKETCH_PLANES * hasher.plane_longs, hasher.plane_longs
        )
        plane_diffs = (
            col("sketch")[i].bitwiseXOR(col("other.sketch")[i]) for i in indices
        )
        return bit_count(reduce(lambda acc, diff: acc.bitwiseOR(diff), plane_diffs))

    mismatch_prob = float(1 - threshold) * (1 - 0.5**SKETCH_PLANES)
    expected_mismatches = hasher.length * mismatch_prob
    max_mismatches = expected_mismatches + _SKETCH_TOLERANCE * math.sqrt(
        expected_mismatches * (1 - mismatch_prob) + 1
    )
    size = col("n_shingles")
    other_size = col("other.n_shingles")
    parity_diffs = (
        col("parity")[i].bitwiseXOR(col("other.parity")[i]) for i in range(PARITY_LONGS)
    )
    min_symmetric_diff = greatest(
        F.abs(size - other_size), reduce(add, map(bit_count, parity_diffs))
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        min_symmetric_diff * max_diff_ratio.denominator
        <= (size + other_size) * max_diff_ratio.numerator
    ) & (
        reduce(add, map(count_sketch_mismatches, range(hasher.plane_longs)))
        <= max_mismatches
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Flag each pair as ``similar`` if its exact Jaccard similarity meets the threshold."""
    texts = texts.withColumn("text", col("text").cast("binary"))
    return salted_join_pairs(pairs, texts, texts.toDF("other_id", "other")).mapInArrow(
        partial(_compare_texts, threshold, shingle_words),
        "doc_id long, other_id long, similar boolean",
    )


def _compare_texts(
    threshold: Fraction, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
        )

    def is_similar(text: pa.Scalar, other_text: pa.Scalar) -> bool:
        shingles = get_shingles(text.as_py())
        other_shingles = get_shingles(other_text.as_py())
        n_shared = len(shingles & other_shingles)
        return n_shared > 0 and n_shared >= threshold * (
            len(shingles) + len(other_shingles) - n_shared
        )

    for batch in batches:
        similar = pa.array(map(is_similar, batch["text"], batch["other"]), pa.bool_())
        yield batch.select(["doc_id", "other_id"]).append_column("similar", similar)
