"""Remove duplicate passages from a corpus using fixed-size blocks as anchors.

Each text is split into blocks of half the minimum passage length, so every duplicate passage
contains a complete block. Duplicates are then found in two rounds of lookups:

1. Index the blocks and probe the index with a sliding window of the same length.
2. Extend each hit to every full-length window that contains it. A window is a duplicate if another
   hit extends to the same words. Duplicate windows are merged into maximal spans.

Windows are matched by hash rather than pairwise, so the cost is linear in the number of copies of a
passage, not quadratic. Texts are shuffled once, into shards. Probes and hits are shuffled as packed
hashes, and a shard emits each hash at most twice, so a frequent hash cannot overload a task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from keyweave.llm.tables import select_ids_and_texts
from keyweave.llm.words import (
    TokenizedTexts,
    covered_spans,
    distinct,
    index_in,
    group_into_lists,
    split_words,
    text_bytes,
    text_slices,
    window_hashes,
)
from keyweave.session import get_shuffle_partitions

_PROBES_SCHEMA = "bucket int, shard int, probes binary, anchors binary"
_HITS_SCHEMA = "shard int, bucket int, hits binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed_spans array<struct<start: long, end: long>>, kept_text binary"
)
_HALF_HASH_BITS = np.uint64(32)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that occurs more than once.

    All occurrences are removed, including the first. Duplicates within one text count, even if they
    overlap. Words are split on ASCII whitespace and compared exactly, using 64-bit hashes of whole
    windows. Each task holds about ``shard_bytes`` of text at a time.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans``
    (``start`` and exclusive ``end`` word offsets) and ``kept_text`` (the remaining words joined by
    spaces). A null text has no words. Ids are only passed through, so duplicate rows also count as
    repeats. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    texts = select_ids_and_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / shard_bytes)
    )
    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
    shards = texts.withColumn("shard", shard_id).groupBy("shard")
    search = _PassageSearch(min_words, n_shards)

    # Wrap bound methods, or Spark would count ``self`` as an argument and pass the grouping key.
    def apply_per_group(groups: GroupedData, func: Callable, schema: str) -> DataFrame:
        def wrapper(table: pa.Table) -> pa.Table:
            return func(table)

        return groups.applyInArrow(wrapper, schema)

    def apply_per_shard(hits: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = shards.cogroup(hits.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, shard_hits: func(shard, shard_hits), schema
        )

    probes = apply_per_group(shards, search.probe_blocks, _PROBES_SCHEMA)
    block_hits = apply_per_group(
        probes.groupBy("bucket"), search.match_blocks, _HITS_SCHEMA
    )
    extensions = apply_per_shard(block_hits, search.extend_hits, _PROBES_SCHEMA)
    duplicates = apply_per_group(
        extensions.groupBy("bucket"), search.match_extensions, _HITS_SCHEMA
    )
    result = apply_per_shard(duplicates, search.cut_repeats, _RESULT_SCHEMA)
    return result.withColumn("kept_text", col("kept_text").cast("string"))


@dataclass(frozen=True)
class _PassageSearch:
    """Grouped-map functions that each process one shard of texts or one bucket of hashes.

    The upper 32 bits of a hash select its bucket. Within a bucket, blocks are keyed by the lower 32
    bits only, which halves the largest shuffle. The extension step drops the few false positives.
    """

    min_words: int
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def probe_blocks(self, shard: pa.Table) -> pa.Table:
        """Emit a shard's blocks as anchors and all its block-length windows as probes."""
        probes, anchors = [], []
        for _, words in _words_by_slice(shard):
            starts, hashes = _hash_windows(words, words.hashes(), self.block_words)
            probes.append(hashes)
            anchors.append(hashes[words.positions()[starts] % self.block_words == 0])
        return self._questions(
            shard, np.concatenate(probes), np.concatenate(anchors), np.uint32
        )

    def match_blocks(self, probe_table: pa.Table) -> pa.Table:
        """Return the probes that match an anchor block and occur more than once."""
        return _match_probes(probe_table, "anchors", np.uint32)

    def extend_hits(self, shard: pa.Table, shard_hits: pa.Table) -> pa.Table:
        """Emit a probe for every ``min_words`` window that contains a block hit."""
        low_bits, counts = _unpack(shard_hits["hits"], np.uint32)
        buckets = np.repeat(shard_hits["bucket"].to_numpy().astype(np.uint64), counts)
        hit_keys = buckets << _HALF_HASH_BITS | low_bits
        extensions = []
        for _, words in _words_by_slice(shard):
            word_hashes = words.hashes()
            starts, hashes = _hash_windows(words, word_hashes, self.block_words)
            keys = self._bucket_of(hashes) << _HALF_HASH_BITS | hashes.astype(np.uint32)
            hit_starts = starts[index_in(keys, hit_keys) >= 0]
            cumulative_hits = np.cumsum(
                np.bincount(hit_starts + 1, minlength=len(word_hashes) + 1)
            )
            starts, hashes = _hash_windows(words, word_hashes, self.min_words)
            n_offsets = self.min_words - self.block_words + 1
            extensions.append(
                hashes[cumulative_hits[starts + n_offsets] > cumulative_hits[starts]]
            )
        return self._questions(
            shard, np.concatenate(extensions), hit_keys[:0], np.uint64
        )

    def match_extensions(self, probe_table: pa.Table) -> pa.Table:
        """Return the extended windows that occur more than once."""
        return _match_probes(probe_table, "probes", np.uint64)

    def cut_repeats(self, shard: pa.Table, shard_hits: pa.Table) -> pa.Table:
        """Remove the duplicate windows from a shard's texts."""
        duplicate_hashes, _ = _unpack(shard_hits["hits"], np.uint64)
        results = []
        for batch, words in _words_by_slice(shard):
            starts, hashes = _hash_windows(words, words.hashes(), self.min_words)
            duplicate_starts = starts[index_in(hashes, duplicate_hashes) >= 0]
            is_removed, spans = covered_spans(words, duplicate_starts, self.min_words)
            kept_words = words.vocabulary.take(words.codes[~is_removed])
            kept_by_doc = group_into_lists(
                words.owners()[~is_removed], kept_words, len(batch)
            )
            kept_text = pc.binary_join(kept_by_doc, pa.scalar(b" ", pa.large_binary()))
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - kept_by_doc.value_lengths().to_numpy(),
                "removed_spans": spans,
                "kept_text": kept_text.cast(pa.binary()),
            }
            results.append(pa.record_batch(columns))
        return pa.Table.from_batches(results)

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> _HALF_HASH_BITS) * np.uint64(self.buckets) >> _HALF_HASH_BITS

    def _questions(
        self, shard: pa.Table, probes: np.ndarray, anchors: np.ndarray, dtype: type
    ) -> pa.Table:
        def pack_by_bucket(sorted_hashes: np.ndarray) -> pa.Array:
            counts = np.bincount(
                self._bucket_of(sorted_hashes).astype(np.int64), minlength=self.buckets
            )
            return _pack(sorted_hashes.astype(dtype), counts)

        probes = np.sort(probes)
        capped_probes = np.concatenate(
            [probes[:2], probes[2:][probes[2:] != probes[:-2]]]
        )
        columns = {
            "bucket": np.arange(self.buckets, dtype=np.int32),
            "shard": pa.repeat(shard["shard"][0], self.buckets),
            "probes": pack_by_bucket(capped_probes),
            "anchors": pack_by_bucket(distinct(anchors)),
        }
        return _filter_non_empty(pa.table(columns), "probes")


def _match_probes(probe_table: pa.Table, index_col: str, dtype: type) -> pa.Table:
    """Return each shard's probes found in ``index_col`` that occur at least twice in the bucket."""
    probes, counts = _unpack(probe_table["probes"], dtype)
    match_ids = index_in(probes, _unpack(probe_table[index_col], dtype)[0]) + 1
    is_hit = (match_ids > 0) & (np.bincount(match_ids)[match_ids] > 1)
    hit_counts = np.add.reduceat(is_hit, np.cumsum(counts) - counts)
    hits = _pack(probes[is_hit], hit_counts)
    return _filter_non_empty(
        probe_table.select(["shard", "bucket"]).append_column("hits", hits), "hits"
    )


def _words_by_slice(shard: pa.Table) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in text_slices(shard.to_batches()):
        yield batch, split_words(batch["text"])


def _hash_windows(
    words: TokenizedTexts, word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every window that does not cross a text boundary."""
    starts = np.flatnonzero(words.remaining() >= width)
    return starts, window_hashes(word_hashes, width)[starts]


def _pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array whose i-th element holds the next ``counts[i]`` items."""
    offsets = np.append(0, np.cumsum(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(packed.combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _filter_non_empty(table: pa.Table, column: str) -> pa.Table:
    return table.filter(pc.greater(pc.binary_length(table[column]), 0))
