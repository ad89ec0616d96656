"""Benchmark contamination detection using a prefix-filtered containment join.

A benchmark window is represented as a set of shingles (word bigrams) with their offsets. A document
span that contains enough of that set must contain one of its few rarest shingles, so only those are
joined with the documents' shingles. Each match gives a candidate start position, which is verified
word by word if the window fits within the document.

The benchmark is the build side of the join. It is sent to tasks in size-bounded blocks, so
documents are never shuffled, and a passage shared by millions of them does not become a hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from keyweave.llm.columns import document_key, exact_ratio
from keyweave.llm.tables import select_ids_and_texts, materialize_table
from keyweave.llm.words import (
    TokenizedTexts,
    covered_spans,
    distinct,
    index_in,
    group_into_lists,
    not_ascii_punctuation,
    concat_ranges,
    slice_by_budget,
    split_words,
    text_slices,
)

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CANDIDATE_BATCH_SIZE = 100_000
# Reserved token ids for padding short windows and for out-of-vocabulary words. Others start at 2.
_NO_WORD, _UNKNOWN_WORD = 0, 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_containment: float = 1.0,
    min_hit_ratio: float = 0.05,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the word spans in each document that match a benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is ``window_words`` consecutive words of an
    item, or the whole item if shorter. It matches a document span of the same length if at least
    ``min_containment`` of its bigrams appear at the same offsets; 1 requires an exact match.
    The documents are scanned twice for every ``block_bytes`` of benchmark text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (``start`` and
    exclusive ``end``, in words), the sorted matching ``item_ids``, and ``contaminated``, which is
    true if there are hits and they cover at least ``min_hit_ratio`` of the words. Null texts have
    no words. Duplicate items count once, and an item with a null id produces hits but is not
    listed. An empty benchmark produces no hits, and empty input returns no rows. Texts are never
    truncated, and other columns are ignored.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, not {window_words}")
    containment = exact_ratio(min_containment)
    hit_ratio = exact_ratio(min_hit_ratio)
    texts = select_ids_and_texts(docs).select("*", document_key())
    schema = (
        "doc_id long, document struct<id: long, version: int>, n_words long,"
        f" hit_spans {_SPANS_TYPE}, item_ids array<{dict(benchmark.dtypes)['item_id']}>"
    )

    def search_block(items: pa.Table) -> DataFrame:
        windows = _build_windows(items, window_words)
        index = _build_prefix_index(
            windows, _count_corpus_shingles(texts, windows), containment
        )
        return texts.mapInArrow(partial(_mark_hits, windows, index), schema)

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    result = search_block(next(blocks))
    extra_hits = [
        materialize_table(search_block(items).filter(F.size("hit_spans") > 0), "hits")
        for items in blocks
    ]
    if extra_hits:
        result = _merge_block_hits(result, reduce(DataFrame.union, extra_hits))
    n_hit = aggregate(
        "hit_spans", lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
    )
    meets_threshold = (
        col("n_hit") * hit_ratio.denominator >= col("n_words") * hit_ratio.numerator
    )
    return result.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "hit_spans",
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
    ).withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The distinct windows of one benchmark block, as rows of token ids.

    Window ``i`` belongs to ``item_ids`` at ``items[item_bounds[i]:item_bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray

    def numbers_of(self, words: TokenizedTexts) -> np.ndarray:
        """Map each document word to its token id in the benchmark vocabulary."""
        return (index_in(words.vocabulary, self.vocabulary) + _UNKNOWN_WORD + 1)[
            words.codes
        ]

    def shingles_in(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the benchmark shingles found in ``token_ids``."""
        in_vocab = token_ids != _UNKNOWN_WORD
        positions = np.flatnonzero(in_vocab[:-1] & in_vocab[1:])
        keys = _shingle_keys(token_ids[positions], token_ids[positions + 1])
        if (self.lengths == 1).any():
            positions = np.concatenate([positions, np.flatnonzero(in_vocab)])
            keys = np.concatenate([keys, _shingle_keys(token_ids[in_vocab], _NO_WORD)])
        shingle_ids = index_in(keys, self.shingles)
        return positions[shingle_ids >= 0], shingle_ids[shingle_ids >= 0]


@dataclass(frozen=True)
class _PrefixIndex:
    """Inverted index from each shingle to the windows whose prefix contains it.

    The postings of shingle ``s`` are at ``bounds[s]:bounds[s + 1]`` in ``windows`` and ``offsets``.
    """

    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray


def _shingle_keys(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def _shingle_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of each window's shingle offsets. A one-word window counts as one shingle."""
    return np.arange(width) < np.maximum(lengths - 1, 1)[:, None]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Split distinct items into blocks, each within ``block_bytes`` excluding its longest item."""
    items = benchmark.select("item_id", "text").filter(length("text") > 0).distinct()
    size = octet_length("text")
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        max_size = block_sizes.agg(F.max("load")).first()[0] or 0
        if max_size <= block_bytes:
            return (items.filter(block_id == i).toArrow() for i in range(n_blocks))
        n_blocks = math.ceil(1.1 * n_blocks * max_size / block_bytes)


def _build_windows(items: pa.Table, window_words: int) -> _BenchmarkWindows:
    words = split_words(
        items["text"].combine_chunks(), not_ascii_punctuation, fold_ascii=True
    )
    remaining = words.remaining()
    starts = np.flatnonzero((remaining >= window_words) | (words.positions() == 0))
    offsets = np.arange(max(window_words, 2))
    mask = offsets < np.minimum(remaining[starts], window_words)[:, None]
    token_ids = (words.codes + _UNKNOWN_WORD + 1).take(
        starts[:, None] + offsets, mode="clip"
    )
    rows, window_ids = np.unique(
        np.where(mask, token_ids, _NO_WORD), axis=0, return_inverse=True
    )
    lengths = (rows != _NO_WORD).sum(axis=1)
    keys = _shingle_keys(rows[:, :-1], rows[:, 1:])
    window_items = distinct(window_ids << 32 | words.owners()[starts])
    return _BenchmarkWindows(
        vocabulary=words.vocabulary,
        words=rows,
        lengths=lengths,
        shingles=distinct(keys[_shingle_mask(lengths, keys.shape[1])]),
        item_ids=items["item_id"].combine_chunks(),
        items=window_items & 0xFFFFFFFF,
        item_bounds=np.searchsorted(window_items >> 32, np.arange(len(rows) + 1)),
    )


def _count_corpus_shingles(texts: DataFrame, windows: _BenchmarkWindows) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across the corpus."""
    totals = (
        texts.select("text")
        .mapInArrow(partial(_count_shingles, windows), "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(len(windows.shingles), np.int64)
    counts[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_shingles(
    windows: _BenchmarkWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(windows.shingles), np.int64)
    for batch in text_slices(batches):
        words = split_words(batch["text"], not_ascii_punctuation, fold_ascii=True)
        _, shingle_ids = windows.shingles_in(windows.numbers_of(words))
        counts += np.bincount(shingle_ids, minlength=len(counts))
    yield pa.record_batch(
        {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _build_prefix_index(
    windows: _BenchmarkWindows, counts: np.ndarray, containment: Fraction
) -> _PrefixIndex:
    """Index each window by its ``m + 1`` rarest shingles, where a match may miss at most ``m``."""
    keys = _shingle_keys(windows.words[:, :-1], windows.words[:, 1:])
    has_shingle = _shingle_mask(windows.lengths, keys.shape[1])
    shingle_ids = np.where(has_shingle, np.searchsorted(windows.shingles, keys), 0)
    frequencies = np.where(has_shingle, counts[shingle_ids], np.iinfo(np.int64).max)
    frequency_order = np.argsort(frequencies, axis=1, kind="stable")
    sizes = has_shingle.sum(axis=1)
    min_overlap = -(-sizes * containment.numerator // containment.denominator)
    window_ids, ranks = np.nonzero(
        np.arange(keys.shape[1]) <= (sizes - min_overlap)[:, None]
    )
    offsets = frequency_order[window_ids, ranks]
    prefix_shingles = shingle_ids[window_ids, offsets]
    order = np.argsort(prefix_shingles, kind="stable")
    bounds = np.searchsorted(prefix_shingles[order], np.arange(len(counts) + 1))
    return _PrefixIndex(bounds, window_ids[order], offsets[order], min_overlap)


def _find_occurrences(
    windows: _BenchmarkWindows, index: _PrefixIndex, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and window ids of verified matches, in size-bounded batches."""
    token_ids = windows.numbers_of(words)
    positions, shingle_ids = windows.shingles_in(token_ids)
    posting_starts = index.bounds[shingle_ids]
    n_postings = index.bounds[shingle_ids + 1] - posting_starts
    words_before = words.positions()
    words_remaining = words.remaining()
    for batch in slice_by_budget(n_postings, _CANDIDATE_BATCH_SIZE):
        postings = concat_ranges(posting_starts[batch], n_postings[batch])
        hit_positions = np.repeat(positions[batch], n_postings[batch])
        candidates = index.windows[postings]
        offsets = index.offsets[postings]
        start_in_bounds = offsets <= words_before[hit_positions]
        end_in_bounds = (
            windows.lengths[candidates] - offsets <= words_remaining[hit_positions]
        )
        in_bounds = start_in_bounds & end_in_bounds
        starts = (hit_positions - offsets)[in_bounds]
        candidates = candidates[in_bounds]
        expected = windows.words[candidates]
        actual = token_ids.take(
            starts[:, None] + np.arange(expected.shape[1]), mode="clip"
        )
        matches = (actual == expected) | (expected == _NO_WORD)
        has_shingle = _shingle_mask(windows.lengths[candidates], expected.shape[1] - 1)
        overlap = (matches[:, :-1] & matches[:, 1:] & has_shingle).sum(axis=1)
        verified = overlap >= index.needed[candidates]
        yield starts[verified], candidates[verified]


def _mark_hits(
    windows: _BenchmarkWindows, index: _PrefixIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"], not_ascii_punctuation, fold_ascii=True)
        row_ids = words.owners()
        max_lengths = np.zeros(len(row_ids), np.int64)
        row_windows = np.empty(0, np.int64)
        for starts, window_ids in _find_occurrences(windows, index, words):
            np.maximum.at(max_lengths, starts, windows.lengths[window_ids])
            row_windows = distinct(
                np.concatenate([row_windows, row_ids[starts] << 32 | window_ids])
            )
        starts = np.flatnonzero(max_lengths)
        item_starts = windows.item_bounds[row_windows & 0xFFFFFFFF]
        n_items = windows.item_bounds[(row_windows & 0xFFFFFFFF) + 1] - item_starts
        items = windows.items[concat_ranges(item_starts, n_items)]
        row_items = distinct(np.repeat(row_windows >> 32, n_items) << 32 | items)
        item_ids = windows.item_ids.take(row_items & 0xFFFFFFFF)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "document": batch["document"],
                "n_words": words.counts,
                "hit_spans": covered_spans(words, starts, max_lengths[starts])[1],
                "item_ids": group_into_lists(row_items >> 32, item_ids, len(batch)),
            }
        )


def _merge_block_hits(result: DataFrame, extra_hits: DataFrame) -> DataFrame:
    """Merge in hits from other benchmark blocks, each with at most one span array per document."""
    hits_by_doc = extra_hits.groupBy("document").agg(
        flatten(collect_set("hit_spans")).alias("more_spans"),
        flatten(collect_set("item_ids")).alias("more_items"),
    )
    return result.join(hits_by_doc, "document", "left").withColumns(
        {
            "hit_spans": coalesce(
                _merge_spans(concat("hit_spans", "more_spans")), "hit_spans"
            ),
            "item_ids": coalesce(concat("item_ids", "more_items"), "item_ids"),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans."""

    def add_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end", greatest(last["end"], span["end"]))
        previous = F.slice(acc, 1, F.size(acc) - 1)
        return when(
            span["start"] <= last["end"], concat(previous, array(merged))
        ).otherwise(concat(acc, array(span)))

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), add_span)
