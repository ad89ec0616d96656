"""Language-agnostic statistics that distinguish prose from menus, all-caps and repetitive text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyweave.llm.tables import select_ids_and_texts
from keyweave.llm.words import (
    TokenizedTexts,
    in_range,
    split_words,
    text_bytes,
    text_slices,
    window_hashes,
)

STATISTICS = (
    "n_bytes",
    "n_words",
    "n_lines",
    "bytes_per_word",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "non_ascii_share",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
    "finished_line_share",
)

_SENTENCE_ENDS = list(b".!?\"'")
_PUNCTUATION = list(b".,;:!?\"'()-")


def text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and the ``STATISTICS`` of each row's full text.

    Words are split on ASCII whitespace, and empty lines are ignored. Ratios with a zero denominator
    are 0, so every statistic is 0 for a null or empty text.
    """
    df = select_ids_and_texts(docs, *passthrough_cols)
    schema = df.drop("text").schema
    for name in STATISTICS:
        schema = schema.add(name, "double")
    return df.mapInArrow(_compute_batch_stats, schema)


def _compute_batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"], fold_ascii=True)
        lines = split_words(batch["text"], lambda data: (data != 0x0A) & (data != 0x0D))
        stats = {
            **_compute_byte_stats(batch["text"]),
            **_compute_word_stats(words),
            **_compute_line_stats(lines),
            "words_per_line": _safe_ratio(words.counts, lines.counts),
        }
        result = batch.drop_columns("text")
        for name in STATISTICS:
            result = result.append_column(name, pa.array(stats[name], pa.float64()))
        yield result


def _compute_byte_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    values = np.arange(256)
    is_punctuation = np.isin(values, _PUNCTUATION)
    is_alphanumeric = in_range(values | 0x20, "a", "z") | in_range(values, "0", "9")
    masks = {
        "upper_case_share": in_range(values, "A", "Z"),
        "digit_share": in_range(values, "0", "9"),
        "punctuation_share": is_punctuation,
        "symbol_share": in_range(values, "!", "~") & ~is_alphanumeric & ~is_punctuation,
        "non_ascii_share": values >= 0x80,
    }
    classes = np.select(list(masks.values()), range(len(masks)), len(masks)).astype(
        np.uint8
    )[data]
    ratios = {
        name: _segment_means(classes == i, offsets) for i, name in enumerate(masks)
    }
    return {"n_bytes": np.diff(offsets), **ratios}


def _compute_word_stats(words: TokenizedTexts) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(words.vocabulary)
    lengths = np.diff(offsets)[words.codes]
    is_letterless = (
        _segment_means(in_range(data, "a", "z") | (data >= 0x80), offsets) == 0
    )
    text_ids = words.owners()
    remaining = words.remaining()
    n_texts = len(words.counts)
    equals_next = (words.codes == np.roll(words.codes, -1)) & (remaining > 1)
    n_distinct, mode_counts = _distinct_and_mode_counts(text_ids, words.codes, n_texts)
    starts = np.flatnonzero(remaining >= 3)
    trigrams = (window_hashes(words.hashes(), 3)[starts] >> np.uint64(24)).astype(
        np.int64
    )
    n_distinct_trigrams, _ = _distinct_and_mode_counts(
        text_ids[starts], trigrams, n_texts
    )
    return {
        "n_words": words.counts,
        "bytes_per_word": _segment_means(lengths, words.bounds),
        "short_word_share": _segment_means(lengths <= 3, words.bounds),
        "letterless_word_share": _segment_means(
            is_letterless[words.codes], words.bounds
        ),
        "distinct_word_share": _safe_ratio(n_distinct, words.counts),
        "top_word_share": _safe_ratio(mode_counts, words.counts),
        "doubled_word_share": _segment_means(equals_next, words.bounds),
        "distinct_trigram_share": _safe_ratio(n_distinct_trigrams, words.counts - 2),
    }


def _compute_line_stats(lines: TokenizedTexts) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(lines.vocabulary)
    ends_sentence = np.isin(data[offsets[1:] - 1], _SENTENCE_ENDS)
    n_distinct, _ = _distinct_and_mode_counts(
        lines.owners(), lines.codes, len(lines.counts)
    )
    return {
        "n_lines": lines.counts,
        "distinct_line_share": _safe_ratio(n_distinct, lines.counts),
        "finished_line_share": _segment_means(ends_sentence[lines.codes], lines.bounds),
    }


def _distinct_and_mode_counts(
    text_ids: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct value count and mode frequency. Values must fit in 40 bits."""
    packed_keys, counts = np.unique(text_ids << 40 | values, return_counts=True)
    mode_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(mode_counts, packed_keys >> 40, counts)
    return np.bincount(packed_keys >> 40, minlength=n_texts), mode_counts


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    sums = np.zeros(len(sizes), np.int64)
    sums[sizes > 0] = np.add.reduceat(values, offsets[:-1][sizes > 0], dtype=np.int64)
    return _safe_ratio(sums, sizes)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
