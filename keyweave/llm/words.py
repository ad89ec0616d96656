"""Vectorized tokenization of Arrow text batches within a task."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words. Text ``i`` spans ``bounds[i]:bounds[i+1]``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return repeat_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - np.repeat(self.bounds[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of all bytes except ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def not_ascii_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII alphanumeric and non-ASCII bytes."""
    return in_range(data | 0x20, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)


def letters(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of Unicode letters and combining marks. ``data`` must be valid UTF-8."""
    mask = in_range(data | 0x20, "a", "z")
    non_ascii = np.flatnonzero(data >= 0x80)
    codes, inverse = np.unique(
        code_points(data[non_ascii].tobytes().decode()), return_inverse=True
    )
    is_letter = np.array(
        [unicodedata.category(chr(code))[0] in "LM" for code in codes], bool
    )
    byte_widths = 2 + (codes >= 0x800) + (codes >= 0x10000)
    mask[non_ascii] = np.repeat(is_letter[inverse], byte_widths[inverse])
    return mask


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of bytes in the inclusive ASCII range ``first`` to ``last``."""
    return (data >= ord(first)) & (data <= ord(last))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(
    texts: pa.Array,
    is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
    fold_ascii: bool = False,
) -> TokenizedTexts:
    """Tokenize into runs of bytes matching ``is_word_byte``, lowercasing A-Z if ``fold_ascii``."""
    data, offsets = text_bytes(texts)
    if fold_ascii:
        data = data + in_range(data, "A", "Z") * np.uint8(0x20)
    word_mask = is_word_byte(data)
    after_boundary = np.ones(len(data) + 1, bool)
    after_boundary[1:] = ~word_mask
    after_boundary[offsets] = True
    is_start = word_mask & after_boundary[:-1]
    word_bytes = data[word_mask]
    word_offsets = np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_start), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def lower_case(vocabulary: pa.Array) -> pa.Array:
    """Convert words to lowercase strings. The input must be valid UTF-8."""
    return pc.utf8_lower(vocabulary.cast(pa.string()))


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slice_by_budget(sizes, SLICE_BYTES):
            yield batch[row_slice]


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Return consecutive, non-empty slices that each fit ``budget``, excluding their last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def repeat_indices(counts: np.ndarray) -> np.ndarray:
    """Return an array with each index ``i`` repeated ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` for large integer arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array, n_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group. ``group_ids`` must be in ascending order."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def covered_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray | int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the words covered by any window, and each text's merged spans of them.

    Each span has a ``start`` and an exclusive ``end``, as word offsets within its text.
    """
    size = len(words.codes) + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(
        starts + lengths, minlength=size
    )
    covered = np.cumsum(deltas[:-1]) > 0
    joined = np.zeros(size, bool)
    joined[1:-1] = covered[1:] & covered[:-1]
    joined[words.bounds] = False
    first = np.flatnonzero(covered & ~joined[:-1])
    last = np.flatnonzero(covered & ~joined[1:])
    text_ids = np.searchsorted(words.bounds, first, "right") - 1
    offsets = words.bounds[text_ids]
    spans = pa.StructArray.from_arrays(
        [first - offsets, last + 1 - offsets], ["start", "end"]
    )
    return covered, group_into_lists(text_ids, spans, len(words.counts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every full sliding window of ``width`` values.

    The window size doubles at each step, so the cost is logarithmic in ``width``.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        # Both multipliers come from the SplitMix64 generator.
        mixed = (hashes[:-step] + np.uint64(seed + 1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        mixed *= np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(32)
        hashes = mixed
        current_width = current_width + step
    return hashes
