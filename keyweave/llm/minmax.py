"""Min-max hashing (Ji et al., 2013): each permutation of the shingles gives two MinHash values."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from keyweave.llm.words import (
    TokenizedTexts,
    distinct,
    concat_ranges,
    split_words,
    text_slices,
    window_hashes,
)

SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch array<long>,"
    " parity array<long>"
)

# Number of bits a sketch keeps per signature value, each stored in its own bit plane.
SKETCH_PLANES = 2
# Each shingle toggles one bit of a set's parity bitmap, so every bit that differs between two sets
# implies at least one shingle in their symmetric difference.
PARITY_LONGS = 16


def shingle_hashes(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text.

    A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
    """
    padded_sizes = words.counts + shingle_words - 1
    starts = np.cumsum(padded_sizes) - padded_sizes
    padded = np.zeros(padded_sizes.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return window_hashes(padded, shingle_words)[concat_ranges(starts, counts)], counts


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes signatures of ``bands * band_rows`` values using half as many permutations.

    The probability that two sets share a minimum equals their Jaccard similarity, and likewise for
    a maximum. The two events are negatively correlated, which reduces variance. Each LSH band holds
    only minima or only maxima, so its values are independent.
    """

    shingle_words: int = 5
    bands: int = 42
    band_rows: int = 6

    def __post_init__(self):
        if self.bands % 2 or min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("sizes must be positive, and the number of bands even")

    @property
    def length(self) -> int:
        """Number of values in a signature."""
        return self.bands * self.band_rows

    @property
    def plane_longs(self) -> int:
        """Number of longs in one bit plane of a sketch."""
        return math.ceil(self.length / 64)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each hash set's signature: all minima, then all maxima. Empty sets get zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        values = np.concatenate(sets).astype(np.uint32)
        permuted = np.empty_like(values)
        n_permutations = self.length // 2
        extrema = np.zeros((2, n_permutations, len(sets)), np.uint32)
        for i, (multiplier, offset) in enumerate(
            _generate_odd_constants(n_permutations, 2).astype(np.uint32)
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += offset
            extrema[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return np.ascontiguousarray(extrema.reshape(self.length, len(sets)).T)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle set size, digest, per-band buckets, sketch and parity bits."""
        for batch in text_slices(batches):
            words = split_words(batch["text"], fold_ascii=True)
            hashes, counts = shingle_hashes(words, self.shingle_words)
            sets = [
                distinct(text_hashes)
                for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
            ]
            rehashed = self.signatures(sets) * _generate_odd_constants(self.length)
            buckets = rehashed.reshape(len(batch), self.bands, self.band_rows).sum(
                axis=2
            )
            planes = np.zeros(
                (len(batch), SKETCH_PLANES, 64 * self.plane_longs), np.uint8
            )
            for plane in range(SKETCH_PLANES):
                planes[:, plane, : self.length] = rehashed >> np.uint64(
                    63 - plane
                ) & np.uint64(1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "buckets": _to_long_list_array(buckets),
                    "sketch": _to_long_list_array(
                        np.packbits(planes.reshape(len(batch), -1), axis=1)
                    ),
                    "parity": _to_long_list_array(
                        np.array([_parity_bitmap(shingles) for shingles in sets])
                    ),
                }
            )


def _parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    bit_indices = (hashes >> np.uint64(32)).astype(np.int64) % (64 * PARITY_LONGS)
    return np.packbits(np.bincount(bit_indices, minlength=64 * PARITY_LONGS) & 1)


def _generate_odd_constants(*shape: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit constants that are deterministic across machines."""
    seeds = range(math.prod(shape))
    constants = [
        xxhash.xxh3_64_intdigest(repr(shape).encode(), seed) | 1 for seed in seeds
    ]
    return np.array(constants, np.uint64).reshape(shape)


def _to_long_list_array(matrix: np.ndarray) -> pa.ListArray:
    longs = matrix.view(np.int64)
    offsets = np.arange(len(longs) + 1, dtype=np.int32) * longs.shape[1]
    return pa.ListArray.from_arrays(offsets, longs.ravel())
