"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

One-permutation hashing assigns shingles to bins and keeps each bin's minimum hash (Li, Owen and
Zhang, 2012). Densification fills each empty bin from the first non-empty bin in its own random
probe order (Shrivastava, 2017). As in b-bit MinHash, only a few low bits per bin are stored (Li and
König, 2010), and comparisons correct for the resulting random collisions. The implementation uses
only built-in Spark functions and requires no shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_entries,
    map_keys,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from keyweave.llm.columns import let, extract_words

# Fingerprints are packed and compared in groups of this many bits.
_GROUP_BITS = 32
_GROUP_DIGITS = _GROUP_BITS // 4


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``bins * bits`` bits, comparable only if their settings match."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4

    def __post_init__(self):
        if self.bins < _GROUP_BITS or self.bins.bit_count() != 1:
            raise ValueError(
                f"bins must be a power of two from {_GROUP_BITS} on, not {self.bins}"
            )
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and shingle_words at least 1"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text as a lowercase hex string.

        Words are split on ASCII whitespace and are case-sensitive. A text shorter than a shingle
        counts as one shingle, so null, empty and blank texts all have the same fingerprint.
        """
        hashes = transform(
            extract_words(coalesce(text, lit(""))), lambda word: xxhash64(word)
        )
        sorted_hashes = sort_array(let(hashes, self._shingles))
        return let(let(let(sorted_hashes, self._minima), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _GROUP_BITS, self.bits))

        def count_mismatches(start: int) -> Column:
            left_group, right_group = (
                conv(substring(fingerprint, start, _GROUP_DIGITS), 16, 10).cast("long")
                for fingerprint in (left, right)
            )

            def count_nonzero_bins(diff: Column) -> Column:
                shifted = (shiftright(diff, n) for n in range(self.bits))
                folded = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
                return bit_count(folded.bitwiseAND(low_bit_mask))

            return let(left_group.bitwiseXOR(right_group), count_nonzero_bins)

        starts = range(1, self.bins * self.bits // 4, _GROUP_DIGITS)
        match_rate = 1 - reduce(add, map(count_mismatches, starts)) / self.bins
        collision_prob = 0.5**self.bits
        corrected = (match_rate - collision_prob) / (1 - collision_prob)
        return let(corrected, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingles(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts, lambda n: xxhash64(F.slice(words, n, self.shingle_words))
        )

    def _bin(self, shingle: Column) -> Column:
        """Use the signed high bits as the bin id, so that sorting by hash also sorts by bin."""
        return shiftright(shingle, 65 - self.bins.bit_length()).cast("int")

    def _minima(self, sorted_hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash."""
        min_hashes = F.filter(
            sorted_hashes,
            lambda h, i: ~self._bin(h).eqNullSafe(self._bin(get(sorted_hashes, i - 1))),
        )
        return map_from_entries(
            transform(min_hashes, lambda h: struct(self._bin(h), h))
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins by densification and return the b-bit value of every bin."""

        def get_bin_value(bin_id: Column) -> Column:
            # The lowest rank identifies the first non-empty bin in this bin's probe order.
            probe_ranks = transform(
                map_keys(minima),
                lambda key: xxhash64(bin_id, key).bitwiseAND(-self.bins)
                + (key + half_bins),
            )
            src_bin = (
                array_min(probe_ranks).bitwiseAND(self.bins - 1).cast("int") - half_bins
            )
            min_hash = coalesce(
                try_element_at(minima, bin_id), try_element_at(minima, src_bin)
            )
            # Salt with the bin id so that bins filled from the same source collide independently.
            return xxhash64(min_hash, bin_id).bitwiseAND(2**self.bits - 1)

        half_bins = self.bins // 2
        return transform(sequence(lit(-half_bins), lit(half_bins - 1)), get_bin_value)

    def _packed(self, values: Column) -> Column:
        bins_per_group = _GROUP_BITS // self.bits

        def encode_group(start: Column) -> Column:
            group = aggregate(
                F.slice(values, start, bins_per_group),
                lit(0).cast("long"),
                lambda acc, value: shiftleft(acc, self.bits) + value,
            )
            return lpad(F.hex(group), _GROUP_DIGITS, "0")

        starts = sequence(lit(1), lit(self.bins), lit(bins_per_group))
        return lower(array_join(transform(starts, encode_group), ""))
