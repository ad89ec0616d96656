"""Overlap and prefix-filter bounds for a Jaccard threshold, using integer arithmetic."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


@dataclass(frozen=True)
class JaccardBounds:
    """Bounds that hold for every pair of sets with Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return _multiply_ceil(size + other_size, self.threshold / (1 + self.threshold))

    def allows(self, diff_size: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with a symmetric difference of this size can meet the threshold."""
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return (
            diff_size * max_diff_ratio.denominator
            <= (size + other_size) * max_diff_ratio.numerator
        )

    def witnesses(self, size: Column) -> Column:
        """Return the minimum prefix overlap a set needs with a larger one to form a candidate pair.

        Large sets often share one rare element by chance, so they require more matches, and their
        prefixes are extended accordingly.
        """
        return _multiply_ceil(size, self.threshold / 50)

    def prefix_length(
        self, size: Column, overlap: Column, smaller_size: Column
    ) -> Column:
        """Return the prefix length guaranteed to hold the required matches, given ``overlap``."""
        return size - overlap + self.witnesses(smaller_size)

    def longest_prefix(self, size: Column) -> Column:
        """Return a prefix length sufficient for matching against a set of any size."""
        return self.prefix_length(size, _multiply_ceil(size, self.threshold), size)


def _multiply_ceil(count: Column, ratio: Fraction) -> Column:
    scaled = count * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator))
