"""Exact top-k dot-product search over a block-max inverted index (Ding and Suel, 2011).

Indexed rows are split into blocks, and the index stores each term's maximum weight per block. This
gives an upper bound on a query's score in each block. A query scans blocks by descending bound and
stops at the first one that cannot beat its k-th best row. Queries are vectorized in batches.
"""

import math
from dataclasses import dataclass

import numpy as np

from keyweave.llm.words import repeat_indices, concat_ranges, slice_by_budget

_BLOCK_ROWS = 64
_BOUNDS_PER_BATCH = 1 << 19
# Round scores so that floating-point summation order cannot affect tie-breaking.
_DECIMAL_PLACES = 12


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix of positive weights. Row ``i`` has the entries in ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        sizes = self.sizes[rows]
        entries = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            np.append(0, sizes.cumsum()), self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """Posting lists by term and block. Bounds are tightest when similar rows are adjacent."""

    def __init__(self, rows: SparseRows, n_terms: int):
        self._n_blocks = max(1, math.ceil(len(rows) / _BLOCK_ROWS))
        row_ids = repeat_indices(rows.sizes)
        cells = rows.terms * self._n_blocks + row_ids // _BLOCK_ROWS
        order = np.argsort(cells, kind="stable")
        self._cell_bounds = np.searchsorted(
            cells[order], np.arange(n_terms * self._n_blocks + 1)
        )
        self._places = row_ids[order] % _BLOCK_ROWS
        self._weights = rows.weights[order]
        self._block_max = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._block_max.ravel(), cells, rows.weights)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and their scores, breaking ties by lowest row index.

        Only rows sharing a term with the query match. Results are padded with row -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        nonempty = np.flatnonzero(queries.sizes)
        costs = queries.sizes[nonempty] * self._n_blocks + _BLOCK_ROWS
        for batch in slice_by_budget(costs, _BOUNDS_PER_BATCH):
            rows[nonempty[batch]], scores[nonempty[batch]] = self._search(
                queries.take(nonempty[batch]), k
            )
        return rows, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        term_bounds = queries.weights[:, None] * self._block_max[queries.terms]
        block_bounds = np.add.reduceat(term_bounds, queries.bounds[:-1])
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-block_bounds, axis=1, kind="stable").T:
            bound = block_bounds[active, next_blocks[active]]
            active = active[
                (bound > 0) & (bound + 10.0**-_DECIMAL_PLACES >= scores[active, -1])
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            block_rows = blocks[:, None] * _BLOCK_ROWS + np.arange(_BLOCK_ROWS)
            merged_rows = np.hstack([rows[active], block_rows])
            merged_scores = np.hstack(
                [scores[active], self._score(queries.take(active), blocks)]
            )
            top_k = np.lexsort((merged_rows, -merged_scores))[:, :k]
            rows[active] = np.take_along_axis(merged_rows, top_k, axis=1)
            scores[active] = np.take_along_axis(merged_scores, top_k, axis=1)
        return rows, scores

    def _score(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's exact scores for the rows of its block."""
        query_ids = repeat_indices(queries.sizes)
        cells = queries.terms * self._n_blocks + blocks[query_ids]
        lengths = self._cell_bounds[cells + 1] - self._cell_bounds[cells]
        postings = concat_ranges(self._cell_bounds[cells], lengths)
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        score_indices = (
            np.repeat(query_ids, lengths) * _BLOCK_ROWS + self._places[postings]
        )
        scores = np.bincount(score_indices, products, len(queries) * _BLOCK_ROWS)
        return scores.reshape(-1, _BLOCK_ROWS).round(_DECIMAL_PLACES)
