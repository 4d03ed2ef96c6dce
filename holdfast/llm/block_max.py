"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011; Mallia et al., 2024).

The indexed vectors are split into blocks, and each term's posting list stores its maximum weight per block. This
gives an upper bound on a query's score in a block. Each query visits blocks in descending order of bound, and stops
when the bound falls below its k-th best score. Each step is vectorized across all queries in a batch.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from holdfast.llm.ragged import (
    bounded_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    run_offsets,
)

_MAX_WORKING_CELLS = 2**21
_ROUNDING_TOLERANCE = 1e-12


class SparseRows(NamedTuple):
    """Sparse vectors in CSR layout: the sorted ``terms`` and their ``weights`` for row ``i`` start at ``offsets[i]``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> Self:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = ranges(self.offsets[rows], sizes)
        return self._make(
            (self.terms[entries], self.weights[entries], lengths_to_offsets(sizes))
        )

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the unique rows, sorted so shared term prefixes are adjacent, and each input row's index in them."""
        terms = self.terms.astype(">i4")
        keys = [
            terms[low:high].tobytes() + self.weights[low:high].tobytes()
            for low, high in pairwise(self.offsets)
        ]
        _, first_indices, inverse = np.unique(
            np.array(keys, object), return_index=True, return_inverse=True
        )
        return self.take(first_indices), inverse


class BlockMaxIndex:
    """An inverted index of vectors with positive weights. A *cell* holds the postings of one term in one block."""

    def __init__(self, vectors: SparseRows, block_size: int = 64) -> None:
        self._block_size = block_size
        self._n_blocks = len(vectors.sizes) // block_size + 1
        blocks, positions = np.divmod(lengths_to_row_indices(vectors.sizes), block_size)
        cells = vectors.terms.astype(np.int64) * self._n_blocks + blocks
        order = np.argsort(cells, kind="stable")
        self._places = positions[order].astype(np.int16)
        self._weights = vectors.weights[order]
        self._offsets = run_offsets(cells[order])
        self._cells = cells[order][self._offsets[:-1]]
        self._maxima = np.maximum.reduceat(self._weights, self._offsets[:-1])

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores per query, padded with -1 and 0. Ties go to the lower row index."""
        rows = np.full((len(queries.sizes), k), -1)
        scores = np.zeros((len(queries.sizes), k))
        query_costs = (queries.sizes + 1) * (self._n_blocks + self._block_size)
        for low, high in bounded_ranges(query_costs, _MAX_WORKING_CELLS):
            self._search(
                queries.take(np.arange(low, high)), rows[low:high], scores[low:high]
            )
        return rows, scores

    def _search(
        self, queries: SparseRows, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        bounds = self._bounds(queries)
        active = np.arange(len(rows))
        for blocks in np.argsort(-bounds, axis=1).T:
            active = active[
                bounds[active, blocks[active]] * (1 + _ROUNDING_TOLERANCE)
                > scores[active, -1]
            ]
            if not len(active):
                return
            block_scores = self._scores(queries.take(active), blocks[active])
            has_candidate = block_scores.max(axis=1) >= scores[active, -1]
            to_update = active[has_candidate]
            block_rows = blocks[to_update, None] * self._block_size + np.arange(
                self._block_size
            )
            candidate_rows = np.hstack([rows[to_update], block_rows])
            candidate_scores = np.hstack(
                [scores[to_update], block_scores[has_candidate]]
            )
            top_k = np.lexsort((candidate_rows, -candidate_scores))[:, : rows.shape[1]]
            rows[to_update] = np.take_along_axis(candidate_rows, top_k, 1)
            scores[to_update] = np.take_along_axis(candidate_scores, top_k, 1)

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on each query's score in each block."""
        first_cells = queries.terms.astype(np.int64) * self._n_blocks
        low, high = np.searchsorted(
            self._cells, [first_cells, first_cells + self._n_blocks]
        )
        cells = ranges(low, high - low)
        return _accumulate_scores(
            queries,
            high - low,
            self._cells[cells] % self._n_blocks,
            self._maxima[cells],
            self._n_blocks,
        )

    def _scores(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Score each query against every row of its corresponding block in ``blocks``."""
        target_cells = queries.terms.astype(np.int64) * self._n_blocks + np.repeat(
            blocks, queries.sizes
        )
        low, high = self._offsets[
            np.searchsorted(self._cells, [target_cells, target_cells + 1])
        ]
        postings = ranges(low, high - low)
        return _accumulate_scores(
            queries,
            high - low,
            self._places[postings],
            self._weights[postings],
            self._block_size,
        )


def _accumulate_scores(
    queries: SparseRows,
    counts: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Scatter-add ``values`` into one row per query. Each term contributes ``counts`` values, scaled by its weight."""
    height = len(queries.sizes)
    flat_indices = (
        np.repeat(lengths_to_row_indices(queries.sizes) * width, counts) + columns
    )
    return np.bincount(
        flat_indices, np.repeat(queries.weights, counts) * values, height * width
    ).reshape(height, width)
