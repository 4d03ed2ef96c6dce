"""Sparse binary matrices and their blockwise product."""

from typing import NamedTuple

import numpy as np

from holdfast.llm.ragged import (
    bounded_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
)

# A dense product computes about this many cells in the time a sparse product takes for one pair.
_DENSE_SPEEDUP = 256
_MAX_WORKING_CELLS = 2**21


class IncidenceMatrix(NamedTuple):
    """A sparse binary matrix: ``columns`` holds nonzero column indices in row order, ``sizes`` the count per row."""

    columns: np.ndarray
    sizes: np.ndarray


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Count the columns shared by each pair of rows, i.e. ``left`` times the transpose of ``right``.

    Sparse columns are accumulated pair by pair. Columns shared by many rows are multiplied in dense chunks.
    """
    unique_columns, codes = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.columns)])
    left_rows = lengths_to_row_indices(left.sizes)
    right_rows = lengths_to_row_indices(right.sizes)
    height, width = len(left.sizes), len(right.sizes)
    right_counts = np.bincount(right_codes, minlength=len(unique_columns))
    pair_counts = np.bincount(left_codes, minlength=len(unique_columns)) * right_counts
    is_dense = pair_counts * _DENSE_SPEEDUP > height * width
    counts = np.zeros((height, width), np.int32)

    sparse_entries = np.flatnonzero(((pair_counts > 0) & ~is_dense)[left_codes])
    if len(sparse_entries):
        postings = right_rows[np.argsort(right_codes)]
        offsets = lengths_to_offsets(right_counts)[left_codes[sparse_entries]]
        rows = left_rows[sparse_entries]
        match_counts = right_counts[left_codes[sparse_entries]]
        for start, end in bounded_ranges(match_counts, _MAX_WORKING_CELLS):
            matched_rows = postings[ranges(offsets[start:end], match_counts[start:end])]
            np.add.at(
                counts.ravel(),
                np.repeat(rows[start:end] * width, match_counts[start:end])
                + matched_rows,
                np.int32(1),
            )

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())
    step = max(1, _MAX_WORKING_CELLS // max(height, width, 1))
    for start in range(0, n_dense, step):
        chunk_width = min(step, n_dense - start)
        left_chunk = _to_dense(
            left_rows, dense_indices[left_codes] - start, height, chunk_width
        )
        counts += (
            left_chunk
            @ _to_dense(
                right_rows, dense_indices[right_codes] - start, width, chunk_width
            ).T
        ).astype(np.int32)
    return counts


def _to_dense(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
