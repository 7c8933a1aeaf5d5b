"""Multiply two row panels of a sparse binary matrix whose rows are lists of column ids."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from threadlens.llm.arrays import (
    from_lists,
    parent_indices,
    concat_ranges,
    find_runs,
    batch_slices,
)

# Dense multiplication is cheaper for a column that updates at least 1 in this many output cells.
_DENSE_THRESHOLD = 256
_CELLS_PER_BATCH = 1 << 21


class _Postings(NamedTuple):
    """Inverted index of a panel: column i occurs in rows ``rows[starts[i]:][:sizes[i]]``."""

    height: int
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, columns: np.ndarray) -> "_Postings":
        return self._replace(starts=self.starts[columns], sizes=self.sizes[columns])

    def entries(self) -> np.ndarray:
        return self.rows[concat_ranges(self.starts, self.sizes)]

    def dense(self) -> np.ndarray:
        matrix = np.zeros((self.height, len(self.sizes)), np.float32)
        matrix[self.entries(), parent_indices(self.sizes)] = 1
        return matrix


def _build_postings(panel: pa.Array) -> tuple[np.ndarray, _Postings]:
    columns, sizes = from_lists(panel)
    order = np.argsort(columns)
    starts, counts = find_runs(columns[order])
    return columns[order[starts]], _Postings(
        len(sizes), parent_indices(sizes)[order], starts, counts
    )


def _sparse_product(left: _Postings, right: _Postings) -> np.ndarray:
    matches = right.take(parent_indices(left.sizes))
    flat_idx = (
        np.repeat(left.entries() * right.height, matches.sizes) + matches.entries()
    )
    return np.bincount(flat_idx, minlength=left.height * right.height).reshape(
        left.height, -1
    )


def count_overlaps(left_panel: pa.Array, right_panel: pa.Array) -> np.ndarray:
    """Count the columns shared by each pair of left and right panel rows."""
    (left_ids, left), (right_ids, right) = _build_postings(left_panel), _build_postings(
        right_panel
    )
    _, left_idx, right_idx = np.intersect1d(
        left_ids, right_ids, True, return_indices=True
    )
    left = left.take(left_idx)
    right = right.take(right_idx)
    counts = np.zeros((left.height, right.height), np.int64)
    pairs_per_column = left.sizes * right.sizes
    is_dense = pairs_per_column * _DENSE_THRESHOLD >= counts.size
    sparse_cols = np.flatnonzero(~is_dense)
    dense_cols = np.flatnonzero(is_dense)
    for batch in batch_slices(pairs_per_column[sparse_cols], _CELLS_PER_BATCH):
        counts += _sparse_product(
            left.take(sparse_cols[batch]), right.take(sparse_cols[batch])
        )
    for batch in batch_slices(
        np.full(len(dense_cols), max(counts.shape)), _CELLS_PER_BATCH
    ):
        product = (
            left.take(dense_cols[batch]).dense()
            @ right.take(dense_cols[batch]).dense().T
        )
        counts += product.astype(np.int64)
    return counts
