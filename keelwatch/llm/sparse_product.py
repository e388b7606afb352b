"""Compute pairwise set intersection sizes as the product of two incidence matrices."""

import numpy as np
import pyarrow as pa

from keelwatch.llm.batches import Ragged, expand_ranges

# Dense multiplication is cheaper for a column shared by more than (all pairs / this divisor) pairs.
_DENSE_THRESHOLD_DIVISOR = 256
_PANEL_COLUMNS = 2048
_PRODUCTS_PER_STEP = 1 << 21


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and ``right``.

    Each distinct element is a column of the incidence matrices. Sparse columns are expanded into
    row pairs and dense columns are multiplied in panels, both in chunks to bound memory use.
    """
    encoded = pa.array(np.concatenate([left.values, right.values])).dictionary_encode()
    columns = np.split(encoded.indices.to_numpy(), [len(left.values)])
    column_nnz = [
        np.bincount(side, minlength=len(encoded.dictionary)) for side in columns
    ]
    pair_counts = column_nnz[0] * column_nnz[1]
    is_dense = pair_counts * _DENSE_THRESHOLD_DIVISOR > left.size * right.size

    def group_rows_by_column(column_mask: np.ndarray) -> list[Ragged]:
        """Return the row indices of each selected column, for both sides."""
        sides = []
        for sets, column_indices, nnz in zip((left, right), columns, column_nnz):
            selected = np.flatnonzero(column_mask[column_indices])
            row_indices = sets.owners[selected[np.argsort(column_indices[selected])]]
            sides.append(Ragged.from_lengths(row_indices, nnz[column_mask]))
        return sides

    counts = np.zeros((left.size, right.size), np.int64)
    _add_sparse(counts, *group_rows_by_column((pair_counts > 0) & ~is_dense))
    _add_dense(counts, *group_rows_by_column(is_dense))
    return counts


def _add_sparse(counts: np.ndarray, left: Ragged, right: Ragged) -> None:
    columns = left.owners
    match_counts = right.lengths[columns]
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(match_counts) // _PRODUCTS_PER_STEP)) + 1
    )
    for chunk in np.split(np.arange(len(columns)), split_points):
        right_rows = right.values[
            expand_ranges(right.bounds[columns[chunk]], match_counts[chunk])
        ]
        flat_indices = (
            np.repeat(left.values[chunk], match_counts[chunk]) * counts.shape[1]
            + right_rows
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)


def _add_dense(counts: np.ndarray, left: Ragged, right: Ragged) -> None:
    for start in range(0, left.size, _PANEL_COLUMNS):
        panels = [
            _build_dense_panel(side, start, n_rows)
            for side, n_rows in zip((left, right), counts.shape)
        ]
        counts += (panels[0].T @ panels[1]).astype(np.int64)


def _build_dense_panel(columns: Ragged, start: int, n_rows: int) -> np.ndarray:
    bounds = columns.bounds[start : start + _PANEL_COLUMNS + 1]
    chunk = Ragged(columns.values[bounds[0] : bounds[-1]], bounds - bounds[0])
    panel = np.zeros((chunk.size, n_rows), np.float32)
    panel[chunk.owners, chunk.values] = 1
    return panel
