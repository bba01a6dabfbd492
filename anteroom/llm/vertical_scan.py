"""Exact inner-product search over a block of integer vectors stored in columnar layout.

Implements BOND from de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002), extended from
a single top-k search to the top k of several score windows at once.
"""

from collections.abc import Iterator

import numpy as np

# Squared norms up to this limit guarantee that scores and their bounds do not overflow int64.
MAX_SQUARED_NORM = 2**52

# Prune candidates whenever the gap between the unread dimensions' score bounds has shrunk by this factor.
_LEEWAY_FACTOR = 4
# Read full columns until fewer than 1 / _SPARSE_FACTOR of the rows remain, then read only the candidates' cells.
_SPARSE_FACTOR = 6


class ColumnBlock:
    """A block of vectors stored as a matrix with one row per dimension, plus per-dimension min/max statistics."""

    def __init__(self, columns: np.ndarray):
        self._lowest = columns.min(axis=1).astype(np.int64)
        self._highest = columns.max(axis=1).astype(np.int64)
        # Doubles represent every partial score exactly, and multiply much faster than integers.
        self._columns = columns.astype(np.float64)
        self.cells_read = 0

    def best_in_windows(
        self,
        query: np.ndarray,
        eligible_mask: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the top ``k`` rows in ``eligible_mask`` for each score window, breaking ties by lowest row index.

        Returns the window index, row index and score of each result. Dimensions missing on either side count as 0.
        """
        rows = np.flatnonzero(eligible_mask)
        scores = np.zeros(len(rows), np.int64)
        for dimensions, min_remaining, max_remaining in self._reading_plan(
            query[: len(self._columns)]
        ):
            scores += self._contributions(query, dimensions, rows)
            candidate_mask = _top_k_candidate_mask(
                scores, min_remaining, max_remaining, min_scores, max_scores, k
            )
            if not candidate_mask.all():
                rows = rows[candidate_mask]
                scores = scores[candidate_mask]
            if not len(rows):
                break
        order = np.argsort(-scores, kind="stable")
        in_window = (scores[order] >= min_scores[:, None]) & (
            scores[order] <= max_scores[:, None]
        )
        windows, positions = np.nonzero(in_window & (in_window.cumsum(axis=1) <= k))
        return windows, rows[order[positions]], scores[order[positions]]

    def _reading_plan(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield batches of dimensions by descending query magnitude, with bounds on the remaining score contribution."""
        order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        bounds = np.sort(
            query[order] * [self._lowest[order], self._highest[order]], axis=0
        )
        min_remaining, max_remaining = (
            bounds.sum(axis=1, keepdims=True) - bounds.cumsum(axis=1)
        ).tolist()
        start = 0
        bound_gap = int((bounds[1] - bounds[0]).sum())
        for stop, (low, high) in enumerate(
            zip(min_remaining, max_remaining, strict=True), 1
        ):
            if (high - low) * _LEEWAY_FACTOR < bound_gap or stop == len(order):
                yield order[start:stop], low, high
                start, bound_gap = stop, high - low

    def _contributions(
        self, query: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        is_sparse = len(rows) * _SPARSE_FACTOR < self._columns.shape[1]
        cells = (
            self._columns[dimensions[:, None], rows]
            if is_sparse
            else self._columns[dimensions]
        )
        self.cells_read += cells.size
        dot_products = query[dimensions].astype(np.float64) @ cells
        return (dot_products if is_sparse else dot_products[rows]).astype(np.int64)


def _top_k_candidate_mask(
    partial_scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a boolean mask of the rows that can still reach the top ``k`` of any score window.

    The unread dimensions add between ``min_remaining`` and ``max_remaining`` to each partial score. Once ``k`` rows are
    guaranteed not to exceed a window's upper bound, the worst-case score of the k-th best tightens its lower bound.
    """
    if (
        len(partial_scores) >= k
        and partial_scores.min() + max_remaining <= max_scores.max()
    ):
        sorted_scores = np.sort(partial_scores)
        kth = (
            np.searchsorted(sorted_scores, max_scores - max_remaining, side="right") - k
        )
        min_scores = np.where(
            kth >= 0,
            np.maximum(min_scores, sorted_scores[kth] + min_remaining),
            min_scores,
        )
    return (
        (partial_scores >= (min_scores - max_remaining)[:, None])
        & (partial_scores <= (max_scores - min_remaining)[:, None])
    ).any(axis=0)
