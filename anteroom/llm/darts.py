"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element has its own (weight, rank) plane, in which hashing generates pseudorandom points, called darts, with an
average density of one per unit area. A dart hits a weighted set if it lies below the element's weight. Each dart is
assigned to one signature coordinate, which keeps the lowest-ranked hit. Two sets agree in a coordinate if and only
if the first dart to hit either set hits both, which happens with probability equal to their weighted Jaccard similarity.

Only low-rank darts are generated, so a signature costs about ``elements + size * log(size)`` hashes instead of
``elements * size``.
"""

from math import e, factorial, log

import numpy as np

from anteroom.llm.arrays import expand_counts, hash_pairs

_POISSON_CDF = np.cumsum([1 / (e * factorial(k)) for k in range(16)])


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` hashes for a non-empty set of distinct element hashes with positive weights."""
    max_rank = size * (log(size) + 2) / weights.sum()
    while True:
        darts, ranks = _generate_dart_hits(elements, weights, max_rank)
        coordinates = hash_pairs(darts, 0) % size
        min_ranks = np.full(size, np.inf)
        np.minimum.at(min_ranks, coordinates, ranks)
        if np.isfinite(min_ranks).all():
            is_min_rank = ranks == min_ranks[coordinates]
            signature = np.empty(size, np.int64)
            signature[coordinates[is_min_rank]] = darts[is_min_rank]
            return signature
        max_rank *= 2


def _generate_dart_hits(
    elements: np.ndarray, weights: np.ndarray, max_rank: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and ranks of all darts up to ``max_rank`` that hit the set.

    The weight axis is split into regions of width 1, 2, 4 and so on, and each region is split along the rank axis into
    cells of unit area. A cell's darts depend only on the element and the cell, so they are consistent across sets.
    """
    element_idx, region = expand_counts(np.ceil(np.log2(1 + weights)).astype(np.int64))
    widths = (1 << region).astype(float)
    coverage = (weights[element_idx] - (widths - 1)) / widths

    region_idx, cell_offset = expand_counts(np.ceil(max_rank * widths).astype(np.int64))
    cell_hashes = hash_pairs(
        elements[element_idx][region_idx], cell_offset << 8 | region[region_idx]
    )
    cell_idx, dart_offset = expand_counts(
        np.searchsorted(_POISSON_CDF, _to_unit_interval(cell_hashes))
    )
    darts = hash_pairs(cell_hashes[cell_idx], dart_offset)
    region_idx = region_idx[cell_idx]

    ranks = (cell_offset[cell_idx] + _to_unit_interval(darts)) / widths[region_idx]
    is_hit = (ranks <= max_rank) & (
        _to_unit_interval(darts >> 32) < coverage[region_idx]
    )
    return darts[is_hit], ranks[is_hit]


def _to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    """Map the low 32 bits of each hash to a float in [0, 1)."""
    return (hashes & 0xFFFFFFFF) * 2.0**-32
