"""Voronoi partitioning by Jaccard distance, for the sets within a single task.

Jaccard distance is a metric. A set's home region is that of its nearest pivot, or an outer region
if no pivot is within ``REACH``; unrelated texts are equidistant from all pivots and would otherwise
lie on every boundary. A set probes each region where the triangle inequality cannot rule out a
neighbour, so every similar pair is compared in the home region of either set.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, isqrt

import numpy as np
import pyarrow as pa

REACH = 0.5
MAX_PIVOTS = 16
# A region that retains a larger fraction of its parent's probes is too dense to split with pivots.
MAX_RETAINED_FRACTION = 0.98
# With only a few home sets left, another pass over most of the probes is not worth the cost.
_MAX_RETAINED_FRACTION_FEW_PIVOTS = 0.5
_ROUNDING_TOLERANCE = 1e-9
_MAX_CELLS = 1 << 22


def as_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a column of arrays of distinct integers to a list of NumPy arrays."""
    return list(column.to_numpy())


def overlaps(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every left/right pair by multiplying incidence matrices."""
    postings = [_build_postings(sets) for sets in (left, right)]
    distinct = [
        elements[np.r_[True, elements[1:] != elements[:-1]]] for elements, _ in postings
    ]
    common = np.intersect1d(*distinct, assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(_MAX_CELLS // max(len(left), len(right)), 1)
    for start in range(0, len(common), chunk_size):
        columns = common[start : start + chunk_size]
        lhs, rhs = (
            _build_incidence_matrix(*side, columns, n)
            for side, n in zip(postings, counts.shape)
        )
        counts += (lhs @ rhs.T).astype(np.int64)
    return counts


def _build_postings(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    return elements[order], np.repeat(np.arange(len(sets)), _sizes(sets))[order]


def _build_incidence_matrix(
    elements: np.ndarray, set_ids: np.ndarray, columns: np.ndarray, n_sets: int
) -> np.ndarray:
    chunk = slice(
        elements.searchsorted(columns[0]), elements.searchsorted(columns[-1], "right")
    )
    column_idx = columns.searchsorted(elements[chunk])
    present = columns[column_idx] == elements[chunk]
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[set_ids[chunk][present], column_idx[present]] = 1
    return matrix


def _sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([len(elements) for elements in sets])


def _intersection_and_union_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    overlap = overlaps(left, right)
    return overlap, _sizes(left)[:, None] + _sizes(right) - overlap


def assign_regions(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and a mask of the regions it probes (outer region last)."""
    overlap, union = _intersection_and_union_sizes(sets, pivots)
    return regions_at(1 - overlap / union, threshold)


def regions_at(
    distances: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Assign regions like ``assign_regions``, using precomputed set-to-pivot distances."""
    radius = float(1 - threshold) + _ROUNDING_TOLERANCE
    min_distance = distances.min(axis=1, keepdims=True)
    home_regions = np.where(
        min_distance[:, 0] <= REACH, distances.argmin(axis=1), distances.shape[1]
    )
    probe_mask = distances <= np.minimum(min_distance + 2 * radius, REACH + radius)
    return home_regions, np.hstack([probe_mask, min_distance > REACH - radius])


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    home_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Find all (home, probe) pairs of set indices whose Jaccard similarity meets the threshold.

    Every region, whatever its size, samples pivots from its home sets. The pivot distances give the
    pivots' own matches and partition the other members into subregions, which are joined
    recursively. Subregions that retain nearly all probes are merged and compared by brute force,
    using all of their home sets as pivots.
    """
    self_matches = np.intersect1d(home_ids, probe_ids)
    pairs = [(self_matches, self_matches)]
    regions = [(home_ids, probe_ids, False)]
    while regions:
        home_ids, probe_ids, is_dense = regions.pop()
        if (
            not len(home_ids)
            or not len(probe_ids)
            or len(np.union1d(home_ids, probe_ids)) == 1
        ):
            continue
        n_pivots = len(home_ids) if is_dense else min(isqrt(len(home_ids)), MAX_PIVOTS)
        pivots = home_ids[:: ceil(len(home_ids) / n_pivots)]
        home_ids = np.setdiff1d(home_ids, pivots)
        members = np.union1d(home_ids, probe_ids)
        overlap, union = _intersection_and_union_sizes(
            *([sets[i] for i in ids] for ids in (members, pivots))
        )
        is_match = overlap * threshold.denominator >= union * threshold.numerator
        home_rows = members.searchsorted(home_ids)
        probe_rows = members.searchsorted(probe_ids)

        rows, columns = np.nonzero(
            is_match[probe_rows] & (probe_ids[:, None] != pivots)
        )
        pairs.append((pivots[columns], probe_ids[rows]))
        if len(home_ids):
            rows, columns = np.nonzero(is_match[home_rows] & np.isin(pivots, probe_ids))
            pairs.append((home_ids[rows], pivots[columns]))
            home_regions, probe_mask = regions_at(1 - overlap / union, threshold)
            home_regions = home_regions[home_rows]
            probe_mask = probe_mask[probe_rows]
            non_pivot = ~np.isin(probe_ids, pivots)
            max_fraction = (
                MAX_RETAINED_FRACTION
                if len(home_ids) > MAX_PIVOTS
                else _MAX_RETAINED_FRACTION_FEW_PIVOTS
            )
            dense_mask = probe_mask.mean(axis=0) > max_fraction
            for n in np.flatnonzero(~dense_mask):
                regions.append(
                    (
                        home_ids[home_regions == n],
                        probe_ids[probe_mask[:, n] & non_pivot],
                        False,
                    )
                )
            in_dense_region = probe_mask[:, dense_mask].any(axis=1)
            regions.append(
                (
                    home_ids[dense_mask[home_regions]],
                    probe_ids[in_dense_region & non_pivot],
                    True,
                )
            )
    left, right = zip(*pairs)
    return np.concatenate(left), np.concatenate(right)
