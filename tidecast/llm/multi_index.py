"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, so ``k`` centroids per half give a grid of ``k * k``
cells. The squared distance to a cell is the sum of the squared distances to its two centroids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with one codebook for each half of a vector.

    A vector probes every cell whose squared distance is within ``slack`` of its nearest cell's.
    """

    first: np.ndarray
    second: np.ndarray
    slack: float = 0.0

    @property
    def n_dimensions(self) -> int:
        """The dimensionality of the vectors that the codebooks were fitted on."""
        return self.first.shape[1] + self.second.shape[1]

    def half_distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each half's squared distances to its centroids, up to a per-row constant."""
        split = self.first.shape[1]
        return _distances(unit_vectors[:, :split], self.first), _distances(
            unit_vectors[:, split:], self.second
        )

    def visited_cells(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return the cells to probe for each vector (those within ``slack``), nearest first.

        Implements the multi-sequence algorithm, vectorized over the batch. With both codebooks
        sorted by distance, each step picks the nearest of the grid rows' first unvisited cells.
        """
        distances = self.half_distances(unit_vectors)
        first_order, second_order = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        max_dists = first_dists[:, 0] + second_dists[:, 0] + self.slack
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        frontier = np.zeros(first_dists.shape, np.intp)
        active = np.arange(len(unit_vectors))
        n_open_rows = 1
        vector_ids = []
        cells = []
        while len(active):
            frontier_dists = (
                first_dists[active, :n_open_rows]
                + second_dists[active[:, None], frontier[active, :n_open_rows]]
            )
            within_slack = frontier_dists.min(axis=1) <= max_dists[active]
            active = active[within_slack]
            row = frontier_dists.argmin(axis=1)[within_slack]
            column = second_order[active, frontier[active, row]]
            vector_ids.append(active)
            cells.append(first_order[active, row] * len(self.second) + column)
            frontier[active, row] += 1
            n_open_rows = max(n_open_rows, row.max(initial=0) + 2)
        vector_ids = np.concatenate(vector_ids)
        cells_by_vector = np.concatenate(cells)[np.argsort(vector_ids, kind="stable")]
        return np.split(cells_by_vector, np.bincount(vector_ids).cumsum()[:-1])

    def needed_slack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum slack per (left, right) pair for either to probe the other's cell."""
        left_to_right = right_to_left = 0.0
        for left_dists, right_dists in zip(
            self.half_distances(left), self.half_distances(right)
        ):
            left_to_right = (
                left_to_right
                + left_dists[:, right_dists.argmin(axis=1)]
                - left_dists.min(axis=1, keepdims=True)
            )
            right_to_left = (
                right_to_left
                + right_dists[:, left_dists.argmin(axis=1)]
                - right_dists.min(axis=1, keepdims=True)
            )
        return np.minimum(left_to_right, right_to_left.T)


def fit_codebooks(
    unit_vectors: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> MultiIndex:
    """Fit two codebooks by running k-means independently on each half of the dimensions."""
    halves = np.array_split(unit_vectors, 2, axis=1)
    return MultiIndex(*(_kmeans(half, n_centroids, rng) for half in halves))


def _kmeans(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    batches = np.array_split(points, -(-len(points) // _ROWS_PER_BATCH))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_centroids)
        np.add.at(sums, labels, points)
        centroids = np.where(
            counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids
        )
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row so that its largest absolute value is near 1, keeping its norm finite.

    The scale factor is a power of two, so the scaling is exact.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: Sequence[np.ndarray], n_dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``n_dimensions``, then L2-normalize them."""
    rows = np.zeros((len(vectors), n_dimensions))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector[:n_dimensions]
    rows = rescale_vectors(rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 0.5)


def sample_neighbours_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour of each vector at the given cosine similarity.

    Each vector is rotated in a random direction along which the sample varies.
    """
    directions = (
        rng.permutation(unit_vectors)
        - rng.permutation(unit_vectors)
        + rng.normal(0, 1e-6, unit_vectors.shape)
    )
    directions -= (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalize_vectors(
        directions, unit_vectors.shape[1]
    )
