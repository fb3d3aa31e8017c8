"""Pivot-based partitioning of unit vectors, with replication to find all neighbours within ``max_distance``.

Cells are pruned with two triangle inequality bounds. The path from a vector to any member of another cell
crosses the bisector of the two pivots, so that hyperplane must be within ``max_distance``. No member is farther
from its pivot than the cell's radius, so that pivot must also be within the radius plus ``max_distance``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_REFINEMENT_ITERATIONS = 4
_PRODUCTS_PER_CHUNK = 1 << 22
_DISTANCE_TOLERANCE = 1e-6


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


class Pivots(NamedTuple):
    """Pivot ``directions`` and cell ``radii``: the maximum distance from each pivot to a member of its cell."""

    directions: np.ndarray
    radii: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's primary cell (its nearest pivot) and its distance to that pivot."""
        distances = _pairwise_distances(vectors, self.directions)
        return distances.argmin(axis=1), distances.min(axis=1)

    def possible_homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`nearest`, but include every cell that rounding error could make primary in another pass."""
        distances = _pairwise_distances(vectors, self.directions)
        rows, cells = np.nonzero(
            distances <= distances.min(axis=1, keepdims=True) + _DISTANCE_TOLERANCE
        )
        return cells, distances[rows, cells]

    def seats(
        self, vectors: np.ndarray, max_distance: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign unit vectors to cells, returning each assignment's row index, cell and whether it is a replica."""
        distances = _pairwise_distances(vectors, self.directions)
        cells = np.arange(len(self.directions))
        primary = distances.argmin(axis=1, keepdims=True)
        primary_distances = distances.min(axis=1, keepdims=True)
        pivot_distances = _pairwise_distances(
            self.directions[primary[:, 0]], self.directions
        )
        is_candidate = (
            distances**2 - primary_distances**2
            <= 2 * max_distance * pivot_distances + _DISTANCE_TOLERANCE
        ) & (distances <= self.radii + max_distance + _DISTANCE_TOLERANCE)
        # Replicate in only one direction per pair of cells. Alternate the direction by parity to balance the load.
        accepts_replicas = (cells < primary) == ((cells + primary) % 2 == 0)
        rows, assigned_cells = np.nonzero(
            (is_candidate & accepts_replicas) | (cells == primary)
        )
        return rows, assigned_cells, assigned_cells != primary[rows, 0]

    def portions(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        chunk_size = max(1, _PRODUCTS_PER_CHUNK // len(self.directions))
        return (
            vectors[start : start + chunk_size]
            for start in range(0, len(vectors), chunk_size)
        )

    def mean_seats(self, vectors: np.ndarray, max_distance: float) -> float:
        return sum(
            len(self.seats(chunk, max_distance)[0]) for chunk in self.portions(vectors)
        ) / len(vectors)


def fit_pivots(sample: np.ndarray, num_pivots: int) -> Pivots:
    """Fit pivots to unit vectors by farthest-first traversal, then refine with spherical k-means. Radii are infinite."""
    seed_indices = [0]
    max_cosines = sample @ sample[0]
    while len(seed_indices) < min(num_pivots, len(sample)):
        seed_indices.append(int(max_cosines.argmin()))
        max_cosines = np.maximum(max_cosines, sample @ sample[seed_indices[-1]])
    pivots = Pivots(sample[seed_indices], np.full(len(seed_indices), np.inf))
    for _ in range(_REFINEMENT_ITERATIONS):
        sums = np.zeros_like(pivots.directions)
        for chunk in pivots.portions(sample):
            np.add.at(sums, pivots.nearest(chunk)[0], chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=pivots.directions, where=norms > _DISTANCE_TOLERANCE)
    return pivots
