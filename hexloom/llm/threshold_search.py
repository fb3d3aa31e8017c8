"""Nearest-centroid search for integer vectors using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Each dimension has a list of centroids sorted by their value in that dimension. For each vector, all lists
are scanned outward from the vector's own values, always advancing on the closer side, and the exact distance
to each visited centroid is computed. An unvisited centroid lies at or beyond the frontier in every dimension,
so the sum of squared gaps to the frontier is a lower bound on its distance. The scan stops once that bound
exceeds the best distance. The comparison must be strict, or a centroid with a lower index could still tie.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class NearestCentroids(NamedTuple):
    """Per-vector results: nearest centroid index, squared distance, and number of centroids evaluated."""

    numbers: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


class SortedLists:
    """Per-dimension sorted centroid lists. Centroid and vector components must be within ``max_abs_value`` of zero."""

    def __init__(self, centroids: np.ndarray, max_abs_value: int):
        self._centroids = centroids
        self._beyond_all = centroids.shape[1] * (2 * max_abs_value) ** 2 + 1
        order = np.argsort(centroids.T, axis=1, kind="stable")
        # Pad both ends of each list with sentinels so distant that the scan never picks them over a centroid.
        sentinel = np.full(
            (len(order), 1), 3 * max_abs_value + 1, dtype=centroids.dtype
        )
        self._values = np.hstack(
            [-sentinel, np.take_along_axis(centroids.T, order, axis=1), sentinel]
        )
        self._numbers = np.pad(order, ((0, 0), (1, 1))).ravel()

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find each vector's nearest centroid in one vectorized scan. Ties go to the lowest centroid index."""
        num_centroids = len(self._centroids)
        values = self._values.ravel()
        best_ids = np.full(len(vectors), num_centroids)
        min_distances = np.full(len(vectors), self._beyond_all, dtype=vectors.dtype)
        is_evaluated = np.zeros(len(vectors) * num_centroids, dtype=bool)
        starts = np.stack(
            [
                np.searchsorted(dim_values, targets)
                for dim_values, targets in zip(self._values, vectors.T)
            ],
            axis=1,
        )
        active, queries, below = (
            np.arange(len(vectors)),
            vectors,
            starts - 1 + np.arange(0, len(values), num_centroids + 2),
        )

        for step in range(num_centroids):
            gap_below, gap_above = (
                queries - values[below],
                values[below + step + 1] - queries,
            )
            gaps = np.minimum(gap_below, gap_above)
            is_active = (gaps * gaps).sum(axis=1) <= min_distances[active]
            active, queries, below, move_down = (
                column[is_active]
                for column in (active, queries, below, gap_below <= gap_above)
            )
            if not len(active):
                break
            pairs = (
                active[:, None] * num_centroids
                + self._numbers[np.where(move_down, below, below + step + 1)]
            )
            below = below - move_down

            new_pairs = np.unique(pairs[~is_evaluated[pairs]])
            is_evaluated[new_pairs] = True
            rows, centroid_ids = np.divmod(new_pairs, num_centroids)
            differences = vectors[rows] - self._centroids[centroid_ids]
            distances = (differences * differences).sum(axis=1)
            best_ids[rows[distances < min_distances[rows]]] = num_centroids
            np.minimum.at(min_distances, rows, distances)
            is_min = distances == min_distances[rows]
            np.minimum.at(best_ids, rows[is_min], centroid_ids[is_min])
        return NearestCentroids(
            best_ids,
            min_distances,
            is_evaluated.reshape(len(vectors), num_centroids).sum(axis=1),
        )


class ExactSearch:
    """Overflow-safe nearest-centroid search for components of any magnitude.

    The search first runs in int64 with components clipped to a safe bound, ``reach``. Clipping can only reduce
    distances, so a result is exact unless its vector or matched centroid was clipped. Those results are
    recomputed with Python's arbitrary-precision integers.
    """

    def __init__(self, centroids: Sequence[Sequence[int]]):
        self._centroids = np.array(centroids, dtype=object)
        self.reach = math.isqrt(2**62 // self._centroids.shape[1]) // 2
        self._is_clipped = (abs(self._centroids) > self.reach).any(axis=1)
        self._clipped = SortedLists(
            self._centroids.clip(-self.reach, self.reach).astype(np.int64), self.reach
        )

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Same as :meth:`SortedLists.nearest`, for int64 or arbitrary-precision integers."""
        result = self._clipped.nearest(
            vectors.clip(-self.reach, self.reach).astype(np.int64)
        )
        needs_fallback = self._is_clipped[result.numbers] | (
            abs(vectors) > self.reach
        ).any(axis=1)
        if needs_fallback.any():
            unclipped = vectors[needs_fallback].astype(object)
            exact_result = SortedLists(
                self._centroids, max(abs(unclipped).max(), abs(self._centroids).max())
            ).nearest(unclipped)
            result = result._replace(distances=result.distances.astype(object))
            for column, exact_values in zip(result, exact_result):
                column[needs_fallback] = exact_values
        return result
