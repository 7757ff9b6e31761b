"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, so k centroids per half form a grid of k * k
cells. The multi-sequence algorithm finds a vector's nearest cells without an exhaustive scan.
"""

from dataclasses import dataclass, replace
from math import sqrt
from typing import Self

import numpy as np

_LLOYD_STEPS = 10

# Number of sample vectors used for the initial probe count estimate and dense cluster detection.
_TRIAL_ROWS = 2048

# Minimum number of those vectors in a dense cluster, which caps the cluster count at 256.
_DENSE_CLUSTER_MIN_ROWS = 8


@dataclass(frozen=True)
class MultiIndex:
    """An index with two `codebooks`, a probe count (`visits`) and dense cluster centres (`crowds`).

    A dense cluster is a ball small enough that any two vectors in it have a cosine similarity of at
    least `threshold`.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    threshold: float
    crowds: np.ndarray
    visits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, threshold: float, recall: float
    ) -> Self:
        """Fit on randomly ordered unit vectors and estimate the probe count needed for `recall`."""
        halves = np.array_split(sample, 2, axis=1)
        codebooks = tuple(
            _k_means(half, min(centroids, len(sample))) for half in halves
        )
        index = cls(
            codebooks,
            threshold,
            _find_dense_cluster_centres(sample[:_TRIAL_ROWS], threshold),
            visits=1,
        )
        return replace(index, visits=index._visits_for(recall, sample[-_TRIAL_ROWS:]))

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors that the index was fitted on."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's `count` nearest cells, starting with its own.

        Vectors are truncated or zero-padded to the index's dimensionality.
        """
        distances = self._half_distances(vectors)
        rows, cols = (
            np.argsort(half, axis=1, kind="stable")[:, :count] for half in distances
        )
        row_dists = np.take_along_axis(distances[0], rows, axis=1)
        col_dists = np.take_along_axis(distances[1], cols, axis=1)
        col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        # Both grid axes are sorted by distance. The queue tracks each row's next unvisited cell.
        indices = np.arange(len(vectors))
        next_col = np.zeros(row_dists.shape, int)
        queue = row_dists + col_dists[:, :1]
        cells = np.empty((len(vectors), count), np.int32)
        for step in range(count):
            row = queue.argmin(axis=1)
            col = next_col[indices, row]
            cells[:, step] = (
                rows[indices, row] * len(self.codebooks[1]) + cols[indices, col]
            )
            next_col[indices, row] += 1
            queue[indices, row] = row_dists[indices, row] + col_dists[indices, col + 1]
        return cells

    def visits_to(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the probe count that guarantees each vector reaches its target in `cells`."""
        row_dists, col_dists = self._half_distances(vectors)
        active = np.arange(len(vectors))
        counts = np.zeros(len(vectors), np.int64)
        rows, cols = np.divmod(cells, col_dists.shape[1])
        max_dist = row_dists[active, rows] + col_dists[active, cols]
        for row in np.sort(row_dists, axis=1).T:
            in_range = (
                row[active, None] + col_dists[active] <= max_dist[active, None]
            ).sum(axis=1)
            counts[active] += in_range
            if not (active := active[in_range > 0]).size:
                break
        return counts

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first dense cluster containing each vector, or -1 if none."""
        if vectors.shape[1] != self.dimensions or not len(self.crowds):
            return np.full(len(vectors), -1)
        is_inside = vectors @ self.crowds.T >= _dense_cluster_min_cosine(self.threshold)
        return np.where(is_inside.any(axis=1), is_inside.argmax(axis=1), -1)

    def _half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        padded = np.pad(
            vectors, [(0, 0), (0, max(self.dimensions - vectors.shape[1], 0))]
        )
        halves = np.array_split(padded[:, : self.dimensions], 2, axis=1)
        return list(map(_distances, halves, self.codebooks))

    def _visits_for(self, recall: float, vectors: np.ndarray) -> int:
        """Estimate the probe count that achieves `recall` on simulated neighbours at the threshold.

        Neighbours are simulated both with isotropic noise and along differences between sample
        vectors, where cell boundaries are closer together. The larger estimate is returned.
        """
        isotropic_noise = np.random.default_rng(0).normal(size=vectors.shape)
        probe_counts = []
        for noise in (
            isotropic_noise,
            np.roll(vectors, 1, axis=0) - np.roll(vectors, 2, axis=0),
        ):
            tangents = l2_normalize(
                noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
            )
            neighbours = (
                self.threshold * vectors + sqrt(1 - self.threshold**2) * tangents
            )
            probe_counts.append(
                self.visits_to(vectors, self.nearest_cells(neighbours, 1)[:, 0])
            )
        return int(
            np.quantile(probe_counts, recall, axis=1, method="inverted_cdf").max()
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows of any magnitude to unit length in double precision. Zero rows stay zero."""
    max_abs = np.abs(vectors, dtype=np.float64).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each vector's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = vectors[:num_clusters].copy()
    batches = np.array_split(vectors, len(vectors) // _TRIAL_ROWS + 1)
    for _ in range(_LLOYD_STEPS):
        labels = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        for label in np.unique(labels):
            centroids[label] = vectors[labels == label].mean(axis=0)
    return centroids


def _dense_cluster_min_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus an epsilon for rounding error."""
    return sqrt((1 + threshold) / 2) + 1e-9


def _find_dense_cluster_centres(vectors: np.ndarray, threshold: float) -> np.ndarray:
    is_near = vectors @ vectors.T >= threshold
    centres = []
    while (
        neighbours := is_near[is_near.sum(axis=1).argmax()].copy()
    ).sum() >= _DENSE_CLUSTER_MIN_ROWS:
        centres.append(vectors[neighbours].mean(axis=0))
        is_near[:, neighbours] = False
    return l2_normalize(np.reshape(centres, (len(centres), vectors.shape[1])))
