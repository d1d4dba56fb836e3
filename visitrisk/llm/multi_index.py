"""Inverted multi-index (Babenko and Lempitsky, 2012): cells are the Cartesian product of two small codebooks."""

from dataclasses import dataclass
from math import ceil

import numpy as np

_KMEANS_ITERATIONS = 12
# Rows are batched so that each distance matrix has about this many elements.
_ELEMENTS_PER_BATCH = 2**21


@dataclass(frozen=True)
class MultiIndex:
    """One codebook for each half of a vector; cell ``i * len(second) + j`` pairs centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, n_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Run k-means independently on each half of the sampled unit vectors."""
        return cls(
            *(
                _train_codebook(half, n_centroids, rng)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest cells, nearest first. Vectors are truncated or zero-padded to fit."""
        split = self.first.shape[1]
        dim = self.first.shape[1] + self.second.shape[1]
        unit_vectors = np.pad(
            unit_vectors[:, :dim], ((0, 0), (0, max(0, dim - unit_vectors.shape[1])))
        )
        distances = (
            (
                _compute_centroid_distances(batch[:, :split], self.first),
                _compute_centroid_distances(batch[:, split:], self.second),
            )
            for batch in _split_into_batches(unit_vectors, len(self.first))
        )
        return np.concatenate(
            [
                _multi_sequence_search(first_dists, second_dists, k)
                for first_dists, second_dists in distances
            ]
        )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _multi_sequence_search(
    first_dists: np.ndarray, second_dists: np.ndarray, k: int
) -> np.ndarray:
    """Find the ``k`` cells with the smallest summed distance, vectorised over rows and without building the grid.

    For each first-half centroid, the frontier holds the distance to its nearest unvisited cell.
    """
    rows = np.arange(len(first_dists))
    n_centroids = second_dists.shape[1]
    first_order, second_order = (
        np.argsort(dists, axis=1, kind="stable")[:, :k]
        for dists in (first_dists, second_dists)
    )
    first_dists = np.take_along_axis(first_dists, first_order, axis=1)
    second_dists = np.pad(
        np.take_along_axis(second_dists, second_order, axis=1),
        ((0, 0), (0, 1)),
        constant_values=np.inf,
    )
    frontier = first_dists + second_dists[:, :1]
    visit_counts = np.zeros(first_dists.shape, int)
    cells = np.empty((len(rows), k), np.int32)
    for step in range(k):
        first_rank = frontier.argmin(axis=1)
        second_rank = visit_counts[rows, first_rank]
        cells[:, step] = (
            first_order[rows, first_rank] * n_centroids
            + second_order[rows, second_rank]
        )
        visit_counts[rows, first_rank] += 1
        frontier[rows, first_rank] = (
            first_dists[rows, first_rank] + second_dists[rows, second_rank + 1]
        )
    return cells


def _train_codebook(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, min(n_centroids, len(points)), replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _compute_centroid_distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points, n_centroids)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _compute_centroid_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's squared norm, which is constant per row."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_into_batches(points: np.ndarray, n_centroids: int) -> list[np.ndarray]:
    return np.array_split(
        points, max(1, ceil(len(points) * n_centroids / _ELEMENTS_PER_BATCH))
    )
