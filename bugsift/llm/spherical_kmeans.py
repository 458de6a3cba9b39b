"""Spherical k-means: cluster unit vectors into cells by cosine similarity."""

from __future__ import annotations

import numpy as np

MAX_PRODUCTS_PER_BATCH = 1 << 21


def find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, top_k: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``top_k`` nearest centroids by cosine similarity, sorted by index."""
    top_k = min(top_k, len(centroids))
    batch_size = max(1, MAX_PRODUCTS_PER_BATCH // len(centroids))
    cell_ids = []
    for start in range(0, len(points), batch_size):
        cosines = (
            points[start : start + batch_size].astype(centroids.dtype) @ centroids.T
        )
        nearest = (
            cosines.argmax(axis=1)[:, None]
            if top_k == 1
            else np.argpartition(cosines, -top_k, axis=1)[:, -top_k:]
        )
        cell_ids.append(np.sort(nearest, axis=1))
    return np.concatenate(cell_ids)


def fit_centroids(
    points: np.ndarray, num_cells: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit up to ``num_cells`` unit-norm centroids to unit vectors. An empty cell keeps its previous centroid."""
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:num_cells]]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_cells(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids
