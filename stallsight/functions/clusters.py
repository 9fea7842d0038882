"""Lloyd's k-means on a bounded sample, for use inside one task."""

import numpy as np

from stallsight.functions.arrays import group_indices_by_value

_KMEANS_ITERATIONS = 6
# float32 is twice as fast as float64, but squaring larger values would overflow it.
_FLOAT32_MAX_SAFE_VALUE = 1e15


def fit_kmeans(points: np.ndarray, num_clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_clusters`` centroids and their cluster sizes.

    Centroids are initialised from the first points, so shuffle the input beforehand.
    """
    fits_float32 = max(points.max(), -points.min()) < _FLOAT32_MAX_SAFE_VALUE
    points = points.astype(np.float32 if fits_float32 else np.float64, copy=False)
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        scores = points @ centroids.T
        scores -= np.square(centroids).sum(axis=1) / 2
        clusters = group_indices_by_value(scores.argmax(axis=1)).values()
        centroids = np.stack([points[indices].mean(axis=0) for indices in clusters])
    return centroids, np.array([len(indices) for indices in clusters])
