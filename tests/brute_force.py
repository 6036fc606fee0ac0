"""NumPy reference implementations of the iterative operators."""

import numpy as np


def clip(values: np.ndarray, num_stddevs: float = 4.0) -> tuple:
    """Sigma-clip finite values and return (passes, inlier count, outlier count, min, max).

    The min and max are computed over the inliers.
    """
    finite = inliers = values[np.isfinite(values)]
    passes = 0
    while len(inliers) > 1 and np.ptp(inliers) > 0:
        in_bounds = np.abs(inliers - inliers.mean()) <= num_stddevs * inliers.std(
            ddof=1
        )
        if in_bounds.all():
            break
        inliers, passes = inliers[in_bounds], passes + 1
    min_max = (inliers.min(), inliers.max()) if len(inliers) else (None, None)
    return passes, len(inliers), len(finite) - len(inliers), *min_max


def reference_k_means(
    values: np.ndarray, seed_labels: np.ndarray, iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on z-scores from ``seed_labels`` and return each row's cluster."""
    stddev = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0, ddof=1), np.inf)
    points = (values - values.mean(axis=0)) / stddev
    labels = np.unique(seed_labels)
    centroids = np.array(
        [points[seed_labels == label].mean(axis=0) for label in labels]
    )
    for _ in range(iterations):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster_index in np.unique(assignments):
            centroids[cluster_index] = points[assignments == cluster_index].mean(axis=0)
    return labels[assignments]
