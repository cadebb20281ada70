"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

import math
from fractions import Fraction

import numpy as np


def sigma_clip_stats(values: list[int]) -> tuple:
    """Return the number of passes that removed outliers, inlier and outlier counts, and inlier min, max, mean, stddev."""
    remaining, passes = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = (
            Fraction(sum(value * value for value in remaining), len(remaining))
            - mean**2
        )
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            return (
                passes,
                len(remaining),
                len(values) - len(remaining),
                min(remaining),
                max(remaining),
                float(mean),
                math.sqrt(variance),
            )
        remaining, passes = inliers, passes + 1


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to every cluster centroid."""
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    return np.linalg.norm(points[:, None] - centroids[None], axis=2)
