"""Decision threshold selection for binary classification."""

from __future__ import annotations

import numpy as np


def find_best_threshold(
    candidates: np.ndarray, scores: np.ndarray, labels: np.ndarray
) -> float:
    """Return the candidate that maximizes the accuracy of `score >= threshold` on 0/1 labels.

    Ties go to the candidate closest to the midpoint of the tied range, which leaves a margin on
    both sides.
    """
    positives = np.sort(scores[labels == 1])
    negatives = np.sort(scores[labels == 0])
    errors = positives.searchsorted(candidates) - negatives.searchsorted(candidates)
    best = candidates[errors == errors.min()]
    return float(best[np.argmin(np.abs(best - (best.min() + best.max()) / 2))])


def midpoints(sorted_values: np.ndarray) -> np.ndarray:
    return (sorted_values[1:] + sorted_values[:-1]) / 2
