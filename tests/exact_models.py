"""Slow but exact reference implementations of logistic regression and ROC AUC."""

from __future__ import annotations

import numpy as np
import pandas as pd

from faretide.operators.features import FEATURES


class ExactLogistic:
    """L2-regularized logistic regression with balanced class weights, fitted by Newton's method."""

    def __init__(self, train: pd.DataFrame):
        values = train[list(FEATURES)].astype(float)
        self.mean = values.mean()
        self.scale = values.std(ddof=0).where(values.nunique() > 1, 1.0)
        x = self._design(train)
        y = train.label_wait.to_numpy()
        sample_weight = len(y) / (2 * np.bincount(y)[y])
        penalty = np.diag([1.0] * len(FEATURES) + [0.0])
        self.coefficients = np.zeros(len(penalty))
        for _ in range(25):
            p = self.probability(train)
            gradient = x.T @ (sample_weight * (p - y)) + penalty @ self.coefficients
            hessian = (x.T * sample_weight * p * (1 - p)) @ x + penalty
            self.coefficients -= np.linalg.solve(hessian, gradient)

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        return (
            ((df[list(FEATURES)] - self.mean) / self.scale)
            .assign(intercept=1.0)
            .to_numpy()
        )

    def probability(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(df) @ self.coefficients))


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )
