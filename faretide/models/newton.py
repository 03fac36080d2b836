"""Newton's method for refining a warm-started logistic regression on the full dataset.

MLlib converts every row to a vector twice, caches them all and makes a few dozen passes over them.
With so few features, Newton's method needs only a few scans and no caching.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

# Convergence is quadratic: the error after a step is roughly the square of the step size.
_STEP_TOLERANCE = 1e-4


def refine_logistic(
    df: DataFrame, initial_params: np.ndarray, c: float, max_iter: int
) -> np.ndarray:
    """Minimise `c` times the weighted log loss plus half the squared L2 norm of the coefficients.

    The columns of `df` are the features, the label and the weight. `initial_params` and the result
    hold the coefficients followed by the intercept. A step that increases the loss is halved.
    """
    penalty = np.append(np.full(len(initial_params) - 1, 1 / c), 0.0)
    best_params = initial_params
    best_loss = np.inf
    step = np.zeros(len(initial_params))
    for _ in range(max_iter):
        candidate = best_params + step
        loss, gradient, hessian = _compute_loss_and_derivatives(df, candidate)
        loss += penalty @ candidate**2 / 2
        if loss <= best_loss:
            best_params, best_loss = candidate, loss
            step = -np.linalg.solve(
                hessian + np.diag(penalty), gradient + penalty * candidate
            )
        else:
            step = step / 2
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_params + step
    return best_params


def _compute_loss_and_derivatives(
    df: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted log loss, its gradient and its Hessian in a single aggregation."""
    n = len(params)
    x = [*(f"x{i}" for i in range(n - 1)), "1D"]
    margin = " + ".join(
        f"{name} * double('{value!r}')" for name, value in zip(x, params.tolist())
    )
    upper_indices = np.triu_indices(n)
    sums = (
        df.toDF(*x[:-1], "y", "weight")
        .selectExpr("*", f"{margin} AS margin")
        .selectExpr("*", "1 / (1 + exp(-abs(margin))) AS sure")
        .selectExpr(
            *x[:-1],
            "weight * (greatest(margin, 0D) - y * margin - ln(sure)) AS loss",
            "weight * (if(margin > 0, sure, 1 - sure) - y) AS slope",
            "weight * sure * (1 - sure) AS bend",
        )
        .selectExpr(
            "sum(loss)",
            *[f"sum(slope * {name})" for name in x],
            *[f"sum(bend * {x[i]} * {x[j]})" for i, j in zip(*upper_indices)],
        )
        .first()
    )
    hessian = np.zeros((n, n))
    hessian[upper_indices] = hessian.T[upper_indices] = sums[n + 1 :]
    return sums[0], np.array(sums[1 : n + 1]), hessian
