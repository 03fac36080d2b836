"""Tail probabilities for the two-sample tests.

Spark SQL has no distribution functions, but every Spark installation ships Commons Math, whose
special functions can be called on the executors with `reflect`.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    lit,
    log,
    log1p,
    nanvl,
    reflect,
    sqrt,
    when,
)

# At this many degrees of freedom or more, the incomplete beta function loses precision while the
# normal approximation is accurate to full precision.
_NORMAL_APPROX_DF = 1e6


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = f"org.apache.commons.math3.special.{class_name}"
    non_null_args = [coalesce(arg, lit(math.nan)) for arg in args]
    return nanvl(
        reflect(lit(java_class), lit(method), *non_null_args).cast("double"), lit(None)
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Return twice the probability that a standard normal variable exceeds `z`."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2))


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t with `dof` degrees of freedom."""
    exact = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, lit(0.5)
    )
    # The normalising transformation of Hill (1970), "Algorithm 395: Student's t-distribution".
    z = sqrt((dof - 0.5) * log1p(t * t / dof))
    corrected_z = z + (F.pow(z, 3) + 3 * z) / (48 * F.pow(dof - 0.5, 2))
    return when(dof < _NORMAL_APPROX_DF, exact).otherwise(
        normal_two_sided_p_value(corrected_z)
    )


def estimate_t_critical(alpha: float, dof: Column) -> Column:
    """Estimate the two-sided critical value (Cornish-Fisher; Abramowitz and Stegun 26.7.5)."""
    z = NormalDist().inv_cdf(1 - alpha / 2)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    return sum(
        (term / F.pow(dof, power) for power, term in enumerate(terms, 1)), lit(z)
    )


def refine_t_critical(estimate: Column, alpha: float, dof: Column) -> Column:
    """Refine the critical value with one Newton step, which matters only for small samples.

    The step is taken in log-log space, where even the heaviest tail is nearly linear.
    """
    p_value = t_two_sided_p_value(estimate, dof)
    log_density = (
        -(dof + 1) / 2 * log1p(estimate * estimate / dof)
        - log(dof) / 2
        - _call_special_function("Beta", "logBeta", dof / 2, lit(0.5))
    )
    step = log(p_value / alpha) * p_value / (2 * estimate * exp(log_density))
    return when(dof < 1000, estimate * exp(step)).otherwise(estimate)
