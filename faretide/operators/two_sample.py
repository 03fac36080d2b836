"""Two-sample tests for all groups of a table at once.

Rows are tagged by `with_cohort`. Every difference is cohort `a` minus cohort `b`. The parametric
tests add columns to `cohort_moments` and the rank tests use counts per distinct value, so neither
needs a pairwise join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_if,
    isnotnull,
    least,
    nullifzero,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from faretide.functions import distributions
from faretide.operators.joins import join_null_safe
from faretide.operators.running import with_running
from faretide.operators.skew import apply_by_group_size
from faretide.scratch import materialize

MIN_COHORT_ROWS = 10
ALPHA = 0.05

_COHORTS = ("a", "b")
_NEWTON_STEPS = 3


def with_cohort(df: DataFrame, condition_a: Column, condition_b: Column) -> DataFrame:
    """Add `cohort`: `a` or `b` for the first matching condition, or null if neither matches."""
    return df.withColumn("cohort", when(condition_a, "a").when(condition_b, "b"))


def _filter_min_cohort_size(groups: DataFrame, min_n: int) -> DataFrame:
    return groups.filter(least("n_a", "n_b") >= max(min_n, 1))


def cohort_moments(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "price",
    min_n: int = MIN_COHORT_ROWS,
) -> DataFrame:
    """Compute each cohort's count (`n_`), mean (`mean_`) and sample variance (`var_`) per group.

    Groups with fewer than `min_n` non-null values in either cohort are dropped.
    """
    agg_exprs = []
    for cohort in _COHORTS:
        x = when(col("cohort") == cohort, col(value_col))
        agg_exprs += _moment_exprs(cohort, x, F.count(x), avg(x), var_samp(x))
    return _filter_min_cohort_size(df.groupBy(*keys).agg(*agg_exprs), min_n)


def _moment_exprs(
    cohort: str, x: Column, n: Column, mean: Column, variance: Column
) -> list[Column]:
    # Floating-point error in the mean can give constant values a tiny non-zero variance.
    varies = (F.min(x) < F.max(x)).cast("int")
    exprs = {"n": n, "mean": mean, "var": variance * varies}
    return [expr.alias(f"{name}_{cohort}") for name, expr in exprs.items()]


def _moments_from_counts(cohort: str, value_col: str) -> list[Column]:
    count = col(cohort)
    x = when(col(cohort) > 0, col(value_col))
    mean = try_divide(f"total_sum_{cohort}", f"total_{cohort}")
    variance = try_divide(F.sum(count * (x - mean) * (x - mean)), F.sum(count) - 1)
    return _moment_exprs(cohort, x, F.sum(count), F.max(mean), variance)


def welch_t_test(moments: DataFrame) -> DataFrame:
    """Add `diff_mean`, its standard error `diff_se`, `welch_t`, `welch_df` and two-sided `welch_p`.

    All except `diff_mean` are null if both cohorts have zero variance.
    """
    n_a, n_b = col("n_a"), col("n_b")
    se_sq_a = col("var_a") / n_a
    se_sq_b = col("var_b") / n_b
    variance = nullifzero(se_sq_a + se_sq_b)
    dof = 1 / (
        F.pow(se_sq_a / variance, 2) / (n_a - 1)
        + F.pow(se_sq_b / variance, 2) / (n_b - 1)
    )
    return (
        moments.withColumns(
            {
                "diff_mean": col("mean_a") - col("mean_b"),
                "diff_se": sqrt(variance),
                "welch_df": when(variance.isNotNull(), dof),
            }
        )
        .withColumn("welch_t", col("diff_mean") / col("diff_se"))
        .withColumn(
            "welch_p",
            distributions.t_two_sided_p_value(col("welch_t"), col("welch_df")),
        )
    )


def welch_interval(tested: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the confidence interval `diff_ci_lo`, `diff_ci_hi` to a `welch_t_test` result."""
    dof = col("welch_df")
    t_critical = col("_critical")
    tested = tested.withColumn(
        "_critical", distributions.estimate_t_critical(alpha, dof)
    )
    refined = distributions.refine_t_critical(t_critical, alpha, dof)
    for _ in range(_NEWTON_STEPS):
        tested = tested.withColumn("_critical", refined)
    margin = t_critical * col("diff_se")
    bounds = {
        "diff_ci_lo": col("diff_mean") - margin,
        "diff_ci_hi": col("diff_mean") + margin,
    }
    return tested.withColumns(bounds).drop("_critical")


def cohens_d(moments: DataFrame) -> DataFrame:
    """Add `cohen_d`: the mean difference in pooled standard deviations; null for zero variance."""
    n_a, n_b = col("n_a"), col("n_b")
    pooled_var = try_divide(
        (n_a - 1) * col("var_a") + (n_b - 1) * col("var_b"), n_a + n_b - 2
    )
    effect_size = try_divide(col("mean_a") - col("mean_b"), sqrt(pooled_var))
    return moments.withColumn("cohen_d", effect_size)


def mann_whitney(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "price",
    min_n: int = MIN_COHORT_ROWS,
) -> DataFrame:
    """Return `cohort_moments` with the Mann-Whitney U statistic `mw_u` and its p-value `mw_p`.

    U counts the pairs in which `a` is greater, with ties counting as half. The p-value uses the
    two-sided normal approximation with tie and continuity corrections. The moments come from the
    same value counts, so all tests together need only one pass over `df`.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(*[count_if(col("cohort") == cohort).alias(cohort) for cohort in _COHORTS])
        .withColumns(
            {f"sum_{cohort}": col(cohort) * col(value_col) for cohort in _COHORTS}
        )
    )
    count_a, count_b = col("a"), col("b")
    n_tied = (count_a + count_b).cast("double")
    rank_stats = (
        with_running(counts, keys, asc(value_col), sums=["a", "b", "sum_a", "sum_b"])
        .groupBy(*keys)
        .agg(
            *_moments_from_counts("a", value_col),
            *_moments_from_counts("b", value_col),
            F.sum(count_a * (col("cum_b") - count_b / 2)).alias("mw_u"),
            F.sum((n_tied - 1) * n_tied * (n_tied + 1)).alias("_ties"),
        )
    )
    n = (col("n_a") + col("n_b")).cast("double")
    n_pairs = _pairs()
    variance = n_pairs / 12 * (n + 1 - col("_ties") / (n * (n - 1)))
    deviation = F.abs(col("mw_u") - n_pairs / 2) - 0.5
    z = when((deviation > 0) & (variance > 0), deviation / sqrt(variance)).otherwise(
        0.0
    )
    results = _filter_min_cohort_size(rank_stats, min_n).withColumn(
        "mw_p", distributions.normal_two_sided_p_value(z)
    )
    return results.drop("_ties")


def _pairs() -> Column:
    return col("n_a").cast("double") * col("n_b")


def cliffs_delta(ranked: DataFrame) -> DataFrame:
    """Add Cliff's delta, P(a > b) - P(a < b), to a `mann_whitney` result."""
    return ranked.withColumn("cliffs_delta", (2 * col("mw_u") - _pairs()) / _pairs())


def fdr_adjust(
    df: DataFrame,
    p_col: str = "welch_p",
    out_col: str = "welch_q",
    family: Sequence[str] = (),
) -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of `p_col` within each `family` of tests.

    Rows with a null p-value are not counted as tests and get a null adjusted value.
    """
    p = col(p_col)

    def adjust_by_window(tests: DataFrame) -> DataFrame:
        family_window = Window.partitionBy(*family)
        scaled = p * (
            F.count(p).over(family_window) / F.count(p).over(family_window.orderBy(p))
        )
        adjusted = F.min(out_col).over(family_window.orderBy(p.desc_nulls_first()))
        ranked = tests.withColumn(out_col, when(p.isNotNull(), scaled))
        return ranked.withColumn(out_col, adjusted)

    def adjust_by_rank(tests: DataFrame) -> DataFrame:
        counts = (
            tests.filter(p.isNotNull()).groupBy(*family, p).agg(F.count("*").alias("n"))
        )
        ranked = with_running(counts, family, p.asc(), sums=["n"])
        scaled = ranked.select(
            *family, p, (p * (col("total_n") / col("cum_n"))).alias("q")
        )
        running_min = with_running(scaled, family, p.desc(), minima=["q"])
        adjusted = running_min.select(*family, p, col("min_q").alias(out_col))
        return join_null_safe(tests, adjusted, [*family, p_col], "left")

    return apply_by_group_size(
        materialize(df), family, adjust_by_window, adjust_by_rank
    )
