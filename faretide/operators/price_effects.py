"""Hypothesis tests for the effects of search day, lead time and holidays on fares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from faretide.functions.dates import is_weekend
from faretide.operators import two_sample
from faretide.operators.cleaning import drop_incomplete
from faretide.operators.enrichment import with_holiday_flag, with_lead_band
from faretide.operators.two_sample import ALPHA, fdr_adjust, welch_interval, with_cohort

SHORT_LEAD_DAYS = 14

_INTERVAL = ("diff_ci_lo", "diff_ci_hi")
_STATISTICS = ("welch_t", "welch_p", "cohen_d", "mw_u", "mw_p", "cliffs_delta")


def _assign_cohorts(fact: DataFrame, in_cohort_a: Column) -> DataFrame:
    return with_cohort(
        drop_incomplete(fact, ["route", "price"]), in_cohort_a, ~in_cohort_a
    )


def _run_welch_test(cohorts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return two_sample.cohens_d(
        two_sample.welch_t_test(two_sample.cohort_moments(cohorts, keys))
    )


def _run_all_tests(cohorts: DataFrame) -> DataFrame:
    return (
        two_sample.mann_whitney(cohorts, ["route"])
        .transform(two_sample.cliffs_delta)
        .transform(two_sample.cohens_d)
        .transform(two_sample.welch_t_test)
        .transform(welch_interval)
        .transform(fdr_adjust)
    )


def _format_test_results(results: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """Rename the `a` and `b` columns after their cohorts and sort by ascending Welch p-value."""
    renames = {}
    for cohort, name in (("a", name_a), ("b", name_b)):
        renames |= {
            f"n_{cohort}": f"n_{name}",
            f"mean_{cohort}": f"{name}_mean",
            f"var_{cohort}": f"{name}_var",
        }
    return results.withColumnsRenamed(renames).orderBy(
        asc_nulls_last("welch_p"), "route"
    )


def _negate_confidence_interval() -> dict[str, Column]:
    return {"diff_ci_lo": -col("diff_ci_hi"), "diff_ci_hi": -col("diff_ci_lo")}


def weekend_vs_weekday(fact: DataFrame, align_signs: bool = False) -> DataFrame:
    """Test per route whether fares differ between weekend and weekday searches.

    The difference and the effect sizes are weekend minus weekday. In the existing report format,
    `welch_t`, `mw_u` and the confidence interval treat weekday as the first sample; `align_signs`
    makes them match the direction of the difference.
    """
    results = _run_all_tests(_assign_cohorts(fact, is_weekend("search_date")))
    if not align_signs:
        n_pairs = col("n_a").cast("double") * col("n_b")
        weekday_stats = {"welch_t": 0 - col("welch_t"), "mw_u": n_pairs - col("mw_u")}
        results = results.withColumns(weekday_stats | _negate_confidence_interval())
    cohort_cols = (
        "n_weekday",
        "n_weekend",
        "weekday_mean",
        "weekend_mean",
        "diff_mean",
    )
    report = _format_test_results(results, "weekend", "weekday")
    return report.select(*cohort_cols, *_INTERVAL, *_STATISTICS, "route", "welch_q")


def short_vs_long_lead(
    fact: DataFrame, cutoff: int = SHORT_LEAD_DAYS, align_signs: bool = False
) -> DataFrame:
    """Test per route whether fares within `cutoff` days of departure differ from earlier ones.

    All statistics are short minus long, except that the existing report format gives the
    confidence interval as long minus short; `align_signs` makes it match the difference.
    """
    results = _run_all_tests(_assign_cohorts(fact, col("lead_time_days") <= cutoff))
    if not align_signs:
        results = results.withColumns(_negate_confidence_interval())
    cohort_cols = ("n_short", "n_long", "short_mean", "long_mean", "diff_mean")
    report = _format_test_results(results, "short", "long")
    return report.select(*cohort_cols, *_STATISTICS, *_INTERVAL, "route", "welch_q")


def weekend_effect_by_lead_band(fact: DataFrame) -> DataFrame:
    """Test weekend minus weekday per route and lead-time band, to control for lead time."""
    banded = with_lead_band(drop_incomplete(fact, ["lead_time_days"]))
    results = _run_welch_test(
        _assign_cohorts(banded, is_weekend("search_date")), ["route", "lead_band"]
    )
    return _format_test_results(
        fdr_adjust(welch_interval(results)), "weekend", "weekday"
    ).select(
        *("route", "lead_band", "n_weekday", "n_weekend"),
        *("weekday_mean", "weekend_mean", "weekday_var", "weekend_var"),
        *("diff_mean", *_INTERVAL, "welch_t", "welch_df", "welch_p", "welch_q"),
    )


def holiday_effect(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Test per route whether fares differ for holiday departures (holiday minus regular)."""
    flagged = with_holiday_flag(fact, holidays, "depart_date", "departs_on_holiday")
    results = _run_welch_test(
        _assign_cohorts(flagged, col("departs_on_holiday") == 1), ["route"]
    )
    return _format_test_results(fdr_adjust(results), "holiday", "regular").select(
        *("route", "n_holiday", "n_regular", "holiday_mean", "regular_mean"),
        *("diff_mean", "welch_t", "welch_p", "welch_q", "cohen_d"),
    )


def _comparison_conditions(cutoff: int) -> dict[str, Column]:
    return {
        "weekend_vs_weekday": is_weekend("search_date"),
        "short_vs_long": col("lead_time_days") <= cutoff,
    }


def _assign_cohorts_per_comparison(
    fact: DataFrame, comparisons: Mapping[str, Column]
) -> DataFrame:
    """Assign cohorts on one row per fare and comparison, so all comparisons share one scan."""
    cohort_flags = [
        in_cohort_a.alias(name) for name, in_cohort_a in comparisons.items()
    ]
    unpivoted = fact.unpivot(["route", "price"], cohort_flags, "comparison", "in_a")
    return with_cohort(unpivoted, col("in_a"), ~col("in_a"))


def market_wide_rank_tests(fact: DataFrame, cutoff: int = SHORT_LEAD_DAYS) -> DataFrame:
    """Run both Mann-Whitney comparisons over all fares. Cohort `a` is weekend or short lead."""
    cohorts = _assign_cohorts_per_comparison(fact, _comparison_conditions(cutoff))
    results = two_sample.cliffs_delta(two_sample.mann_whitney(cohorts, ["comparison"]))
    return results.select("comparison", "n_a", "n_b", "mw_u", "mw_p", "cliffs_delta")


def route_effect_summary(
    fact: DataFrame, cutoff: int = SHORT_LEAD_DAYS, alpha: float = ALPHA
) -> DataFrame:
    """Count the routes where each effect is significant, before and after FDR correction."""
    comparisons = _comparison_conditions(cutoff)
    cohorts = _assign_cohorts_per_comparison(
        drop_incomplete(fact, ["route", "price"]), comparisons
    )
    results = fdr_adjust(
        _run_welch_test(cohorts, ["comparison", "route"]), family=["comparison"]
    )
    is_significant = col("welch_q") < alpha
    conditions = {
        "n_routes": lit(True),
        "n_tested": isnotnull("welch_p"),
        "n_p_significant": col("welch_p") < alpha,
        "n_q_significant": is_significant,
        "n_dearer": is_significant & (col("diff_mean") > 0),
        "n_cheaper": is_significant & (col("diff_mean") < 0),
    }

    def count_routes(comparison: str) -> Column:
        in_comparison = col("comparison") == comparison
        counts = [
            count_if(in_comparison & cond).alias(name)
            for name, cond in conditions.items()
        ]
        return struct(lit(comparison).alias("comparison"), *counts)

    return results.agg(array(*map(count_routes, comparisons)).alias("rows")).select(
        inline("rows")
    )
