"""Validate two-sample hypothesis tests against known values and brute-force results."""

import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from faretide.functions import distributions
from faretide.operators import price_effects, two_sample
from tests.helpers import assert_rows_equal, column, make_fact_df, make_fare, make_df


def make_samples_df(spark, a, b):
    rows = [("k", "a", float(x)) for x in a] + [("k", "b", float(x)) for x in b]
    return make_df(
        spark,
        [*rows, ("k", None, 1.0), ("k", "a", None)],
        "key string, cohort string, price double",
    )


def test_t_p_values_match_known_values(spark):
    expected = {
        (-3.9260039118604406, 901.5157836260487): 9.29501202776e-05,
        (3.0, 1.0): 1 - 2 * math.atan(3) / math.pi,
        (1e6, 2.0): 1e-12,
        (0.0, 9.0): 1.0,
        (2.0, 1e13): math.erfc(math.sqrt(2)),
        (30.0, 1e18): math.erfc(30 / math.sqrt(2)),
    }
    input_df = make_df(spark, list(expected), "t double, df double")
    result_df = input_df.select(
        distributions.t_two_sided_p_value(col("t"), col("df")).alias("p")
    )
    assert column(result_df, "p") == pytest.approx(
        list(expected.values()), rel=1e-9, abs=0
    )


def test_t_p_values_are_continuous_at_approximation_threshold(spark):
    p_value_cols = [
        distributions.t_two_sided_p_value(col("t"), lit(dof))
        for dof in (1e6 - 1e-3, 1e6)
    ]
    input_df = make_df(spark, [(0.5,), (2.0,), (30.0,)], "t double")
    for p_below, p_above in input_df.select(*p_value_cols).collect():
        assert p_below == pytest.approx(p_above, rel=1e-8, abs=0)


@pytest.mark.parametrize("alpha", [0.05, 0.001])
def test_p_value_at_confidence_bound_equals_alpha(spark, alpha):
    rows = [(0.0, 1.0, dof) for dof in (1.0, 2.5, 9.0, 901.5157836260487, 1000.0, 1e9)]
    intervals_df = two_sample.welch_interval(
        make_df(spark, rows, "diff_mean double, diff_se double, welch_df double"), alpha
    )
    p_values_df = intervals_df.withColumn(
        "p", distributions.t_two_sided_p_value(col("diff_ci_hi"), col("welch_df"))
    )
    assert column(p_values_df, "p") == pytest.approx([alpha] * len(rows), rel=1e-9)


def test_welch_t_and_cohens_d_match_hand_computed_values(spark):
    samples_df = make_samples_df(spark, [1, 2, 3], [2, 3, 4])
    moments_df = two_sample.cohort_moments(samples_df, ["key"], min_n=2)
    result_df = two_sample.cohens_d(two_sample.welch_t_test(moments_df))
    assert_rows_equal(
        result_df.select("welch_t", "welch_df", "cohen_d"),
        [(-math.sqrt(1.5), 4.0, -1.0)],
    )


def test_single_row_cohort_yields_null_p_value_and_interval(spark):
    moments_df = two_sample.cohort_moments(
        make_samples_df(spark, [1], [2, 3]), ["key"], min_n=1
    )
    result_df = two_sample.welch_interval(two_sample.welch_t_test(moments_df))
    assert_rows_equal(
        result_df.select("diff_mean", "welch_p", "diff_ci_lo"), [(-1.5, None, None)]
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(-3, 6), min_size=1, max_size=25)] * 2)
def test_rank_statistics_match_brute_force_pair_counts(spark, a, b):
    n_greater = sum(x > y for x in a for y in b)
    n_less = sum(x < y for x in a for y in b)
    n_pairs = len(a) * len(b)
    result_df = two_sample.cliffs_delta(
        two_sample.mann_whitney(make_samples_df(spark, a, b), ["key"], min_n=1)
    )
    expected = ((n_pairs + n_greater - n_less) / 2, (n_greater - n_less) / n_pairs)
    assert_rows_equal(result_df.select("mw_u", "cliffs_delta"), [expected])


def test_fdr_adjusts_p_values_per_family(spark, either_plan):
    expected = [
        ("x", 0.01, 0.04),
        ("x", 0.04, 0.16 / 3),
        ("x", 0.03, 0.16 / 3),
        ("x", 0.2, 0.2),
    ]
    expected += [
        ("x", None, None),
        ("y", 0.1, 0.15),
        ("y", 0.1, 0.15),
        ("y", 0.9, 0.9),
        ("z", None, None),
    ]
    p_values_df = make_df(
        spark, [row[:2] for row in expected], "family string, welch_p double"
    )
    assert_rows_equal(two_sample.fdr_adjust(p_values_df, family=["family"]), expected)


def make_weekday_weekend_fares(route, weekday_prices, weekend_prices):
    weekday_fares = [
        make_fare(0, float(p), route, departs=30 + i)
        for i, p in enumerate(weekday_prices)
    ]
    return weekday_fares + [
        make_fare(5, float(p), route, departs=i) for i, p in enumerate(weekend_prices)
    ]


def test_small_sample_routes_are_excluded_and_zero_variance_yields_null_t_test(spark):
    fares = make_weekday_weekend_fares(
        "THI-NNN", range(20), range(9)
    ) + make_weekday_weekend_fares("CON-STA", [0.1] * 23, [0.1] * 11)
    report_df = price_effects.weekend_vs_weekday(
        make_fact_df(spark, fares).repartition(5)
    )
    result_df = report_df.select(
        "route", "welch_t", "welch_q", "diff_ci_lo", "cohen_d", "mw_p", "cliffs_delta"
    )
    assert_rows_equal(result_df, [("CON-STA", None, None, None, None, 1.0, 0.0)])


@pytest.mark.parametrize(
    "report", [price_effects.weekend_vs_weekday, price_effects.short_vs_long_lead]
)
def test_aligned_statistics_match_sign_of_mean_difference(spark, report):
    row = report(
        make_fact_df(
            spark, make_weekday_weekend_fares("A-B", range(12), range(20, 32))
        ),
        align_signs=True,
    ).first()
    assert statistics.mean([row.diff_ci_lo, row.diff_ci_hi]) == pytest.approx(
        row.diff_mean
    )
    assert (row.diff_mean, row.mw_u, row.cliffs_delta) == (20, 144, 1)
    assert row.welch_t > 0 and row.cohen_d > 0
