"""Tests on small inputs with hand-computed expected results."""

import math

import pytest

from faretide.operators import (
    advice,
    backtesting,
    enrichment,
    price_effects,
    profiling,
    reports,
    two_sample,
)
from faretide.plans.ingest import calendar_flags
from tests.helpers import (
    assert_rows_equal,
    column,
    day,
    make_fact_df,
    make_fare,
    make_df,
)
from tests.odd_tables import SCHEMAS, make_timestamp, write_tables


def test_currency_conversion_uses_latest_valid_rate_as_of_quote_date(spark):
    rates = [
        ("EUX", day(1), 1.5, make_timestamp(0)),
        ("EUX", day(1), 1.25, make_timestamp(5)),
        ("EUX", day(3), 0.0, make_timestamp(0)),
        ("EUX", day(5), 2.0, make_timestamp(0)),
    ]
    lookup_keys = [(0, "EUX"), (4, " eux"), (5, "EUX"), (0, "usd"), (5, "NIL")]
    quotes = [
        (i, day(d), 80.0, currency) for i, (d, currency) in enumerate(lookup_keys)
    ]
    converted_df = enrichment.standardize_currency(
        make_df(spark, quotes, SCHEMAS["local_fares"]),
        make_df(spark, rates, SCHEMAS["fx_rates"]),
    )
    assert column(converted_df, "price_usd", "quote_id") == [
        None,
        100.0,
        160.0,
        80.0,
        None,
    ]


def test_calendar_flags(spark, tmp_path):
    """Day 0 is Monday 6 January, and day 26 is Saturday 1 February."""
    tables = {
        "fares_fact": [
            make_fare(0, 1.0, departs=26),
            make_fare(26, 2.0, departs=25),
            make_fare(None, 3.0),
        ],
        "holidays": [(day(26), "Feast"), (day(26), None)],
    }
    flags_df = calendar_flags(spark, write_tables(tmp_path, tables))
    columns = (
        "days_to_departure",
        "dow",
        "month",
        "is_weekend",
        "is_holiday",
        "departs_on_holiday",
    )
    expected = [
        (26, 0, 1, 0, 0, 1),
        (-1, 5, 2, 1, 1, 0),
        (None, None, None, None, None, 0),
    ]
    assert_rows_equal(
        flags_df.orderBy("price").select(*columns), expected, ordered=True
    )


def test_holiday_effect_compares_holiday_and_non_holiday_departures(spark):
    """Both variances are 10, so the standard error is sqrt(2) with 18 degrees of freedom.

    The two-sided 1% critical value from a t-table is 2.878.
    """
    mean_diff = 2.878 * math.sqrt(2)
    fares = [make_fare(d, 100.0 + 3 * (-1) ** d, departs=50) for d in range(10)]
    fares += [
        make_fare(d, 100.0 + 3 * (-1) ** d + mean_diff, departs=51) for d in range(10)
    ]
    holidays_df = make_df(spark, [(day(51), "Feast")], SCHEMAS["holidays"])
    row = price_effects.holiday_effect(make_fact_df(spark, fares), holidays_df).first()
    expected = (
        10,
        10,
        100 + mean_diff,
        100,
        mean_diff,
        2.878,
        0.01,
        0.01,
        mean_diff / math.sqrt(10),
    )
    assert row[1:] == pytest.approx(expected, abs=2e-5)


def test_mann_whitney_applies_tie_correction(spark):
    """U = 0 + 2 * 0.5 + 1.5; the tied 2s and 3s make the variance 16 / 12 * (9 - 30 / 56)."""
    rows = [("a", v) for v in (1.0, 2.0, 2.0, 3.0)] + [
        ("b", v) for v in (2.0, 3.0, 4.0, 5.0)
    ]
    row = two_sample.mann_whitney(
        make_df(spark, rows, "cohort string, price double"), [], min_n=1
    ).first()
    z = (8 - 2.5 - 0.5) / math.sqrt(16 / 12 * (9 - 30 / 56))
    assert (row.mw_u, row.mw_p) == pytest.approx((2.5, math.erfc(z / math.sqrt(2))))
    assert row.mw_p == pytest.approx(0.1367, abs=1e-4)


def test_route_overview_computes_summary_statistics(spark):
    """Day 7 is a Monday. The daily means are 150 and 60, and the weekday means are 80 and 200."""
    fares = [
        make_fare(0, 100.0, departs=7),
        make_fare(0, 200.0, departs=8),
        make_fare(2, 60.0, departs=14),
    ]
    fares += [
        make_fare(2, None, departs=None),
        make_fare(1, None, "NOP-RIC", 9),
        make_fare(0, 5.0, None),
    ]
    expected = [
        ("AAA-BBB", 4, 3, day(0), day(2), 120.0, 100.0, 90 / math.sqrt(2), 12, "Mon"),
        ("NOP-RIC", 1, 1, day(1), day(1), None, None, None, 8, None),
    ]
    assert_rows_equal(reports.route_overview(make_fact_df(spark, fares)), expected)


@pytest.fixture
def three_routes(spark):
    """Return fares for three routes with daily means of (200, 100), (100, 80) and (100, 300)."""
    fares = [
        make_fare(0, 150.0, "A-B"),
        make_fare(0, 250.0, "A-B"),
        make_fare(1, 100.0, "A-B"),
    ]
    fares += [make_fare(0, 100.0, "C-D"), make_fare(1, 80.0, "C-D")]
    return make_fact_df(
        spark, [*fares, make_fare(0, 100.0, "E-F"), make_fare(1, 300.0, "E-F")]
    )


def test_volatility_is_stddev_of_daily_means(three_routes):
    expected = [
        ("E-F", 2, 200.0, 141.42),
        ("A-B", 2, 150.0, 70.71),
        ("C-D", 2, 90.0, 14.14),
    ]
    assert_rows_equal(reports.route_volatility(three_routes), expected, ordered=True)


def test_price_alert_requires_low_price_on_volatile_route(three_routes):
    expected = [("A-B", day(200), day(1), 100.0, 200.0, 70.71)]
    assert_rows_equal(advice.price_alerts(three_routes, k=2), expected)


def test_histogram_bins_are_right_open_except_last(spark):
    fares_df = make_fact_df(
        spark, [make_fare(0, price) for price in (0.0, 9.9, 10.0, 30.0, 40.0, None)]
    )
    expected = [
        (0, 0.0, 10.0, 2),
        (1, 10.0, 20.0, 1),
        (2, 20.0, 30.0, 0),
        (3, 30.0, 40.0, 2),
    ]
    assert_rows_equal(
        profiling.price_histogram(fares_df, bins=4), expected, ordered=True
    )


def test_backtest_retains_dates_and_routes_without_forecast(spark):
    rows = [
        ("a", day(0), 100.0, 80.0),
        ("a", day(1), 100.0, 90.0),
        ("b", day(0), 50.0, 51.0),
    ]
    scored_df = make_df(
        spark, rows, "route string, date date, actual double, fcst_baseline double"
    )
    forecast_df = make_df(
        spark,
        [("a", day(1), 95.0), ("c", day(1), 1.0)],
        "route string, date date, x double",
    )
    joined_df = backtesting.attach_forecast(scored_df, forecast_df)
    assert_rows_equal(joined_df, [(*rows[0], None), (*rows[1], 95.0), (*rows[2], None)])

    baseline_kpis_df = backtesting.kpis_by_route(joined_df)
    assert_rows_equal(
        baseline_kpis_df.select("route", "mape"),
        [("b", 2.0), ("a", 15.0)],
        ordered=True,
    )
    summary_df = backtesting.attach_model_kpis(
        baseline_kpis_df, backtesting.kpis_by_route(joined_df, pred="x"), "x"
    )
    assert_rows_equal(
        summary_df.select("route", "mae_x", "mape_x"),
        [("a", 5.0, 5.0), ("b", None, None)],
    )
