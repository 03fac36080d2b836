"""Check error bounds of approximate aggregates on groups large enough for sketch compression."""

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from faretide.operators import profiling, series
from tests.helpers import make_fact_df, make_fare


@pytest.fixture(scope="module")
def fact(spark):
    synthetic_df = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 'HOT-HOT', concat('R-', id % 50)) AS route",
        "exp(pmod(hash(id), 100000) / 20000) AS price",
        "date_add(DATE '2025-01-06', int(id % 2)) AS snapshot_date",
        "snapshot_date AS search_date",
        "date_add(DATE '2025-01-06', pmod(hash(id, 1), 4000)) AS depart_date",
    )
    edge_case_rows = [
        make_fare(None, None, None, None),
        make_fare(5, 1.0, "", None),
        make_fare(5, -1.0),
        make_fare(6, None, "N-P"),
    ]
    return synthetic_df.unionByName(
        make_fact_df(spark, edge_case_rows).select(*synthetic_df.columns)
    )


def assert_near_rank(estimate, prices, probability):
    assert np.mean(prices < estimate) <= probability + 0.01
    assert np.mean(prices <= estimate) >= probability - 0.01


def test_approx_quartiles_are_within_error_bounds(fact):
    fares = fact.toPandas().dropna(subset=["route", "price"])
    groups = dict(list(fares.groupby("route").price)) | {None: fares.price}
    rows = profiling.approx_route_quartiles(fact).collect()
    assert len(rows) == len(groups)
    for row in rows:
        prices = groups[row.route]
        assert (row.n, row.min_price, row.max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for name, probability in profiling.QUARTILES.items():
            assert_near_rank(row[name], prices, probability)


def test_approx_daily_medians_are_within_error_bounds(fact):
    groups = dict(
        list(fact.toPandas().dropna().groupby(["route", "snapshot_date"]).price)
    )
    rows = series.approx_daily_median_series(fact).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert row.n == len(groups[row.route, row.date])
        assert_near_rank(row.price, groups[row.route, row.date], 0.5)


def test_approx_distinct_counts_are_within_error_bounds(fact):
    exact_df = fact.groupBy("snapshot_date").agg(
        count("*"), count_distinct("route"), count_distinct("route", "depart_date")
    )
    estimates = {
        row.snapshot_date: row
        for row in profiling.approx_snapshot_summary(fact).collect()
    }
    for snapshot_date, row_count, route_count, itinerary_count in exact_df.collect():
        estimate = estimates.pop(snapshot_date)
        assert estimate.n == row_count
        assert (estimate.routes, estimate.itineraries) == pytest.approx(
            (route_count, itinerary_count), rel=0.05
        )
    assert not estimates
