"""Business reports on price level, volatility and the best time to book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    grouping,
    isnotnull,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from faretide.functions.dates import weekday_name
from faretide.functions.numeric import to_cents
from faretide.operators.cleaning import drop_incomplete, filter_fares
from faretide.operators.enrichment import with_lead_band
from faretide.operators.joins import first_per_group
from faretide.operators.quantiles import exact_quantiles


def daily_average_series(fact: DataFrame) -> DataFrame:
    """Return the fare count and mean price per route and search date. Supports streaming input."""
    return fact.groupBy("route", "search_date").agg(
        count("*").alias("n"), avg("price").alias("day_avg")
    )


def _daily_average_stats(fact: DataFrame) -> DataFrame:
    return (
        daily_average_series(fact)
        .groupBy("route")
        .agg(
            count("*").alias("days"),
            avg("day_avg").alias("avg_price"),
            stddev_samp("day_avg").alias("stdev"),
        )
    )


def route_volatility(fact: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the `k` routes whose daily average fare varies most, or all routes if `k` is None.

    Routes with too few days for a standard deviation sort first, so they are not overlooked.
    """
    rounded_cols = {name: to_cents(name) for name in ("avg_price", "stdev")}
    stats = _daily_average_stats(fact).withColumns(rounded_cols)
    ranked = stats.orderBy(desc_nulls_first("stdev"), asc_nulls_last("route"))
    return ranked if k is None else ranked.limit(k)


def lead_time_curves(fact: DataFrame) -> DataFrame:
    """Return the average fare per route and lead-time band, sortable by `min_lead_time_days`."""
    return (
        with_lead_band(drop_incomplete(fact, ["route"]))
        .groupBy("route", "lead_band")
        .agg(
            F.min("lead_time_days").alias("min_lead_time_days"),
            count("*").alias("n"),
            to_cents(avg("price")).alias("avg_price"),
        )
    )


def lead_time_curve(
    fact: DataFrame, route: str, depart_from: date, depart_to: date
) -> DataFrame:
    """Return the average fare per band for one route and departure range, shortest lead first."""
    curve = lead_time_curves(filter_fares(fact, route, depart_from, depart_to))
    ordered = curve.orderBy(asc_nulls_last("min_lead_time_days"))
    return ordered.select("lead_band", "n", "avg_price")


def price_by_departure_weekday(fact: DataFrame) -> DataFrame:
    """Return each route's average fare per departure weekday, sorted by route and weekday name."""
    by_weekday = fact.groupBy(
        "route", F.weekday("depart_date").alias("depart_dow")
    ).agg(to_cents(avg("price")).alias("avg_price"), count("*").alias("n"))
    by_weekday_name = by_weekday.withColumn(
        "depart_dow", weekday_name(col("depart_dow"))
    )
    return by_weekday_name.orderBy(
        asc_nulls_last("route"), asc_nulls_last("depart_dow")
    )


def _cheapest_lead_time(fact: DataFrame) -> DataFrame:
    by_lead_time = fact.groupBy(
        "route", col("lead_time_days").alias("best_lead_time_days")
    ).agg(avg("price").alias("best_avg_price"), count("*").alias("n"))
    order = [
        asc_nulls_last("best_avg_price"),
        desc("n"),
        asc_nulls_last("best_lead_time_days"),
    ]
    return first_per_group(by_lead_time, ["route"], order)


def best_booking_window(fact: DataFrame) -> DataFrame:
    """Return each route's lead time with the lowest mean fare.

    Ties are broken by highest fare count, then by shortest lead time.
    """
    best = _cheapest_lead_time(fact).withColumn(
        "best_avg_price", to_cents("best_avg_price")
    )
    return best.orderBy(asc_nulls_last("route"))


def route_overview(fact: DataFrame) -> DataFrame:
    """Build one dashboard row per route: volume, price level, volatility and when to book and fly.

    Grouping sets aggregate each route's fares by departure date, search date and lead time in one
    pass. All metrics except the median derive from those aggregates, whose row count is bounded by
    the date range.
    """
    fares = drop_incomplete(fact, ["route"])
    grains = ("depart_date", "search_date", "lead_time_days")
    agg_df = fares.groupingSets(
        [("route", grain) for grain in grains], "route", *grains
    ).agg(
        *[(grouping(grain) == 0).alias(f"by_{grain}") for grain in grains],
        count("*").alias("n"),
        count("price").alias("n_priced"),
        F.sum("price").alias("price_sum"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
    )
    weekday = F.weekday("depart_date")
    weekday_totals = [
        F.sum(c).over(Window.partitionBy("route", weekday))
        for c in ("price_sum", "n_priced")
    ]
    agg_df = agg_df.repartition("route").withColumn(
        "weekday_mean", try_divide(*weekday_totals)
    )

    def when_grain(grain: str, value: Column) -> Column:
        return when(col(f"by_{grain}"), value)

    def sum_per_route(name: str) -> Column:
        return F.sum(when_grain("depart_date", col(name)))

    mean = try_divide("price_sum", "n_priced")
    lead_time = col("lead_time_days")
    lead_order = struct(mean.isNull(), mean, -col("n"), lead_time.isNull(), lead_time)
    is_priced_weekday = weekday.isNotNull() & isnotnull("weekday_mean")
    weekday_order = when(is_priced_weekday, struct("weekday_mean", weekday))
    overview = agg_df.groupBy("route").agg(
        sum_per_route("n").alias("n"),
        count("depart_date").alias("departures"),
        F.min("first_snapshot").alias("first_snapshot"),
        F.max("last_snapshot").alias("last_snapshot"),
        try_divide(sum_per_route("price_sum"), sum_per_route("n_priced")).alias(
            "avg_price"
        ),
        stddev_samp(when_grain("search_date", mean)).alias("stdev"),
        min_by(lead_time, when_grain("lead_time_days", lead_order)).alias(
            "best_lead_time_days"
        ),
        weekday_name(min_by(weekday, weekday_order)).alias("cheapest_depart_dow"),
    )
    medians = exact_quantiles(fares, ["route"], "price", {"median_price": 0.5})
    return overview.join(medians, "route", "left").select(
        *("route", "n", "departures", "first_snapshot", "last_snapshot"),
        *(
            "avg_price",
            "median_price",
            "stdev",
            "best_lead_time_days",
            "cheapest_depart_dow",
        ),
    )
