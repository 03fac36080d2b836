"""The Buy/Wait rule: buy when a fare is well below its trailing median."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    flatten,
    lit,
    map_from_arrays,
    sort_array,
    unix_date,
    when,
)

from faretide.functions.numeric import median_of_sorted, to_cents
from faretide.functions.text import normalize_code
from faretide.operators.cleaning import drop_incomplete, drop_invalid_prices
from faretide.operators.features import DROP, HORIZON_DAYS, has_price_drop
from faretide.operators.joins import asof_join, first_per_group
from faretide.operators.quantiles import trailing_medians
from faretide.operators.reports import route_volatility
from faretide.operators.skew import (
    bounded_tasks,
    apply_by_group_size,
    repartition_by_keys,
)
from faretide.schemas import ITINERARY_KEY
from faretide.scratch import materialize

HISTORY_DAYS = 30
BUY_RATIO = 0.90

ADVICE_COLUMNS = (
    *ITINERARY_KEY,
    "latest_snapshot",
    "latest_price",
    "median_30d",
    "recommendation",
)

_ITINERARY_DAY = [*ITINERARY_KEY, "snapshot_date"]
_LATEST_ALIASES = {"snapshot_date": "latest_snapshot", "price": "latest_price"}


def dated_fares(fact: DataFrame) -> DataFrame:
    """Select the itinerary key, snapshot date and price, dropping rows missing the key or date."""
    return drop_incomplete(fact, _ITINERARY_DAY).select(*_ITINERARY_DAY, "price")


def latest_fare(fact: DataFrame) -> DataFrame:
    """Return each itinerary's latest snapshot date and its lowest price on that date."""
    order_by = [desc("snapshot_date"), asc_nulls_last("price")]
    return first_per_group(dated_fares(fact), ITINERARY_KEY, order_by)


def _with_latest_via_window(fares: DataFrame) -> DataFrame:
    latest = F.max("snapshot_date").over(Window.partitionBy(*ITINERARY_KEY))
    return fares.withColumn("latest_snapshot", latest)


def _with_latest_via_join(fares: DataFrame) -> DataFrame:
    latest = fares.groupBy(*ITINERARY_KEY).agg(
        F.max("snapshot_date").alias("latest_snapshot")
    )
    return fares.join(materialize(latest), list(ITINERARY_KEY))


def recent_fares(fares: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Keep the `dated_fares` rows within `days` days of their itinerary's `latest_snapshot`."""
    with_latest = apply_by_group_size(
        fares,
        ITINERARY_KEY,
        _with_latest_via_window,
        _with_latest_via_join,
        gathered=True,
    )
    return with_latest.filter(datediff("latest_snapshot", "snapshot_date") <= days)


def trailing_history(fact: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return the fares observed 1 to `days` days before each itinerary's `latest_snapshot`."""
    recent = recent_fares(dated_fares(fact), days)
    return recent.filter(col("snapshot_date") < col("latest_snapshot"))


def buy_wait_rule(
    fact: DataFrame,
    route: str | None = None,
    depart_date: date | None = None,
    days: int = HISTORY_DAYS,
    ratio: float = BUY_RATIO,
    among: DataFrame | None = None,
) -> DataFrame:
    """Recommend BUY if the latest fare is at most `ratio` times the median of the prior `days` days.

    All itineraries are included unless filtered by `route`, `depart_date` or the itineraries in
    `among`. The recommendation is WAIT when there is no latest price or no history.
    """
    fares = dated_fares(fact)
    if route is not None:
        fares = fares.filter(col("route") == route)
    if depart_date is not None:
        fares = fares.filter(col("depart_date") == depart_date)

    def median_via_collect(df: DataFrame) -> DataFrame:
        age_days = datediff("latest_snapshot", "snapshot_date")
        price = col("price")
        recent = _with_latest_via_window(_filter_itineraries(among, df)).filter(
            age_days <= days
        )
        aggregated = recent.groupBy(*ITINERARY_KEY).agg(
            F.max("snapshot_date").alias("latest_snapshot"),
            F.min(when(age_days == 0, price)).alias("latest_price"),
            sort_array(collect_list(when(age_days > 0, price))).alias("prices"),
        )
        return aggregated.withColumn("median", median_of_sorted(col("prices"))).drop(
            "prices"
        )

    def median_via_rank(df: DataFrame) -> DataFrame:
        return _with_ranked_median(
            _filter_itineraries(among, latest_fare(df)), df, days
        )

    return _recommend(
        apply_by_group_size(
            fares, ITINERARY_KEY, median_via_collect, median_via_rank, gathered=True
        ),
        ratio,
    )


def daily_advice(
    fact: DataFrame,
    days: int = HISTORY_DAYS,
    ratio: float = BUY_RATIO,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the `buy_wait_rule` recommendation as of every snapshot date of each itinerary."""
    min_price = F.min("price").alias("price")

    def median_via_collect(df: DataFrame) -> DataFrame:
        grouped = _filter_itineraries(among, df).groupBy(*_ITINERARY_DAY)
        daily_prices = grouped.agg(min_price, collect_list("price").alias("prices"))
        window = Window.partitionBy(*ITINERARY_KEY).orderBy(unix_date("snapshot_date"))
        history = flatten(collect_list("prices").over(window.rangeBetween(-days, -1)))
        return (
            daily_prices.withColumn("prices", sort_array(history))
            .select(
                *_ITINERARY_DAY,
                "price",
                median_of_sorted(col("prices")).alias("median"),
            )
            .withColumnsRenamed(_LATEST_ALIASES)
        )

    def median_via_rank(df: DataFrame) -> DataFrame:
        daily_lows = df.groupBy(*_ITINERARY_DAY).agg(min_price)
        return _with_ranked_median(_filter_itineraries(among, daily_lows), df, days)

    decisions = apply_by_group_size(
        dated_fares(fact),
        ITINERARY_KEY,
        median_via_collect,
        median_via_rank,
        gathered=True,
    )
    return _recommend(decisions, ratio)


def _filter_itineraries(among: DataFrame | None, df: DataFrame) -> DataFrame:
    if among is None:
        return df
    # Use an inner join: Spark would push a semi join below a repartition and shuffle fares twice.
    return df.join(among.select(*ITINERARY_KEY).distinct(), list(ITINERARY_KEY))


def _with_ranked_median(
    daily_lows: DataFrame, fares: DataFrame, days: int
) -> DataFrame:
    """Add the trailing median to each daily low without collecting an itinerary into one task."""
    decisions = materialize(daily_lows)
    medians = trailing_medians(
        fares, decisions, ITINERARY_KEY, "snapshot_date", "price", days
    )
    return decisions.join(medians, _ITINERARY_DAY, "left").withColumnsRenamed(
        _LATEST_ALIASES
    )


def _recommend(decisions: DataFrame, ratio: float) -> DataFrame:
    should_buy = col("latest_price") <= ratio * col("median")
    advice_cols = {
        "median_30d": to_cents("median"),
        "recommendation": when(should_buy, "BUY").otherwise("WAIT"),
    }
    return decisions.withColumns(advice_cols).select(*ADVICE_COLUMNS)


def price_alerts(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the itineraries with a BUY recommendation on the `k` most volatile routes.

    The routes are collected to the driver first, so they can filter the second scan of the fares.
    """
    volatile_routes = [
        row for row in route_volatility(fact, k).collect() if row.route is not None
    ]
    routes = [row.route for row in volatile_routes]
    stdev_by_route = map_from_arrays(
        lit(routes).cast("array<string>"),
        lit([row.stdev for row in volatile_routes]).cast("array<double>"),
    )
    advice = buy_wait_rule(fact.filter(col("route").isin(routes)))
    alerts = advice.filter(col("recommendation") == "BUY").drop("recommendation")
    return alerts.withColumn("stdev", stdev_by_route[col("route")])


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Normalize route codes to match the fact table, then drop duplicate requests."""
    normalized = requests.withColumn("route", normalize_code(col("route")))
    projected = normalized.select("request_id", "asked_on", *ITINERARY_KEY)
    return repartition_by_keys(
        projected, projected.columns, requests.count()
    ).distinct()


def answer_requests(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Join each request to the latest recommendation as of its `asked_on` date.

    Requests for an itinerary with no snapshot by that date are dropped.
    """
    n_rows = fact.count() + requests.count()
    with bounded_tasks(fact.sparkSession, n_rows):
        unique_requests = materialize(deduplicate_requests(requests))
        advice = daily_advice(fact, among=unique_requests)
        matched = asof_join(
            unique_requests,
            advice,
            ITINERARY_KEY,
            "asked_on",
            "latest_snapshot",
            "inner",
            n_rows,
        )
        return materialize(matched.select("request_id", "asked_on", *ADVICE_COLUMNS))


def backtest_rule(
    fact: DataFrame, horizon_days: int = HORIZON_DAYS, drop_threshold: float = DROP
) -> DataFrame:
    """Count later price drops and average the saving from waiting, per route and recommendation."""
    window = Window.partitionBy(*ITINERARY_KEY).orderBy(unix_date("latest_snapshot"))
    future_low = F.min("latest_price").over(window.rangeBetween(1, horizon_days))
    decisions = daily_advice(drop_invalid_prices(fact)).withColumn(
        "future_low", future_low
    )
    return decisions.groupBy("route", "recommendation").agg(
        count("*").alias("n_decisions"),
        count("future_low").alias("n_with_future"),
        count_if(has_price_drop("future_low", drop_threshold, "latest_price")).alias(
            "n_dropped"
        ),
        avg(col("latest_price") - col("future_low")).alias("avg_saving"),
    )
