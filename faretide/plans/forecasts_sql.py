"""DuckDB reference SQL that computes the expected results of the queries in `forecasts`."""

from faretide.plans.shared_sql import LEAD_BAND

COMPLETE_FARES = """
SELECT * FROM fares_fact
WHERE COLUMNS(['price', 'search_date', 'depart_date', 'snapshot_date']) IS NOT NULL"""


def _median_series_sql(group_key: str) -> str:
    return f"""
    SELECT {group_key} AS route, snapshot_date AS date, median(price) AS price
    FROM ({COMPLETE_FARES}) f WHERE f.route IS NOT NULL GROUP BY 1, 2"""


_PRIOR_WEEK_PRICE = "coalesce({})".format(
    ", ".join(
        f"(SELECT price FROM series e WHERE e.route = s.route AND e.date = s.date - {lag_days})"
        for lag_days in (7, 8, 6)
    )
)


def _baseline(series_sql: str) -> str:
    return f"""
    WITH series AS ({series_sql})
    SELECT *, coalesce(baseline_7d_nn, baseline_7d) AS fcst_baseline
    FROM (SELECT *, lag(price, 7) OVER (PARTITION BY route ORDER BY date) AS baseline_7d,
                 {_PRIOR_WEEK_PRICE} AS baseline_7d_nn
          FROM series s)"""


def _backtest_sql(series_sql: str) -> str:
    return f"""
    SELECT *, if(count(*) OVER w >= 7, median(actual) OVER w, NULL) AS median_30d,
           if(count(*) OVER w >= 7, median(abs_error) OVER w, NULL) AS median_abs_err_30d,
           coalesce(abs_error <= median_abs_err_30d, false) AS win_flag
    FROM (SELECT route, date, price AS actual, fcst_baseline,
                 abs(price - fcst_baseline) AS abs_error
          FROM ({_baseline(series_sql)}) WHERE fcst_baseline IS NOT NULL)
    WINDOW w AS (PARTITION BY route ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)"""


def _errors(forecast_column: str, suffix: str = "") -> str:
    return f"""avg(abs(actual - {forecast_column})) AS mae{suffix},
        100 * avg(abs(actual - {forecast_column}) / if(actual > 0, actual, NULL)) AS mape{suffix}"""


_PERIOD_AGGREGATES = "count(*) AS n_obs, min(date) AS start_date, max(date) AS end_date"

DAILY_MEDIAN_SERIES_SQL = _median_series_sql("route")

SNAPSHOT_GAPS_SQL = f"""
SELECT route, date + 1 AS gap_start,
       lead(date) OVER (PARTITION BY route ORDER BY date) - 1 AS gap_end,
       (gap_end - date)::INT AS missing_days
FROM ({DAILY_MEDIAN_SERIES_SQL}) QUALIFY missing_days > 0"""

SEASONAL_NAIVE_BASELINE_SQL = _baseline(DAILY_MEDIAN_SERIES_SQL)

BASELINE_COVERAGE_SQL = f"""
SELECT count(*) AS n_rows, count(baseline_7d_nn) AS n_nearest,
       count(baseline_7d) FILTER (baseline_7d_nn IS NULL) AS n_fallback,
       (n_nearest + n_fallback) / nullif(n_rows, 0) AS coverage
FROM ({SEASONAL_NAIVE_BASELINE_SQL})"""

BASELINE_BACKTEST_SQL = _backtest_sql(DAILY_MEDIAN_SERIES_SQL)

BACKTEST_BY_LEAD_BAND_SQL = f"""
SELECT b.route[1] AS route, b.route[2] AS lead_band, {_errors("fcst_baseline")}, {_PERIOD_AGGREGATES},
       avg(win_flag::INT) AS win_rate
FROM ({_backtest_sql(_median_series_sql(f"[route, {LEAD_BAND}]"))}) b GROUP BY 1, 2"""

MOVING_AVERAGE_FORECAST_SQL = f"""
WITH series AS ({DAILY_MEDIAN_SERIES_SQL})
SELECT s.route, s.date, s.price AS actual, count(e.price) AS n_days, avg(e.price) AS fcst_moving_avg
FROM series s LEFT JOIN series e ON e.route = s.route AND e.date < s.date AND e.date >= s.date - 7
GROUP BY ALL"""

_WEEKLY_FORECAST = (
    "coalesce(avg(e.price) FILTER (isodow(e.date) = isodow(s.date)), avg(e.price))"
)

WEEKLY_WALKFORWARD_SQL = f"""
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY route ORDER BY date) - 1 AS i,
           if(i >= 100, 100 + (i - 100) // 30 * 30, NULL)::INT AS n_train
    FROM ({DAILY_MEDIAN_SERIES_SQL}))
SELECT s.route, s.date, s.price AS actual, s.n_train, {_WEEKLY_FORECAST} AS fcst_weekly
FROM series s LEFT JOIN series e ON e.route = s.route AND e.i < s.n_train GROUP BY 1, 2, 3, 4"""

_JOINED_FORECASTS = f"""
SELECT b.*, fcst_weekly
FROM ({BASELINE_BACKTEST_SQL}) b JOIN ({WEEKLY_WALKFORWARD_SQL}) USING (route, date)"""

FORECAST_DETAIL_SQL = f"""
SELECT route, date, actual, fcst_baseline, fcst_weekly, median_30d FROM ({_JOINED_FORECASTS})"""

FORECAST_SUMMARY_SQL = f"""
SELECT route, {_errors("fcst_baseline", "_baseline")}, {_PERIOD_AGGREGATES},
       avg(win_flag::INT) AS win_rate_baseline, {_errors("fcst_weekly", "_weekly")}
FROM ({_JOINED_FORECASTS}) GROUP BY route"""

COMPARE_FORECASTS_SQL = f"""
SELECT route, method, count(*) AS n_obs, {_errors("forecast")}
FROM (
    SELECT route, b.actual, unnest(['seasonal_naive', 'moving_average', 'weekly']) AS method,
           unnest([fcst_baseline, fcst_moving_avg, fcst_weekly]) AS forecast
    FROM ({_JOINED_FORECASTS}) b JOIN ({MOVING_AVERAGE_FORECAST_SQL}) USING (route, date)
    WHERE fcst_moving_avg IS NOT NULL AND fcst_weekly IS NOT NULL)
GROUP BY route, method"""

FORECAST_NEXT_WEEK_SQL = f"""
WITH series AS ({DAILY_MEDIAN_SERIES_SQL}),
ends AS (
    SELECT route, max(date) AS last_date, arg_max(price, date) AS last_price,
           unnest(range(1, 8))::INT AS days_ahead
    FROM series GROUP BY route),
ahead AS (SELECT route, last_date + days_ahead AS date, days_ahead, last_price FROM ends)
SELECT s.*, if(count(*) >= 100, {_WEEKLY_FORECAST}, NULL) AS fcst_weekly
FROM (SELECT *, {_PRIOR_WEEK_PRICE} AS fcst_baseline FROM ahead s) s JOIN series e ON e.route = s.route
GROUP BY 1, 2, 3, 4, 5"""
