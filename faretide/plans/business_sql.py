"""The expected results of the queries in `business`, in DuckDB SQL."""

from faretide.plans.ingest_sql import MERGE_SNAPSHOT_FILES_SQL
from faretide.plans.shared_sql import (
    LEAD_BAND,
    latest_advice_sql,
    advice_as_of_sql,
    round_to_cents_sql,
    code,
    fact_table_sql,
    volatility_sql,
)

ROUTE_VOLATILITY_SQL = f"""
SELECT * FROM ({volatility_sql("fares_fact")}) ORDER BY stdev DESC NULLS FIRST, route LIMIT 10"""

LEAD_TIME_CURVE_SQL = f"""
SELECT {LEAD_BAND} AS lead_band, count(*) AS n, {round_to_cents_sql("avg(price)")} AS avg_price
FROM fares_fact WHERE route = 'QVA-ZUM' AND depart_date BETWEEN '2025-06-01' AND '2025-12-31'
GROUP BY 1 ORDER BY 1"""

BUY_WAIT_RULE_SQL = latest_advice_sql("fares_fact")

PRICE_BY_DEPARTURE_WEEKDAY_SQL = f"""
SELECT route, strftime(depart_date, '%a') AS depart_dow, {round_to_cents_sql("avg(price)")} AS avg_price,
       count(*) AS n
FROM fares_fact GROUP BY ALL ORDER BY 1, 2"""

BEST_BOOKING_WINDOW_SQL = f"""
SELECT route, lead_time_days AS best_lead_time_days, {round_to_cents_sql("avg(price)")} AS best_avg_price,
       count(*) AS n
FROM fares_fact GROUP BY route, lead_time_days
QUALIFY row_number() OVER (
    PARTITION BY route ORDER BY avg(price), count(*) DESC, lead_time_days) = 1
ORDER BY route"""

SQL_ROUTE_VOLATILITY_SQL = ROUTE_VOLATILITY_SQL
SQL_LEAD_TIME_CURVE_SQL = LEAD_TIME_CURVE_SQL
SQL_BUY_WAIT_RULE_SQL = BUY_WAIT_RULE_SQL
SQL_PRICE_BY_DEPARTURE_WEEKDAY_SQL = PRICE_BY_DEPARTURE_WEEKDAY_SQL
SQL_BEST_BOOKING_WINDOW_SQL = BEST_BOOKING_WINDOW_SQL

SNAPSHOTS_TO_VOLATILITY_SQL = volatility_sql(
    f"({fact_table_sql(f'({MERGE_SNAPSHOT_FILES_SQL})')})"
)

DAILY_AVERAGE_SERIES_SQL = """
SELECT route, search_date, count(*) AS n, avg(price) AS day_avg FROM fares_fact GROUP BY ALL"""

_DATED_FARES = """
SELECT route, depart_date, snapshot_date, price FROM fares_fact
WHERE COLUMNS(['route', 'depart_date', 'snapshot_date']) IS NOT NULL"""

LATEST_FARE_SQL = f"""{_DATED_FARES}
QUALIFY row_number() OVER (
    PARTITION BY route, depart_date ORDER BY snapshot_date DESC, price) = 1"""

TRAILING_HISTORY_SQL = f"""
SELECT *, max(snapshot_date) OVER (PARTITION BY route, depart_date) AS latest_snapshot
FROM ({_DATED_FARES}) QUALIFY latest_snapshot - snapshot_date BETWEEN 1 AND 30"""

PRICE_ALERTS_SQL = f"""
SELECT a.* EXCLUDE (recommendation), stdev
FROM ({BUY_WAIT_RULE_SQL}) a JOIN ({ROUTE_VOLATILITY_SQL}) v ON a.route = v.route
WHERE recommendation = 'BUY'"""

_LATEST_SNAPSHOT_AS_OF_REQUEST = f"""(
SELECT request_id, asked_on, f.route, f.depart_date, max(snapshot_date) AS latest_snapshot
FROM advice_requests r JOIN fares_fact f
  ON f.route = {code("r.route")} AND f.depart_date = r.depart_date AND snapshot_date <= asked_on
GROUP BY ALL)"""

ANSWER_ADVICE_REQUESTS_SQL = advice_as_of_sql(
    _LATEST_SNAPSHOT_AS_OF_REQUEST, "fares_fact"
)

BUY_WAIT_RULE_BACKTEST_SQL = f"""
WITH fares AS (SELECT * FROM ({_DATED_FARES}) WHERE price > 0),
days AS (SELECT DISTINCT route, depart_date, snapshot_date AS latest_snapshot FROM fares),
outcomes AS (
    SELECT a.*, min(price) AS low
    FROM ({advice_as_of_sql("days", "fares")}) a LEFT JOIN fares f
      ON f.route = a.route AND f.depart_date = a.depart_date
     AND snapshot_date > latest_snapshot AND snapshot_date <= latest_snapshot + 7
    GROUP BY ALL)
SELECT route, recommendation, count(*) AS n_decisions, count(low) AS n_with_future,
       count(*) FILTER (low <= latest_price * 0.95::DOUBLE) AS n_dropped,
       avg(latest_price - low) AS avg_saving
FROM outcomes GROUP BY ALL"""

ROUTE_OVERVIEW_SQL = f"""
WITH volume AS (
    SELECT route, count(*) AS n, count(DISTINCT depart_date) AS departures,
           min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
           avg(price) AS avg_price, median(price) AS median_price
    FROM fares_fact GROUP BY route),
spread AS (
    SELECT route, stddev_samp(day_avg) AS stdev FROM ({DAILY_AVERAGE_SERIES_SQL}) GROUP BY route),
weekdays AS (
    SELECT route, min(strftime(depart_date, '%a')) AS cheapest_depart_dow
    FROM fares_fact WHERE price IS NOT NULL AND depart_date IS NOT NULL
    GROUP BY route, isodow(depart_date)
    QUALIFY row_number() OVER (PARTITION BY route ORDER BY avg(price), isodow(depart_date)) = 1)
SELECT volume.*, stdev, best_lead_time_days, cheapest_depart_dow
FROM volume JOIN spread USING (route) JOIN ({BEST_BOOKING_WINDOW_SQL}) USING (route)
LEFT JOIN weekdays USING (route)"""

LEAD_TIME_CURVES_BY_ROUTE_SQL = f"""
SELECT route, {LEAD_BAND} AS lead_band, min(lead_time_days) AS min_lead_time_days, count(*) AS n,
       {round_to_cents_sql("avg(price)")} AS avg_price
FROM fares_fact WHERE route IS NOT NULL GROUP BY 1, 2"""
