"""DuckDB reference SQL for the expected results of the queries in `profiles`."""

from faretide.plans.forecasts_sql import (
    BASELINE_BACKTEST_SQL,
    COMPLETE_FARES,
    DAILY_MEDIAN_SERIES_SQL,
)
from faretide.plans.shared_sql import (
    FARE_KEY,
    parse_date_sql,
    parse_price_sql,
    trim_sql,
    typed_fares_sql,
)
from faretide.schemas import FACT, RAW_FARES, SNAPSHOT

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT source_name, '{c}' AS column_name, nullif({trim_sql(c)}, '') AS v FROM fares_raw"
    for c in SNAPSHOT.names
)

INFER_COLUMN_TYPES_SQL = rf"""
SELECT source_name, column_name,
       CASE n_values WHEN 0 THEN 'text' WHEN n_integer THEN 'integer' WHEN n_number THEN 'number'
            WHEN n_date THEN 'date' ELSE 'text' END AS inferred_type,
       n_values, n_number, n_date
FROM (
    SELECT source_name, column_name, count(v) AS n_values,
           count(*) FILTER (regexp_full_match(v, '[+-]?\d+')) AS n_integer,
           count({parse_price_sql("v")}) AS n_number, count({parse_date_sql("v")}) AS n_date
    FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL)"""


def _raw_column_profile_sql(column_name: str) -> str:
    return rf"""(
    WITH cells AS (SELECT *, nullif({trim_sql("v")}, '') AS bare, {parse_price_sql("v")} AS x
                   FROM (SELECT nullif({column_name}, '') AS v FROM fares_raw)),
    top AS (SELECT v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY v
            ORDER BY n DESC, v LIMIT 1)
    SELECT '{column_name}' AS column_name,
           CASE count(bare) WHEN 0 THEN 'text'
                WHEN count(*) FILTER (regexp_full_match(bare, '[+-]?\d+')) THEN 'integer'
                WHEN count(x) THEN 'number' WHEN count({parse_date_sql("v")}) THEN 'date'
                ELSE 'text' END AS inferred_type,
           count(v) AS n_filled, count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
           (SELECT v FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count,
           count(x) AS n_number, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM cells)"""


PROFILE_RAW_FARES_SQL = " UNION ALL ".join(
    f"SELECT * FROM {_raw_column_profile_sql(name)}" for name in RAW_FARES.names
)


def _null_counts_sql(column_name: str) -> str:
    return f"""'{column_name}' AS column_name, '{FACT[column_name].dataType.simpleString()}' AS data_type,
        count({column_name}) AS n_filled, count(*) - count({column_name}) AS n_null"""


def _raw_null_count_sql(column_name: str) -> str:
    if column_name not in RAW_FARES.names:
        return "NULL::BIGINT"
    return (
        f"(SELECT count(*) FROM fares_raw r WHERE coalesce(r.{column_name}, '') = '')"
    )


NULL_PROFILE_SQL = f"WITH fares AS ({typed_fares_sql('fares_raw')}) " + " UNION ALL ".join(
    f"SELECT {_null_counts_sql(c)}, {_raw_null_count_sql(c)} AS n_raw_null FROM fares"
    for c in FACT.names
)

FACT_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {_null_counts_sql(c)} FROM fares_fact" for c in FACT.names
)

DUPLICATE_REPORT_SQL = f"""
SELECT count(*) AS rows_before, count(DISTINCT ({FARE_KEY})) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM ({typed_fares_sql("fares_raw")})"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""
    SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
           min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {c}::DOUBLE AS v FROM fares_fact)"""
    for c in ("price", "lead_time_days")
)

RANGE_PROFILE_SQL = """
SELECT min(search_date) AS min_search_date, max(search_date) AS max_search_date,
       min(depart_date) AS min_depart_date, max(depart_date) AS max_depart_date,
       min(price) AS min_price, max(price) AS max_price,
       min(lead_time_days) AS min_lead_time_days, max(lead_time_days) AS max_lead_time_days
FROM fares_fact"""

DATASET_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n, count(DISTINCT route) AS routes,
           min({date_column}) AS first_date, max({date_column}) AS last_date FROM ({stage_sql})"""
    for stage, date_column, stage_sql in (
        ("fact", "snapshot_date", "FROM fares_fact"),
        ("complete", "snapshot_date", COMPLETE_FARES),
        ("series", "date", DAILY_MEDIAN_SERIES_SQL),
        ("backtest", "date", BASELINE_BACKTEST_SQL),
    )
)

PRICE_HISTOGRAM_SQL = """
WITH span AS (
    SELECT if(min(price) = max(price), 0.5, 0) AS pad, min(price) - pad AS low,
           max(price) + pad AS high, unnest(range(40))::INT AS bin
    FROM fares_fact HAVING count(price) > 0),
bins AS (
    SELECT bin, low + (high - low) * bin / 40 AS lower_edge,
           if(bin = 39, high, low + (high - low) * (bin + 1) / 40) AS upper_edge
    FROM span)
SELECT bins.*, count(price) AS n
FROM bins LEFT JOIN fares_fact ON price >= lower_edge AND (price < upper_edge OR bin = 39)
GROUP BY ALL"""

LEAD_PRICE_POINTS_SQL = """
SELECT lead_time_days, price, count(*) AS n FROM fares_fact
WHERE lead_time_days IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""

PREVIEW_FARES_SQL = """
SELECT (row_number() OVER (ORDER BY route, depart_date, snapshot_date, price))::INT AS row_no,
       route, depart_date, snapshot_date, price
FROM fares_fact ORDER BY row_no LIMIT 10"""

TOP_ROUTES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, route))::INT AS route_rank, route, count(*) AS n
FROM fares_fact WHERE route IS NOT NULL GROUP BY route ORDER BY route_rank LIMIT 10"""

BUSIEST_ROUTE_TREND_SQL = f"""
SELECT route, search_date, price FROM fares_fact
WHERE route = (SELECT route FROM ({TOP_ROUTES_SQL}) WHERE route_rank = 1)
ORDER BY search_date, price NULLS FIRST"""
