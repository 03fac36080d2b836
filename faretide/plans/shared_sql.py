"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from faretide.functions.dates import LAST_LEAD_BAND, LEAD_BANDS

FARE_KEY = "origin, destination, search_date, depart_date, snapshot_date, price"

_BAND_CASES = " ".join(
    f"WHEN lead_time_days <= {max_days} THEN '{label}'"
    for max_days, label in LEAD_BANDS
)
LEAD_BAND = f"CASE {_BAND_CASES} ELSE '{LAST_LEAD_BAND}' END"

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def code(expr: str) -> str:
    return f"upper({trim_sql(expr)})"


def parse_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({trim_sql(expr)}, '\d{{4}}-\d\d-\d\d')
        AND {trim_sql(expr)} >= '0001' THEN try_cast({trim_sql(expr)} AS DATE) END"""


def parse_price_sql(expr: str) -> str:
    cast_expr = f"try_cast({trim_sql(expr)} AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match({trim_sql(expr)}, '{_NUMBER_PATTERN}')
        AND isfinite({cast_expr}) THEN {cast_expr} END"""


def round_to_cents_sql(amount: str) -> str:
    return f"round(({amount})::DECIMAL(38, 9), 2)::DOUBLE"


def typed_fares_sql(raw_table: str) -> str:
    """Return SQL that casts raw fares and adds derived columns, giving all nine fact columns."""
    snapshot_date_expr = parse_date_sql(
        r"regexp_extract(source_name, '\d{4}-\d\d-\d\d')"
    )
    return f"""
    SELECT *, {code("origin")} || '-' || {code("destination")} AS route,
           (depart_date - search_date)::INT AS lead_time_days
    FROM (
        SELECT nullif(origin, '') AS origin, nullif(destination, '') AS destination,
               {parse_date_sql("search_date")} AS search_date, {parse_date_sql("depart_date")} AS depart_date,
               {parse_price_sql("price")} AS price, nullif(source_name, '') AS source_name,
               {snapshot_date_expr} AS snapshot_date
        FROM {raw_table})"""


def fact_table_sql(raw_table: str) -> str:
    return f"""
    SELECT origin, destination, search_date, depart_date, price, min(source_name) AS source_name,
           snapshot_date, route, lead_time_days
    FROM ({typed_fares_sql(raw_table)}) GROUP BY ALL"""


def fare_key_match_sql(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in FARE_KEY.split(", ")
    )


def volatility_sql(fact_table: str) -> str:
    return f"""
    WITH daily AS (SELECT route, avg(price) AS price FROM {fact_table} GROUP BY route, search_date)
    SELECT route, count(*) AS days, {round_to_cents_sql("avg(price)")} AS avg_price,
           {round_to_cents_sql("stddev_samp(price)")} AS stdev
    FROM daily GROUP BY route"""


def advice_as_of_sql(as_of_table: str, fact_table: str) -> str:
    """Return buy/wait rule SQL per `route`, `depart_date` and `latest_snapshot` in `as_of_table`."""
    return f"""
    SELECT * EXCLUDE (middle), {round_to_cents_sql("middle")} AS median_30d,
           if(latest_price <= 0.9::DOUBLE * middle, 'BUY', 'WAIT') AS recommendation
    FROM (
        SELECT d.*, min(price) FILTER (snapshot_date = latest_snapshot) AS latest_price,
               median(price) FILTER (snapshot_date < latest_snapshot) AS middle
        FROM {as_of_table} d JOIN {fact_table} f ON f.route = d.route AND f.depart_date = d.depart_date
        WHERE latest_snapshot - snapshot_date BETWEEN 0 AND 30 GROUP BY ALL)"""


def latest_advice_sql(fact_table: str) -> str:
    latest_snapshots_sql = f"""(
    SELECT route, depart_date, max(snapshot_date) AS latest_snapshot FROM {fact_table} GROUP BY ALL)"""
    return advice_as_of_sql(latest_snapshots_sql, fact_table)
