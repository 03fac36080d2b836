"""DuckDB reference SQL that computes the expected results of the queries in `ingest`."""

from faretide.plans.shared_sql import (
    FARE_KEY,
    latest_advice_sql,
    parse_date_sql,
    code,
    fact_table_sql,
    fare_key_match_sql,
    typed_fares_sql,
)

ROUTE_PAIRS_SQL = """
WITH watched AS (SELECT DISTINCT code FROM cities WHERE watched)
SELECT a.code AS origin, b.code AS destination FROM watched a JOIN watched b ON a.code <> b.code"""

_PARSED_RESPONSES = """
SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'error'
               WHEN (doc -> 'success')::TEXT = 'true' AND json_array_length(doc, '$.data') > 0
               THEN 'ok' ELSE 'no_data' END AS outcome
FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM price_responses)"""

RESPONSE_OUTCOMES_SQL = f"""
SELECT search_date, outcome, count(*) AS responses, count(DISTINCT (origin, destination)) AS routes,
       sum(if(outcome = 'ok', json_array_length(doc, '$.data'), 0))::BIGINT AS n_items
FROM (SELECT DISTINCT * FROM ({_PARSED_RESPONSES})) GROUP BY ALL"""

_ITEM_DEPART_DATE = parse_date_sql(
    "regexp_extract(item ->> 'depart_date', '(?s)^(.{10})($|[T ].)', 1)"
)


def _response_fares_sql(responses_sql: str, keep: str = "") -> str:
    return f"""
    WITH items AS (
        SELECT * EXCLUDE (doc), unnest(json_extract(doc, '$.data[*]')) AS item
        FROM ({responses_sql}) WHERE outcome = 'ok')
    SELECT * FROM (
        SELECT origin, destination, search_date, {_ITEM_DEPART_DATE} AS depart_date,
               CASE WHEN json_type(item, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(item ->> 'value' AS DOUBLE) END AS price, {keep}
        FROM items WHERE json_exists(item, '$.value'))
    WHERE depart_date <= search_date + 150"""


FLATTEN_PRICE_RESPONSES_SQL = _response_fares_sql(
    f"""
    SELECT DISTINCT *, EXISTS (
        FROM price_responses later
        WHERE later.origin = r.origin AND later.destination = r.destination
          AND later.search_date = r.search_date
          AND (later.fetched_at, later.response_id) > (r.fetched_at, r.response_id)) AS superseded
    FROM ({_PARSED_RESPONSES}) r""",
    keep="response_id, fetched_at::TIMESTAMP AS fetched_at, superseded",
)

COLLECT_DAILY_SNAPSHOTS_SQL = _response_fares_sql(f"""{_PARSED_RESPONSES}
QUALIFY row_number() OVER (
    PARTITION BY origin, destination, search_date
    ORDER BY fetched_at DESC, response_id DESC) = 1""")

COLLECTION_COVERAGE_SQL = f"""
SELECT origin, destination, coalesce(days_asked, 0) AS days_asked,
       coalesce(days_with_fares, 0) AS days_with_fares, coalesce(n_fares, 0) AS n_fares,
       last_fare_date
FROM ({ROUTE_PAIRS_SQL})
LEFT JOIN (
    SELECT origin, destination, count(DISTINCT search_date) AS days_asked
    FROM price_responses GROUP BY ALL) USING (origin, destination)
LEFT JOIN (
    SELECT origin, destination, count(DISTINCT search_date) AS days_with_fares,
           count(*) AS n_fares, max(search_date) AS last_fare_date
    FROM ({COLLECT_DAILY_SNAPSHOTS_SQL}) GROUP BY ALL) USING (origin, destination)"""


def _fields(line_expr: str) -> str:
    return f"""[if(f[1] = '"', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f)
        for f in regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"?|[^,]*)', 1)]"""


_SNAPSHOT_COLUMNS = ["origin", "destination", "search_date", "depart_date", "price"]

# This query splits files on every line break; multiline values are covered by separate tests.
_PARSED_FILES = rf"""
WITH split AS (
    SELECT *, [l for l in regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n|\r$') if l <> '']
                  AS lines,
           row_number() OVER (
               PARTITION BY collector_id, file_name ORDER BY landed_at DESC, file_id DESC) AS age
    FROM snapshot_files),
headed AS (SELECT *, {_fields("coalesce(lines[1], '')")} AS names FROM split),
checked AS (
    SELECT *, [c for c in {_SNAPSHOT_COLUMNS} if NOT list_contains(names, c)] AS missing
    FROM headed)
SELECT *, CASE WHEN NOT file_name GLOB 'flight_prices_*.csv' THEN 'ignored'
               WHEN age > 1 THEN 'superseded' WHEN len(missing) > 0 THEN 'rejected'
               ELSE 'accepted' END AS status
FROM checked"""

SNAPSHOT_FILE_AUDIT_SQL = f"""
SELECT file_id, status,
       if(status = 'rejected', array_to_string(missing, ','), NULL) AS missing_columns,
       if(status = 'accepted', len(lines) - 1, 0)::BIGINT AS n_rows
FROM ({_PARSED_FILES})"""

_SNAPSHOT_PROJECTION = ", ".join(
    f"nullif(cells[list_position(names, '{c}')], '') AS {c}" for c in _SNAPSHOT_COLUMNS
)

LANDED_FARES = f"""
SELECT collector_id, {_SNAPSHOT_PROJECTION}, file_name AS source_name
FROM (
    SELECT *, {_fields("line")} AS cells
    FROM (SELECT collector_id, file_name, names, unnest(lines[2:]) AS line
          FROM ({_PARSED_FILES}) WHERE status = 'accepted'))"""

MERGE_SNAPSHOT_FILES_SQL = f"SELECT * EXCLUDE (collector_id) FROM ({LANDED_FARES})"

BUILD_FACT_TABLE_SQL = fact_table_sql("fares_raw")

_CONTROL_TOTALS = (
    "count(*) AS n, count(DISTINCT route) AS routes, sum(price) AS price_sum"
)

PUBLISH_FACT_TABLE_SQL = (
    f"SELECT snapshot_date, {_CONTROL_TOTALS} FROM fares_fact GROUP BY ALL"
)

_ORIGIN = code("nullif(origin, '')")
_DESTINATION = code("nullif(destination, '')")

LOAD_FACT_CSV_SQL = f"""
SELECT * REPLACE ({_ORIGIN} AS origin, {_DESTINATION} AS destination,
                  {_ORIGIN} || '-' || {_DESTINATION} AS route)
FROM fares_fact
WHERE COLUMNS(['price', 'search_date', 'depart_date', 'snapshot_date']) IS NOT NULL"""

READ_FARES_CSV_SQL = """
SELECT * REPLACE (nullif(origin, '') AS origin, nullif(destination, '') AS destination,
                  nullif(route, '') AS route, lead_time_days::BIGINT AS lead_time_days)
FROM fares_fact"""

_COLLECTED_AS_TEXT = f"""
SELECT COLUMNS(*)::TEXT, 'flight_prices_' || search_date || '.csv' AS source_name
FROM ({COLLECT_DAILY_SNAPSHOTS_SQL})"""

UNION_FARE_SOURCES_SQL = f"""
SELECT snapshot_date, count(*) FILTER (source = 1) AS n_responses,
       count(*) FILTER (source = 2) AS n_files, count(*) FILTER (source = 3) AS n_raw,
       count(DISTINCT ({FARE_KEY})) AS n_fact, count(DISTINCT route) AS routes
FROM (SELECT *, 1 AS source FROM ({typed_fares_sql(f"({_COLLECTED_AS_TEXT})")})
      UNION ALL SELECT *, 2 FROM ({typed_fares_sql(f"({MERGE_SNAPSHOT_FILES_SQL})")})
      UNION ALL SELECT *, 3 FROM ({typed_fares_sql("fares_raw")}))
GROUP BY snapshot_date"""

MERGE_NEW_FARES_SQL = f"""
WITH batch AS ({BUILD_FACT_TABLE_SQL})
SELECT f.* REPLACE (least(f.source_name, b.source_name) AS source_name), false AS is_new
FROM fares_fact f LEFT JOIN batch b ON {fare_key_match_sql("f", "b")}
UNION ALL
SELECT b.*, true FROM batch b ANTI JOIN fares_fact f ON {fare_key_match_sql("f", "b")}"""

REPLACE_SNAPSHOT_DAYS_SQL = f"""
WITH batch AS (SELECT * FROM ({BUILD_FACT_TABLE_SQL}) WHERE snapshot_date IS NOT NULL)
SELECT snapshot_date, 'kept' AS action, {_CONTROL_TOTALS}
FROM fares_fact ANTI JOIN batch USING (snapshot_date) GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date,
       if(snapshot_date IN (SELECT snapshot_date FROM fares_fact), 'replaced', 'added'), {_CONTROL_TOTALS}
FROM batch GROUP BY snapshot_date"""

UPSERT_LATEST_FARES_SQL = f"""
SELECT route, depart_date, snapshot_date, price,
       CASE WHEN bool_and(is_new) OVER (PARTITION BY route, depart_date) THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, false AS is_new FROM fares_fact
      UNION ALL SELECT *, true FROM ({BUILD_FACT_TABLE_SQL}))
WHERE COLUMNS(['route', 'depart_date', 'snapshot_date']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY route, depart_date ORDER BY snapshot_date DESC, price NULLS LAST, is_new) = 1"""

DAILY_REFRESH_SQL = f"""
WITH refreshed AS MATERIALIZED (
    SELECT * FROM fares_fact
    UNION ALL
    SELECT b.* FROM ({fact_table_sql(f"({_COLLECTED_AS_TEXT})")}) b
    ANTI JOIN fares_fact f ON {fare_key_match_sql("f", "b")})
{latest_advice_sql("refreshed")}"""

STANDARDIZE_CURRENCY_SQL = f"""
WITH quotes AS (SELECT * REPLACE ({code("currency")} AS currency) FROM local_fares),
rates AS (SELECT * REPLACE ({code("currency")} AS currency) FROM fx_rates WHERE usd_per_unit > 0)
SELECT *, price * usd_per_unit AS price_usd
FROM (
    SELECT quote_id, q.currency, price, rate_date,
           if(q.currency = 'USD', 1, r.usd_per_unit) AS usd_per_unit
    FROM quotes q LEFT JOIN rates r
      ON r.currency = q.currency AND r.currency <> 'USD' AND rate_date <= search_date
    QUALIFY row_number() OVER (
        PARTITION BY quote_id
        ORDER BY rate_date DESC, published_at DESC, r.usd_per_unit DESC) = 1)"""

CALENDAR_FLAGS_SQL = """
SELECT route, depart_date, snapshot_date, price,
       (depart_date - snapshot_date)::INT AS days_to_departure,
       (isodow(snapshot_date) - 1)::INT AS dow, month(snapshot_date)::INT AS month,
       (isodow(snapshot_date) > 5)::INT AS is_weekend,
       (snapshot_date IN (SELECT holiday_date FROM holidays))::INT AS is_holiday,
       (depart_date IN (SELECT holiday_date FROM holidays))::INT AS departs_on_holiday
FROM fares_fact"""
