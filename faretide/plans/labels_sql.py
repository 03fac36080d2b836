"""DuckDB reference SQL for the expected results of the queries in `labels`."""

from faretide.operators.features import FEATURES
from faretide.plans.shared_sql import parse_date_sql

_VALID_FARE_FILTER = "COLUMNS(*) IS NOT NULL AND price > 0 AND NOT isnan(price)"

PREPARE_MODEL_INPUT_SQL = f"""
SELECT * FROM (
    SELECT route AS route_id, {parse_date_sql("departure_date")} AS depart_date,
           {parse_date_sql("check_date")} AS snapshot_date, price
    FROM fare_checks)
WHERE {_VALID_FARE_FILTER}"""

_FARES = f"""
SELECT * FROM (SELECT route AS route_id, depart_date, snapshot_date, price FROM fares_fact)
WHERE {_VALID_FARE_FILTER}"""

_ITINERARY_WINDOW = "PARTITION BY route_id, depart_date ORDER BY snapshot_date"


def _min_price_sql(frame: str) -> str:
    return f"min(price) OVER ({_ITINERARY_WINDOW} RANGE {frame})"


def _future_min_price_sql(days: int) -> str:
    return _min_price_sql(
        f"BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL {days} DAYS FOLLOWING"
    )


def _fare_history_sql(fares_sql: str) -> str:
    return f"""
    SELECT *, {_future_min_price_sql(7)} AS future_min, {_min_price_sql("INTERVAL 6 DAYS PRECEDING")} AS recent_low,
           if(future_min <= price * 0.95::DOUBLE, 1, 0) AS label_wait,
           if(count(*) OVER w >= 3, avg(price) OVER w, NULL) AS rolling_mean_7d,
           if(count(*) OVER w >= 3, stddev_samp(price) OVER w, NULL) AS rolling_std_7d,
           (price - rolling_mean_7d) / rolling_mean_7d AS pct_change_7d
    FROM ({fares_sql})
    WINDOW w AS ({_ITINERARY_WINDOW}, price ROWS 6 PRECEDING)"""


_FARE_COLUMNS = "route_id, depart_date, snapshot_date, price"
_ROLLING_COLUMNS = "rolling_mean_7d, rolling_std_7d, pct_change_7d"

BUY_WAIT_LABELS_SQL = (
    f"SELECT {_FARE_COLUMNS}, future_min, label_wait FROM ({_fare_history_sql(_FARES)})"
)

ROLLING_PRICE_STATS_SQL = (
    f"SELECT {_FARE_COLUMNS}, {_ROLLING_COLUMNS} FROM ({_fare_history_sql(_FARES)})"
)


def model_rows_sql(fares_sql: str) -> str:
    """Return SQL that builds the model table, plus `recent_low`, from a query of clean fares."""
    return f"""
    SELECT {_FARE_COLUMNS}, (depart_date - snapshot_date)::INT AS days_to_departure,
           (isodow(snapshot_date) - 1)::INT AS dow, month(snapshot_date)::INT AS month,
           (isodow(snapshot_date) > 5)::INT AS is_weekend, {_ROLLING_COLUMNS}, label_wait, recent_low
    FROM ({_fare_history_sql(fares_sql)}) WHERE rolling_mean_7d IS NOT NULL"""


MODEL_TABLE_SQL = f"SELECT * EXCLUDE (recent_low) FROM ({model_rows_sql(_FARES)})"

LABEL_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, label_wait, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
    FROM ({stage_sql}) GROUP BY label_wait"""
    for stage, stage_sql in (
        ("labelled", BUY_WAIT_LABELS_SQL),
        ("model", MODEL_TABLE_SQL),
    )
)

LABEL_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""
    SELECT {horizon_days} AS horizon_days, {drop_pct} AS drop_pct, count(*) AS n,
           count(*) FILTER (low <= price * 0.{100 - drop_pct}::DOUBLE) AS n_wait,
           n_wait / nullif(n, 0) AS wait_share
    FROM (SELECT price, {_future_min_price_sql(horizon_days)} AS low FROM ({_FARES}))"""
    for horizon_days in (3, 7, 14)
    for drop_pct in (2, 5, 10)
)

SPLIT_ROWS = f"""
WITH model AS MATERIALIZED ({model_rows_sql(_FARES)}),
days AS (SELECT list_sort(list(DISTINCT snapshot_date)) AS dates FROM model)
SELECT *, if(snapshot_date <= cutoff_date, 'train', 'test') AS split
FROM (SELECT *, (SELECT dates[len(dates) * 4 // 5 + 1] FROM days) AS cutoff_date FROM model)"""

TIME_SPLIT_SQL = f"""
SELECT split, cutoff_date, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS n_dates, count(*) AS n, sum(label_wait)::BIGINT AS n_wait,
       count(*) FILTER (split = 'train' AND snapshot_date + 7 > cutoff_date) AS n_overlap
FROM ({SPLIT_ROWS}) GROUP BY split, cutoff_date"""

TIME_SERIES_FOLDS_SQL = f"""
WITH model AS MATERIALIZED ({MODEL_TABLE_SQL}),
blocks AS (
    SELECT snapshot_date, ntile(6) OVER (ORDER BY snapshot_date) AS block
    FROM model GROUP BY snapshot_date)
SELECT fold, max(snapshot_date) FILTER (block <= fold) AS train_end,
       min(snapshot_date) FILTER (block = fold + 1) AS valid_start,
       max(snapshot_date) FILTER (block = fold + 1) AS valid_end,
       count(*) FILTER (block <= fold) AS n_train, count(*) FILTER (block = fold + 1) AS n_valid,
       count(*) FILTER (block = fold + 1 AND label_wait = 1) AS n_valid_wait
FROM (SELECT *, unnest(range(1, 6))::INT AS fold FROM model JOIN blocks USING (snapshot_date))
GROUP BY fold HAVING n_valid > 0"""

_Z_SCORES = ", ".join(
    f"""({c} - (SELECT avg({c}) FROM train))
        / (SELECT if(count(DISTINCT {c}) > 1, stddev_pop({c}), 1) FROM train) AS z_{c}"""
    for c in FEATURES
)

STANDARDIZE_FEATURES_SQL = f"""
WITH parts AS MATERIALIZED ({SPLIT_ROWS}), train AS (SELECT * FROM parts WHERE split = 'train')
SELECT {_FARE_COLUMNS}, label_wait, split,
       CASE WHEN split = 'train' THEN count(*) OVER (PARTITION BY split)
            / (2 * count(*) OVER (PARTITION BY split, label_wait)) END AS class_weight,
       {_Z_SCORES}
FROM parts"""

_TEST_ROWS = f"""
SELECT route_id, label_wait, (price - recent_low) / price AS score,
       recent_low <= price * 0.95::DOUBLE AS naive_says_wait
FROM ({SPLIT_ROWS}) WHERE split = 'test'"""

CONFUSION_MATRIX_SQL = f"WITH test AS MATERIALIZED ({_TEST_ROWS}) " + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{label}' AS label, '{prediction}' AS prediction, count(*) AS n
    FROM test WHERE label_wait = {label_index} AND {prediction_expr}::INT = {prediction_index}"""
    for model, prediction_expr in (
        ("always_buy", "false"),
        ("seasonal_naive", "naive_says_wait"),
    )
    for label_index, label in enumerate(("Buy", "Wait"))
    for prediction_index, prediction in enumerate(("Buy", "Wait"))
)


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


CLASSIFICATION_REPORT_SQL = f"""
WITH counts AS (
    SELECT model, name, sum(n) FILTER (label = name AND prediction = name) AS hits,
           sum(n) FILTER (prediction = name) AS called, sum(n) FILTER (label = name) AS present,
           {_safe_divide_sql("sum(n) FILTER (label = prediction)", "sum(n)")} AS accuracy
    FROM (SELECT *, unnest(['Buy', 'Wait']) AS name FROM ({CONFUSION_MATRIX_SQL}))
    GROUP BY model, name),
lines AS (
    SELECT model, name AS label, {_safe_divide_sql("hits", "called")} AS p, {_safe_divide_sql("hits", "present")} AS r,
           {_safe_divide_sql("2 * p * r", "p + r")} AS f1, present::BIGINT AS support, accuracy
    FROM counts)
SELECT model, label, p AS "precision", r AS recall, f1, support, accuracy FROM lines
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM lines GROUP BY model
UNION ALL
SELECT model, 'weighted avg', {_safe_divide_sql("sum(p * support)", "sum(support)")},
       {_safe_divide_sql("sum(r * support)", "sum(support)")}, {_safe_divide_sql("sum(f1 * support)", "sum(support)")},
       sum(support)::BIGINT, max(accuracy)
FROM lines GROUP BY model"""

ROC_CURVE_SQL = f"""
WITH steps AS (
    SELECT score AS threshold, sum(label_wait) AS wait, sum(1 - label_wait) AS buy
    FROM ({_TEST_ROWS}) GROUP BY score
    UNION ALL SELECT NULL, 0, 0)
SELECT row_number() OVER w - 1 AS point_no, threshold, (sum(wait) OVER w)::BIGINT AS n_true_pos,
       (sum(buy) OVER w)::BIGINT AS n_false_pos, n_true_pos / nullif(sum(wait) OVER (), 0) AS tpr,
       n_false_pos / nullif(sum(buy) OVER (), 0) AS fpr,
       n_true_pos / nullif(n_true_pos + n_false_pos, 0) AS "precision"
FROM steps WINDOW w AS (ORDER BY threshold DESC NULLS FIRST)"""

ROC_AUC_SQL = f"WITH test AS MATERIALIZED ({_TEST_ROWS}) " + " UNION ALL ".join(
    f"""
    SELECT {route_expr} AS route_id, count(*) FILTER (label_wait = 1) AS n_wait,
           count(*) - n_wait AS n_buy,
           (sum(place * label_wait) - n_wait * (n_wait + 1) / 2) / nullif(n_wait * n_buy, 0) AS auc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS place
          FROM test WINDOW w AS (PARTITION BY {route_expr} ORDER BY score))
    {group_by_clause}"""
    for route_expr, group_by_clause in (
        ("route_id", "GROUP BY route_id"),
        ("NULL::TEXT", ""),
    )
)
