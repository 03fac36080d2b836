"""DuckDB reference SQL that computes the expected results of the queries in `effects`.

DuckDB has no distribution functions, so tail probabilities are integrated numerically. After the
substitution x = t + exp(v), the integrand decays at both ends and a Riemann sum converges quickly.
"""

from faretide.plans.shared_sql import LEAD_BAND


def _two_sided_p_value_sql(log_density: str, statistic: str) -> str:
    log_density_at_x = log_density.format(x=f"({statistic} + exp(v / 8))")
    return f"least(1, list_sum([exp(v / 8 + {log_density_at_x}) for v in range(-320, 64)]) / 4)"


_T_LOG_DENSITY = """(lgamma((welch_df + 1) / 2) - lgamma(welch_df / 2) - ln(welch_df * pi()) / 2
    - (welch_df + 1) / 2 * ln(1 + pow({x}, 2) / welch_df))"""
_NORMAL_LOG_DENSITY = "(-pow({x}, 2) / 2 - ln(2 * pi()) / 2)"


def _cohorts_sql(group_key: str, predicate: str) -> str:
    return f"""
    SELECT * FROM (SELECT {group_key} AS k, price, {predicate} AS in_a FROM fares_fact)
    WHERE COLUMNS(*) IS NOT NULL"""


def _with_critical_value(relation: str) -> str:
    """Add the critical t-value as `critical` using Newton's method, which converges from below."""
    p_value = _two_sided_p_value_sql(_T_LOG_DENSITY, "critical")
    log_density = _T_LOG_DENSITY.format(x="critical")
    return f"""
    WITH RECURSIVE newton AS (
        SELECT *, 0 AS step, 1.95::DOUBLE AS critical FROM {relation}
        UNION ALL
        SELECT * REPLACE (
            step + 1 AS step, critical + ({p_value} - 0.05) / 2 / exp({log_density}) AS critical)
        FROM newton WHERE step < 6)
    SELECT * FROM newton WHERE step = 6"""


def _welch_test_sql(cohorts_sql: str) -> str:
    return f"""
    WITH moments AS (
        SELECT k, count(*) FILTER (in_a) AS na, count(*) FILTER (NOT in_a) AS nb,
               avg(price) FILTER (in_a) AS ma, avg(price) FILTER (NOT in_a) AS mb,
               var_samp(price) FILTER (in_a) AS va, var_samp(price) FILTER (NOT in_a) AS vb
        FROM ({cohorts_sql}) GROUP BY k HAVING least(na, nb) >= 10),
    scored AS (
        SELECT *, ma - mb AS diff_mean, nullif(sqrt(va / na + vb / nb), 0) AS se,
               diff_mean / se AS t,
               pow(se, 4) / (pow(va / na, 2) / (na - 1) + pow(vb / nb, 2) / (nb - 1)) AS welch_df,
               diff_mean / nullif(sqrt((va * (na - 1) + vb * (nb - 1)) / (na + nb - 2)), 0)
                   AS cohen_d
        FROM moments),
    tested AS (
        SELECT *, if(t IS NULL, NULL, {_two_sided_p_value_sql(_T_LOG_DENSITY, "abs(t)")}) AS welch_p
        FROM scored),
    ranked AS MATERIALIZED (
        SELECT *, welch_p * count(welch_p) OVER () / row_number() OVER (ORDER BY welch_p) AS scaled
        FROM tested)
    SELECT *, diff_mean - critical * se AS lo, diff_mean + critical * se AS hi,
           (SELECT min(scaled) FROM ranked r WHERE r.welch_p >= c.welch_p) AS welch_q
    FROM ({_with_critical_value("ranked")}) c"""


def _ranks(cohorts_sql: str) -> str:
    return f"""
    WITH places AS (
        SELECT *, count(*) OVER (PARTITION BY k, price) AS tied,
               rank() OVER (PARTITION BY k ORDER BY price) + (tied - 1) / 2 AS midrank
        FROM ({cohorts_sql})),
    sums AS (
        SELECT k, count(*) FILTER (in_a) AS n_a, count(*) FILTER (NOT in_a) AS n_b,
               sum(midrank) FILTER (in_a) - n_a * (n_a + 1) / 2 AS mw_u,
               nullif(var_samp(midrank), 0) * n_a * n_b / count(*) AS variance,
               (abs(mw_u - n_a * n_b / 2) - 0.5) / sqrt(variance) AS z
        FROM places GROUP BY k HAVING least(n_a, n_b) >= 10)
    SELECT k, n_a, n_b, mw_u, if(z > 0, {_two_sided_p_value_sql(_NORMAL_LOG_DENSITY, "z")}, 1) AS mw_p,
           2 * mw_u / (n_a * n_b) - 1 AS cliffs_delta
    FROM sums"""


_COMPARISONS = {
    "weekend_vs_weekday": "isodow(search_date) > 5",
    "short_vs_long": "lead_time_days <= 14",
}
_WEEKEND, _SHORT = (
    _cohorts_sql("route", predicate) for predicate in _COMPARISONS.values()
)

WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT nb AS n_weekday, na AS n_weekend, mb AS weekday_mean, ma AS weekend_mean, diff_mean,
       -hi AS diff_ci_lo, -lo AS diff_ci_hi, -t AS welch_t, welch_p, cohen_d,
       na * nb - mw_u AS mw_u, mw_p, cliffs_delta, k AS route, welch_q
FROM ({_welch_test_sql(_WEEKEND)}) JOIN ({_ranks(_WEEKEND)}) USING (k)"""

SHORT_VS_LONG_LEAD_SQL = f"""
SELECT na AS n_short, nb AS n_long, ma AS short_mean, mb AS long_mean, diff_mean, t AS welch_t,
       welch_p, cohen_d, mw_u, mw_p, cliffs_delta, -hi AS diff_ci_lo, -lo AS diff_ci_hi,
       k AS route, welch_q
FROM ({_welch_test_sql(_SHORT)}) JOIN ({_ranks(_SHORT)}) USING (k)"""

_ROUTE_AND_BAND = (
    f"if(route IS NULL OR lead_time_days IS NULL, NULL, [route, {LEAD_BAND}])"
)

WEEKEND_EFFECT_BY_LEAD_BAND_SQL = f"""
SELECT k[1] AS route, k[2] AS lead_band, nb AS n_weekday, na AS n_weekend, mb AS weekday_mean,
       ma AS weekend_mean, vb AS weekday_var, va AS weekend_var, diff_mean, lo AS diff_ci_lo,
       hi AS diff_ci_hi, t AS welch_t, welch_df, welch_p, welch_q
FROM ({_welch_test_sql(_cohorts_sql(_ROUTE_AND_BAND, _COMPARISONS["weekend_vs_weekday"]))})"""

MARKET_WIDE_RANK_TESTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS comparison, * EXCLUDE (k) FROM ({_ranks(_cohorts_sql('0', predicate))})"
    for name, predicate in _COMPARISONS.items()
)

HOLIDAY_PRICE_TEST_SQL = f"""
SELECT k AS route, na AS n_holiday, nb AS n_regular, ma AS holiday_mean, mb AS regular_mean,
       diff_mean, t AS welch_t, welch_p, welch_q, cohen_d
FROM ({_welch_test_sql(_cohorts_sql("route", "depart_date IN (SELECT holiday_date FROM holidays)"))})"""

ROUTE_EFFECT_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS comparison, count(*) AS n_routes, count(welch_p) AS n_tested,
           count(*) FILTER (welch_p < 0.05) AS n_p_significant,
           count(*) FILTER (welch_q < 0.05) AS n_q_significant,
           count(*) FILTER (welch_q < 0.05 AND diff_mean > 0) AS n_dearer,
           count(*) FILTER (welch_q < 0.05 AND diff_mean < 0) AS n_cheaper
    FROM ({_welch_test_sql(_cohorts_sql("route", predicate))})"""
    for name, predicate in _COMPARISONS.items()
)
