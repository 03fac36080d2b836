"""DuckDB reference SQL for the queries in `streams`, reused from their batch counterparts."""

from faretide.plans.business_sql import BUY_WAIT_RULE_SQL, DAILY_AVERAGE_SERIES_SQL
from faretide.plans.ingest_sql import COLLECT_DAILY_SNAPSHOTS_SQL, LANDED_FARES

STREAM_COLLECT_SNAPSHOTS_SQL = COLLECT_DAILY_SNAPSHOTS_SQL
STREAM_SNAPSHOT_FILES_SQL = LANDED_FARES
STREAM_DAILY_ROUTE_PRICES_SQL = DAILY_AVERAGE_SERIES_SQL
STREAM_BUY_WAIT_RULE_SQL = BUY_WAIT_RULE_SQL
