"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
import uuid
from datetime import date, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faretide import schemas

MONDAY = date(2025, 1, 6)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def day(offset: int | None) -> date | None:
    return None if offset is None else MONDAY + timedelta(offset)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_fare(
    observed: int | None,
    price: float | None,
    route: str | None = "AAA-BBB",
    departs: int | None = 200,
):
    """Build a fact table row. `observed` and `departs` are day offsets from `MONDAY`."""
    origin, destination = route.split("-") if route else (None, None)
    lead_days = None if None in (observed, departs) else departs - observed
    file_name = f"flight_prices_{day(observed)}.csv"
    return (
        origin,
        destination,
        day(observed),
        day(departs),
        price,
        file_name,
        day(observed),
        route,
        lead_days,
    )


def make_fact_df(spark: SparkSession, fares) -> DataFrame:
    return make_df(spark, fares, schemas.FACT)


def make_series_df(spark: SparkSession, **routes: dict[int, float]) -> DataFrame:
    rows = [
        (route, day(d), p)
        for route, prices in routes.items()
        for d, p in prices.items()
    ]
    return make_df(spark, rows, "route string, date date, price double")


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    return [row[name] for row in (df.orderBy(order_by) if order_by else df).collect()]


def measure_max_stage_tasks(spark: SparkSession, action) -> int:
    """Run `action` and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def _sort_key(row):
    """Sort by non-float columns first so floating-point error cannot change the order."""
    exact_key = [(v is None, str(v)) for v in row if not isinstance(v, float)]
    return exact_key, [round(v, 4) for v in row if isinstance(v, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual, expected, ordered: bool = False, tolerance: float = 1e-8
) -> None:
    """Assert that two DataFrames or lists of tuples have the same rows, including duplicates."""
    actual_rows, expected_rows = (
        [
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]
        for rows in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    result = connect_duckdb(data_dir).sql(sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def get_expected_sql(query) -> str | None:
    """Return the reference SQL from the query's companion `_sql` module, or None if missing."""
    try:
        module = import_module(f"{query.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    connection = connect_duckdb(data_dir)
    sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert result.dtypes == expected_dtypes, (result.dtypes, expected_dtypes)
    assert_rows_equal(result, connection.sql(sql).fetchall(), ordered)
