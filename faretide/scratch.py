"""Intermediate tables, materialized on shared storage to survive executor loss."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from faretide import filesystem
from faretide.session import setting

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dirs: dict[tuple[str, str], str] = {}
_scope_tables: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scope_tables", default=None
)

P = ParamSpec("P")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the warehouse in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_dirs:
        scratch_dir = f"{checkpoint_dir}/faretide-{uuid.uuid4().hex}"
        _scratch_dirs[cache_key] = filesystem.make_temporary_folder(spark, scratch_dir)
    return f"{_scratch_dirs[cache_key]}/{uuid.uuid4().hex[:12]}-{label}"


def materialize(df: DataFrame, read_by: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a scan of it.

    Unlike a cache, the table survives executor loss, and downstream steps get column pruning,
    filter pushdown and accurate size statistics for join planning. Its shuffle files are deleted
    immediately, and the table itself when the innermost `scope` exits. The scan belongs to the
    `read_by` session, which defaults to the session of `df`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    if (tables := _scope_tables.get()) is not None:
        tables.append((spark, path))
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return (read_by or spark).read.schema(df.schema).parquet(path)


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote in the block or decorated function."""
    tables: list[tuple[SparkSession, str]] = []
    token = _scope_tables.set(tables)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for spark, path in tables:
            filesystem.remove(spark, path)


def stores_result(operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to eagerly materialize its result and delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope_tables = _scope_tables.get()
        with scope():
            result = operator(*args, **kwargs)
            _scope_tables.set(outer_scope_tables)
            return materialize(result)

    return wrapper
