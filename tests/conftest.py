from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faretide.operators.skew import MAX_GROUP_ROWS
from faretide.session import build_session, setting
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(params=["whole", "split"])
def either_plan(request, spark):
    """Run a test twice: with groups that fit in a task, then treating any over two rows as skewed."""
    with setting(spark, MAX_GROUP_ROWS, 2 if request.param == "split" else 1_000_000):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, data_dir, odd_dir) -> str:
    """Return a directory containing the smallest test dataset with the edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("mixed")
    for path in Path(odd_dir).iterdir():
        edge_cases = pq.read_table(path)
        base = pq.read_table(
            Path(data_dir) / path.name, columns=edge_cases.column_names
        )
        pq.write_table(
            pa.concat_tables([base.cast(edge_cases.schema), edge_cases]),
            output_dir / path.name,
        )
    return str(output_dir)
