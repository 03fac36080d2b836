"""Tests for merging daily CSV files from directories and a landing table, using synthetic data."""

import csv
import io
import random
import re

import pytest

from faretide import schemas
from faretide.jobs.merge_files import merge_files
from faretide.operators.landed_files import merge_landed_files
from faretide.session import setting
from faretide.sources.files import read_csv_text
from faretide.sources.snapshots import merge_snapshot_files
from tests.helpers import assert_rows_equal, make_df
from tests.odd_tables import make_timestamp, generate_edge_case_rows

HEADER = ",".join(schemas.SNAPSHOT.names)
NAME = "flight_prices_2025-01-06 (1)+50%.csv"

EDGE_CASE_FILES = [
    f'{HEADER}\r\nA,B,s,d,"two\nlines"\r\n\r\n a ,,"",d\r\n',
    f'price,"origin",price,{HEADER}\n1,"say ""hi""",2,x,B,s,d,3,surplus\n',
    f'{HEADER}\nA,B,s,d,1\nA,"cut off',
    f'{HEADER}\n5" tall,B,s,d,1\n{HEADER}\n',
    f'{HEADER}\r\nA,B,s,d,1\nAAA,B,s,d,2\r\nA,B,s,d,3\nA,B,s,d,"cut\r\n',
    f'{HEADER}\nA,B,s,d,1\r\nA,B"C,s,d,2\r\n',
    f"{HEADER}\nA,B,s,d,1\n   \nA,B,s,d,2\n",
    f"{HEADER}\nA,lone\rCR,s,d,1\nA,B,s,d,2\n",
    f'{HEADER}\nA,B,s,d,"4"12\n',
    f'\N{BYTE ORDER MARK}"a\nb",{HEADER}\nx,"\n\n","\n",s,d,"""\n""\n"\nx,"\n',
]


def parse_with_python_csv(content):
    """Parse expected rows with Python's csv module, without treating a bare CR as a line break."""
    masked = re.sub("\r(?!\n|$)", "\0", content.removeprefix("\N{BYTE ORDER MARK}"))
    reader = csv.reader(io.StringIO(masked, newline=""))
    header, *rows = [
        [v.replace("\0", "\r") for v in record] for record in reader if record
    ] or [[]]
    if not set(schemas.SNAPSHOT.names) <= set(header):
        return []
    column_indices = [header.index(name) for name in schemas.SNAPSHOT.names]
    return [
        (*["".join(row[i : i + 1]) or None for i in column_indices], NAME)
        for row in rows
    ]


@pytest.fixture(scope="module")
def contents():
    return EDGE_CASE_FILES + [
        row[-1] for row in generate_edge_case_rows()["snapshot_files"]
    ]


def write_snapshot_files(base_dir, contents):
    for collector_id, content in enumerate(contents):
        (base_dir / f"collector {collector_id}").mkdir(parents=True)
        (base_dir / f"collector {collector_id}" / NAME).write_bytes(content.encode())
    (base_dir / "notes.csv").write_text(f"{HEADER}\nA,B,s,d,1\n")
    return str(base_dir)


def test_merge_landed_files_matches_python_csv(spark, contents):
    rows = [
        (i, i, NAME, make_timestamp(0), content) for i, content in enumerate(contents)
    ]
    merged_df = merge_landed_files(make_df(spark, rows, schemas.LANDED_FILES))
    assert_rows_equal(
        merged_df,
        [row for content in contents for row in parse_with_python_csv(content)],
    )


def test_merge_files_matches_python_csv(spark, contents, tmp_path):
    merged_df = merge_files(
        spark, write_snapshot_files(tmp_path / "in", contents), str(tmp_path / "out")
    )
    assert_rows_equal(
        merged_df,
        [row for content in contents for row in parse_with_python_csv(content)],
    )


def test_parsing_is_independent_of_input_split_boundaries(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "b c"]
    fuzzed_files = [
        f"{HEADER}\n" + "".join(rng.choices(tokens, k=150)) for _ in range(6)
    ]
    # These settings produce input splits of about 30 bytes.
    with (
        setting(spark, "spark.sql.files.minPartitionNum", 80),
        setting(spark, "spark.sql.files.openCostInBytes", 1),
    ):
        fares_df = merge_snapshot_files(
            spark, write_snapshot_files(tmp_path, EDGE_CASE_FILES + fuzzed_files)
        ).fares
        assert_rows_equal(
            fares_df,
            [
                row
                for text in EDGE_CASE_FILES + fuzzed_files
                for row in parse_with_python_csv(text)
            ],
        )


@pytest.mark.parametrize("last_line", ["", '1,d,s,B,"two\nlines"\n'])
def test_large_file_is_split_across_partitions(spark, tmp_path, last_line):
    rng = random.Random(1)
    lines = "".join(f"{rng.random()},d,s,B,A\n" for _ in range(3000))
    content = "price,depart_date,search_date,destination,origin\n" + lines + last_line
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "16k"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        fares_df = merge_snapshot_files(
            spark, write_snapshot_files(tmp_path, [content])
        ).fares
        assert_rows_equal(fares_df, parse_with_python_csv(content))
        assert fares_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_empty_directory_produces_empty_export(spark, tmp_path):
    (tmp_path / "in").mkdir()
    merged_df = merge_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), strict=True
    )
    assert merged_df.columns == schemas.RAW_FARES.names and merged_df.isEmpty()


def test_rejected_files_are_reported_and_raise_in_strict_mode(spark, tmp_path):
    source_path = write_snapshot_files(
        tmp_path / "in",
        [f"{HEADER}\nA,B,s,d,1\n", "origin,price,depart_date\nA,1,d\n", ""],
    )
    assert merge_files(spark, source_path, str(tmp_path / "out")).count() == 1
    report_df = read_csv_text(spark, str(tmp_path / "out" / "rejected_files.csv"))
    assert_rows_equal(
        report_df.select("missing_columns"), [("destination,search_date",), (HEADER,)]
    )

    with pytest.raises(schemas.SchemaError, match="2 files"):
        merge_files(spark, source_path, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict" / "fares_raw.csv").exists()
