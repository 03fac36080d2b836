"""Tests for file exports, catalog and JDBC tables, partitioned tables and scratch storage."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from faretide import filesystem, schemas, scratch
from faretide.jobs import fact as fact_jobs
from faretide.operators.merging import merge_fares, unseen_fares
from faretide.session import setting
from faretide.sources import files, tables
from faretide.sources.partitioned import PartitionedTable, get_fact_table
from tests.helpers import (
    assert_rows_equal,
    column,
    day,
    make_fact_df,
    make_fare,
    make_df,
)

FARES = [
    make_fare(0, 0.1 + 0.2),
    make_fare(0, 1e-7, " a\t-b,"),
    make_fare(1, 123456789012.345, 'x"-y'),
    make_fare(None, None, None, None),
]


def test_fact_table_csv_round_trip_is_lossless(spark, tmp_path):
    path = str(tmp_path / "fact.csv")
    files.write_csv(
        make_fact_df(spark, FARES).select(*reversed(schemas.FACT.names)), path
    )
    assert_rows_equal(files.read_fact_csv(spark, path), FARES, tolerance=0)
    assert_rows_equal(tables.read_fact(spark, path), FARES, tolerance=0)


def test_read_fact_csv_rejects_missing_columns(spark, tmp_path):
    files.write_csv(
        make_fact_df(spark, FARES).drop("snapshot_date"), str(tmp_path / "fact.csv")
    )
    with pytest.raises(schemas.SchemaError, match="snapshot_date"):
        files.read_fact_csv(spark, str(tmp_path / "fact.csv"))


def test_write_csv_preserves_sort_order_across_part_files(spark, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        files.write_csv(spark.range(100).orderBy(desc("id")), str(tmp_path / "out"))
    parts = [
        part.read_text().split() for part in sorted((tmp_path / "out").glob("*.csv"))
    ]
    assert len(parts) > 1 and all(part[0] == "id" for part in parts)
    assert [int(value) for part in parts for value in part[1:]] == list(
        range(99, -1, -1)
    )


def test_schema_inference_uses_all_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "a,b,Search.Date,d,e\n1,1,2025-01-06,1,\n-2,2.5, 2025-01-07,12d,\n"
    )
    typed_df = files.read_fares_csv(spark, str(tmp_path / "in.csv"))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert_rows_equal(
        typed_df, [(1, 1.0, day(0), "1", None), (-2, 2.5, day(1), "12d", None)]
    )


def test_schema_inference_preserves_large_integers(spark, tmp_path):
    values = [2**63 - 1, 2**63, 10**40]
    (tmp_path / "in.csv").write_text("a,b,c\n1,1,1\n" + ",".join(map(str, values)))
    typed_df = files.read_fares_csv(spark, str(tmp_path / "in.csv"))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "decimal(38,0)",
        "string",
    ]
    assert_rows_equal(typed_df, [(1, 1, "1"), (*values[:2], str(values[2]))])


@pytest.mark.parametrize("last_value", ["plain", "two\nlines"])
def test_large_csv_is_read_into_multiple_partitions(spark, tmp_path, last_value):
    (tmp_path / "in.csv").write_text("one,b\n" + "1,x\n" * 9999 + f'1,"{last_value}"\n')
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "8k"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        df = files.read_csv_text(spark, str(tmp_path / "in.csv"))
        assert dict(df.groupBy("b").count().collect()) == {"x": 9999, last_value: 1}
        assert df.select(spark_partition_id()).distinct().count() > 1


def test_read_csv_accepts_mixed_line_endings_but_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_bytes(b"left,right\r\n1,a\n\n2,b\rc\r\n  \n3")
    (tmp_path / "2.csv").write_bytes(b'\xef\xbb\xbf"left","right"\n4,"d"e,surplus\r\n')
    expected = [("1", "a"), ("2", "b\rc"), ("  ", None), ("3", None), ("4", "de")]
    assert_rows_equal(files.read_csv_text(spark, str(tmp_path)), expected)
    (tmp_path / "3.csv").write_text("right,left\n5,f\n")
    with pytest.raises(schemas.SchemaError, match="different columns"):
        files.read_csv_text(spark, str(tmp_path))


def test_catalog_table_is_replaced_regardless_of_existing_schema(spark, tmp_path):
    tables.replace_table(spark.range(3), "replaced")
    for _ in range(2):
        tables.replace_table(
            make_fact_df(spark, FARES),
            "replaced",
            options={"path": str(tmp_path / "t")},
        )
        assert_rows_equal(tables.read_dataset(spark, "table:replaced"), FARES)


def test_publish_registers_latest_export_without_copying_files(spark, tmp_path):
    tables.replace_table(spark.range(3), "exported")
    for fares in (FARES, FARES[:1]):
        export_df = files.write_parquet(
            make_fact_df(spark, fares), f"{tmp_path}/fares_fact.parquet"
        )
        published_df = fact_jobs.publish(export_df, str(tmp_path), "exported")
        assert_rows_equal(published_df, fares)
        assert sorted(published_df.inputFiles()) == sorted(export_df.inputFiles())


@pytest.fixture
def url(spark, tmp_path):
    """Return the JDBC URL of an embedded, in-memory Derby database (bundled with Spark)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return "jdbc:derby:memory:fares;create=true"


def test_jdbc_publish_reconciles_row_counts(spark, url, tmp_path, monkeypatch):
    fact_df = make_fact_df(spark, FARES)
    assert_rows_equal(
        fact_jobs.publish(fact_df, str(tmp_path), "published", url), FARES
    )

    def replace_with_duplicates(df, *args):
        tables.replace_table(df.union(df), *args)

    monkeypatch.setattr(fact_jobs, "replace_table", replace_with_duplicates)
    with pytest.raises(RuntimeError, match="off by 4 rows"):
        fact_jobs.publish(fact_df, str(tmp_path), "published", url)


def test_jdbc_table_is_replaced_regardless_of_existing_schema(spark, url):
    tables.replace_table(spark.range(3), "fares", url)
    tables.replace_table(make_fact_df(spark, FARES), "fares", url)
    partition_options = {
        "partitionColumn": "price",
        "lowerBound": "0",
        "upperBound": "9",
        "numPartitions": "3",
    }
    assert_rows_equal(tables.read_table(spark, "fares", url, partition_options), FARES)


def test_jdbc_read_is_partitioned_by_default(spark, url):
    fares = [*FARES, *(make_fare(d, 1.0) for d in range(40))]
    tables.replace_table(make_fact_df(spark, fares), "many_days", url)
    result_df = tables.read_table(spark, "many_days", url)
    assert_rows_equal(result_df, fares)
    assert (
        result_df.select(spark_partition_id()).distinct().count()
        == tables.DEFAULT_JDBC_PARTITIONS
    )


@pytest.fixture
def table(spark, tmp_path):
    fact_table = get_fact_table(spark, str(tmp_path / "fact"))
    fact_table.overwrite(make_fact_df(spark, FARES))
    return fact_table


def test_read_scans_only_requested_partitions(table):
    assert set(table.partitions()) == {day(0), day(1), None}
    assert_rows_equal(table.read([day(1), None, day(9)]), FARES[2:])
    assert len(table.read([day(1)]).inputFiles()) == 1
    assert table.read([]).isEmpty()


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([day(0), None]).inputFiles()
    table.merge(make_fact_df(spark, [make_fare(1, 5.0)]), merge_fares)
    assert set(unaffected_files) < set(table.read().inputFiles())
    assert_rows_equal(table.read(), [*FARES, make_fare(1, 5.0)])


def test_merge_recovers_from_interrupted_partition_swap(
    spark, table, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "fact" / f"snapshot_date={day(0)}")
        raise InterruptedError

    batch_df = make_fact_df(spark, [make_fare(0, 5.0)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap_in", delete_partition_and_fail)
        table.merge(batch_df, merge_fares)
    table.merge(batch_df, merge_fares)
    assert_rows_equal(table.read(), [*FARES, make_fare(0, 5.0)])


def test_insert_ignores_uncommitted_files_from_killed_job(spark, table, tmp_path):
    batch_df = make_fact_df(spark, [make_fare(2, 5.0)])
    uncommitted_dir = (
        tmp_path / "fact" / "_temporary" / "0" / "task_202501060000_0001_m_000000"
    )
    batch_df.write.partitionBy("snapshot_date").parquet(str(uncommitted_dir))
    for _ in range(2):
        table.insert(batch_df, unseen_fares)
    assert_rows_equal(table.read(), [*FARES, make_fare(2, 5.0)])


def test_replace_partitions_rejects_mismatched_column_types(spark, table):
    with pytest.raises(schemas.SchemaError, match="price"):
        table.replace_partitions(
            make_fact_df(spark, FARES).withColumn("price", lit("free"))
        )
    assert_rows_equal(table.read(), FARES)


@pytest.mark.parametrize(
    ("partition_by", "complaint"),
    [([], "not partitioned"), (["snapshot_date"], "carrier")],
)
def test_merge_rejects_incompatible_target_without_modifying_it(
    spark, tmp_path, partition_by, complaint
):
    path = str(tmp_path / "other")
    target_df = make_fact_df(spark, FARES).withColumn("carrier", lit("x"))
    target_df.write.parquet(path, partitionBy=partition_by)
    with pytest.raises(schemas.SchemaError, match=complaint):
        get_fact_table(spark, path).merge(
            make_fact_df(spark, [make_fare(0, 5.0)]), merge_fares
        )
    assert_rows_equal(spark.read.parquet(path).select(*target_df.columns), target_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(make_df(spark, [(1,)], "id int"))
    assert column(materialized_df, "id") == [1]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def is_stored(df):
        return filesystem.exists(spark, df.inputFiles()[0])

    intermediate_dfs = []

    @scratch.stores_result
    def duplicate_rows(df):
        intermediate_dfs.append(scratch.materialize(df))
        return intermediate_dfs[0].union(intermediate_dfs[0])

    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope():
        result_df = duplicate_rows(unscoped_df)
        assert result_df.count() == 6 and not is_stored(intermediate_dfs[0])
    assert is_stored(unscoped_df) and not is_stored(result_df)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
