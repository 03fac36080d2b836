"""Test that shards are contiguous, have no gaps and are balanced by size."""

import itertools
import random

from pyspark.sql.functions import lit

from faretide.llm import sharding
from faretide.session import setting
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df

RECORDS_SCHEMA = "doc_id long, size long"


def test_assigns_shard_by_record_midpoint(spark):
    records = make_df(
        spark, [(4, 10), (1, 10), (2, 10), (3, 55), (5, 5)], RECORDS_SCHEMA
    )
    expected = [
        (1, 10, 0, 0),
        (2, 10, 0, 1),
        (3, 55, 1, 0),
        (4, 10, 2, 0),
        (5, 5, 2, 1),
    ]
    assert_rows_equal(sharding.assign_shards(records, 3), expected)


def test_shards_are_balanced_regardless_of_partitioning(spark):
    rng = random.Random(0)
    records = [(n * n, rng.randint(1, 900 if n < 300 else 30)) for n in range(3000)]
    assignments = sorted(
        sharding.assign_shards(make_df(spark, records, RECORDS_SCHEMA), 24).collect()
    )
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert_rows_equal(
            sharding.assign_shards(make_df(spark, records[::-1], RECORDS_SCHEMA), 24),
            assignments,
        )

    shards = [
        list(rows) for _, rows in itertools.groupby(assignments, lambda row: row.shard)
    ]
    assert [rows[0].shard for rows in shards] == list(range(24))
    target_size = sum(size for _, size in records) / 24
    for rows in shards:
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert abs(sum(row.size for row in rows) - target_size) <= 900


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    records = make_df(
        spark, [(None, 4), (1, 4), (1, 4), (2, 4), (3, None)], RECORDS_SCHEMA
    )
    expected = [
        (None, 4, 0, 0),
        (1, 4, 0, 1),
        (1, 4, 1, 0),
        (2, 4, 1, 1),
        (3, None, 1, 2),
    ]
    assert_rows_equal(
        sharding.assign_shards(records.withColumn("shard", lit("old")), 2), expected
    )
    assert sharding.assign_shards(make_df(spark, [], RECORDS_SCHEMA), 2).count() == 0


def test_write_shards_preserves_all_documents(spark, tmp_path):
    docs = make_docs_df(spark, enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]))
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=2",
    }
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot"), docs
    )


def test_assignments_are_stable_after_shuffle_output_loss(spark):
    records = make_df(
        spark, [(n % 50, n % 7) for n in range(500)], RECORDS_SCHEMA
    ).repartition(5)
    assignments = sharding.assign_shards(records, 6)
    baseline = assignments.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(assignments, baseline)
