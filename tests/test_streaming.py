"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faretide import schemas
from faretide.models.scoring import score_buy_wait
from faretide.operators import cleaning
from faretide.plans import streams, streams_sql
from faretide.plans.ingest_sql import BUILD_FACT_TABLE_SQL
from faretide.session import setting
from faretide.sources import snapshots
from faretide.sources.partitioned import PartitionedTable
from faretide.streaming import advice, folders, ingest, replay, runner
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    column,
    day,
    make_fare,
    measure_max_stage_tasks,
)
from tests.odd_tables import SCHEMAS, generate_edge_case_rows

FACT_WITHOUT_SOURCE_NAME_SQL = (
    f"SELECT * EXCLUDE (source_name) FROM ({BUILD_FACT_TABLE_SQL})"
)


def write_input_file(directory: Path, rows, schema):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


@pytest.fixture
def places(tmp_path):
    return {name: str(tmp_path / name) for name in ("source", "target", "progress")}


@pytest.fixture
def run_with_a_stop(spark, places, monkeypatch):
    """Run a job on two random halves of a table, restarting in between.

    The first run fails after writing its batch but before committing the checkpoint.
    """

    def process_with_failure(*args):
        *args, handler = args

        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        runner.process_arrivals(*args, handle_and_fail)

    def run(job, table, **kwargs):
        rows = generate_edge_case_rows()[table]
        random.Random(1).shuffle(rows)
        write_input_file(Path(places["source"]), rows[::2], SCHEMAS[table])
        with monkeypatch.context() as patch:
            for module in (advice, ingest):
                patch.setattr(module, "process_arrivals", process_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(spark, **places, **kwargs)
        write_input_file(Path(places["source"]), rows[1::2], SCHEMAS[table])
        return job(spark, **places, **kwargs)

    return run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            ingest.stream_responses,
            "price_responses",
            streams_sql.STREAM_COLLECT_SNAPSHOTS_SQL,
        ),
        (
            ingest.stream_landed_files,
            "snapshot_files",
            streams_sql.STREAM_SNAPSHOT_FILES_SQL,
        ),
        (
            advice.stream_route_prices,
            "fares_fact",
            streams_sql.STREAM_DAILY_ROUTE_PRICES_SQL,
        ),
        (advice.stream_rule_advice, "fares_fact", streams_sql.STREAM_BUY_WAIT_RULE_SQL),
    ],
    ids=["responses", "files", "route prices", "rule"],
)
def test_batch_reprocessing_is_idempotent(run_with_a_stop, odd_dir, job, table, sql):
    assert_matches_sql(run_with_a_stop(job, table), sql, odd_dir)


def test_fares_are_ingested_exactly_once(run_with_a_stop, odd_dir):
    fact_df = run_with_a_stop(ingest.ingest_incremental, "fares_raw")
    assert_matches_sql(
        fact_df.drop("source_name"), FACT_WITHOUT_SOURCE_NAME_SQL, odd_dir
    )


def test_replayed_raw_fares_match_batch_fact_table(spark, mixed_dir):
    fact_df = streams.stream_ingest_fares(spark, mixed_dir)
    assert_matches_sql(
        fact_df.drop("source_name"), FACT_WITHOUT_SOURCE_NAME_SQL, mixed_dir
    )


def test_late_fares_are_included_only_within_lookback_window(spark, places):
    def ingest_and_get_advice(*fares):
        write_input_file(Path(places["source"]), fares, schemas.FACT)
        return tuple(advice.stream_rule_advice(spark, **places).first())[2:]

    assert ingest_and_get_advice(make_fare(0, 500.0), make_fare(20, 100.0)) == (
        day(20),
        100.0,
        500.0,
        "BUY",
    )
    assert ingest_and_get_advice(make_fare(40, 95.0), make_fare(15, 120.0)) == (
        day(40),
        95.0,
        110.0,
        "BUY",
    )
    assert ingest_and_get_advice(make_fare(9, 1.0)) == (day(40), 95.0, 110.0, "BUY")
    assert ingest_and_get_advice(make_fare(10, 1.0), make_fare(40, 94.0)) == (
        day(40),
        94.0,
        100.0,
        "WAIT",
    )
    assert ingest_and_get_advice(make_fare(70, 80.0)) == (day(70), 80.0, 94.5, "BUY")


def list_parquet_files(directory):
    return set(Path(directory).glob("*=*/*.parquet"))


def test_late_fare_affects_only_its_partition_and_expired_prices_are_evicted(
    spark, places
):
    history_path = f"{places['progress']}/history"
    fares = [
        make_fare(d, 100.0, departs=depart_day)
        for d in range(100)
        for depart_day in (200, 201)
    ]
    write_input_file(Path(places["source"]), fares, schemas.FACT)
    advice.stream_rule_advice(spark, **places)
    assert spark.read.parquet(history_path).count() == 2 * 31

    # Corrupt the other departure date's history partition so that reading it would fail.
    for path in Path(history_path).glob(f"depart_date={day(201)}/*.parquet"):
        path.write_bytes(b"PAR1" + bytes(40) + path.read_bytes()[44:])
        path.with_name(f".{path.name}.crc").write_bytes(b"")
    files_before = list_parquet_files(history_path) | list_parquet_files(
        places["target"]
    )
    write_input_file(
        Path(places["source"]), [make_fare(80, 5.0), make_fare(3, 5.0)], schemas.FACT
    )
    advice.stream_rule_advice(spark, **places)
    changed_files = files_before ^ (
        list_parquet_files(history_path) | list_parquet_files(places["target"])
    )
    assert {path.parent.name for path in changed_files} == {f"depart_date={day(200)}"}
    assert spark.read.parquet(f"{history_path}/depart_date={day(200)}").count() == 32


def test_late_fare_rewrites_only_its_daily_average_partition(spark, places):
    write_input_file(
        Path(places["source"]), [make_fare(d, 100.0) for d in range(3)], schemas.FACT
    )
    advice.stream_route_prices(spark, **places)
    files_before = list_parquet_files(places["target"])
    write_input_file(
        Path(places["source"]), [make_fare(1, 50.0), make_fare(1, None)], schemas.FACT
    )
    averages_df = advice.stream_route_prices(spark, **places).drop("route")
    assert_rows_equal(
        averages_df, [(day(0), 1, 100.0), (day(1), 3, 75.0), (day(2), 1, 100.0)]
    )
    changed_files = files_before ^ list_parquet_files(places["target"])
    assert {path.parent.name for path in changed_files} == {f"search_date={day(1)}"}


def test_merged_exports_are_ingested_regardless_of_file_age(spark, places, tmp_path):
    source_dir = tmp_path / "exports.csv"
    source_dir.mkdir()
    for age_in_days, price in ((0, 1.0), (30, 2.0)):
        export_path = source_dir / f"{price}.csv"
        lines = [schemas.RAW_FARES.names, map(str, make_fare(0, price)[:6])]
        export_path.write_text("\n".join(map(",".join, lines)))
        os.utime(export_path, (time.time() - age_in_days * 86_400,) * 2)
        fact_df = ingest.ingest_incremental(
            spark, **places | {"source": str(source_dir)}
        )
    assert_rows_equal(fact_df, [make_fare(0, 1.0), make_fare(0, 2.0)])


def test_daily_csv_files_are_ingested_incrementally(spark, places):
    source_dir = Path(places["source"])
    source_dir.mkdir()

    def ingest_file(name, content):
        (source_dir / name).write_text(content)
        return folders.ingest_snapshot_folder(spark, **places)

    header = ",".join(schemas.SNAPSHOT.names)
    initial_df = ingest_file(
        f"flight_prices_{day(9)}.csv", f"{header}\nAAA,BBB,{day(9)},{day(200)},1\n"
    )
    files_before = initial_df.inputFiles()
    assert (
        ingest_file(
            "notes.csv", f"{header}\nAAA,BBB,{day(9)},{day(200)},7\n"
        ).inputFiles()
        == files_before
    )

    reordered_csv = f"price,depart_date,search_date,destination,origin\n2,{day(200)},{day(0)},BBB,AAA\n"
    ingest_file(f"flight_prices_{day(0)}.csv", reordered_csv)
    # As in a full rebuild, deduplication keeps the file name that sorts first,
    # even though that file arrived later.
    duplicate_name = f"flight_prices_{day(0)} [1].csv"
    expected_fare = (*make_fare(0, 2.0)[:5], duplicate_name, *make_fare(0, 2.0)[6:])
    assert_rows_equal(
        ingest_file(duplicate_name, reordered_csv), [make_fare(9, 1.0), expected_fare]
    )


@pytest.fixture
def write_day(places):
    def write_snapshot(
        collector, search_day, *prices, header=",".join(schemas.SNAPSHOT.names)
    ):
        path = (
            Path(places["source"]) / collector / f"flight_prices_{day(search_day)}.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = [f"AAA,BBB,{day(search_day)},{day(200)},{price}" for price in prices]
        path.write_text("\n".join([header, *lines]))
        return path

    return write_snapshot


def test_rewritten_file_replaces_its_fares(spark, places, write_day):
    write_day("a", 0, 100, 150)
    write_day("b", 0, 150)
    write_day("a", 1, 110)
    write_day("a", 2, 120)
    skipped_path = write_day("a", 3, 130)
    folders.ingest_snapshot_folder(spark, **places)

    write_day("a", 0, 200, 300)
    write_day("a", 1, header="")
    write_day("a", 2, 121, header="origin,destination,search_date,depart_date,fare")
    # Preserve the size and mtime so that this change is visible only if the file is re-read.
    mtime_ns = skipped_path.stat().st_mtime_ns
    os.utime(write_day("a", 3, 999), ns=(mtime_ns, mtime_ns))

    changes = dict(
        folders.apply_file_reruns(spark, **places).select("price", "change").collect()
    )
    expected = {"kept": (130, 150), "added": (200, 300), "withdrawn": (100, 110, 120)}
    assert changes == {
        price: change for change, prices in expected.items() for price in prices
    }
    rejected_df = folders.rejected_files(spark, places["progress"])
    assert column(rejected_df, "missing_columns", "file") == [
        ",".join(schemas.SNAPSHOT.names),
        "price",
    ]
    assert column(folders.apply_file_reruns(spark, **places), "change") == ["kept"] * 4


def test_partially_ingested_file_version_is_retracted(
    spark, places, write_day, monkeypatch
):
    original_merge = PartitionedTable.merge

    def fail_before_manifest_update(table, *args):
        if table.path.endswith("/files"):
            raise InterruptedError
        return original_merge(table, *args)

    write_day("a", 0, 100)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "merge", fail_before_manifest_update)
        folders.ingest_snapshot_folder(spark, **places)
    write_day("a", 0, 200)
    write_day("b", 0, 300)
    fact_df = folders.ingest_snapshot_folder(spark, **places, files_per_batch=1)
    assert_rows_equal(fact_df, [make_fare(0, 200.0), make_fare(0, 300.0)])


def test_each_table_is_merged_once_regardless_of_batch_count(
    spark, places, write_day, monkeypatch
):
    original_merge = PartitionedTable.merge
    merged_paths = []

    def spy_merge(table, *args):
        merged_paths.append(table.path)
        return original_merge(table, *args)

    monkeypatch.setattr(PartitionedTable, "merge", spy_merge)
    for collector in range(12):
        write_day(str(collector), 0, collector, 500)
    fact_df = folders.ingest_snapshot_folder(spark, **places, files_per_batch=4)
    assert_rows_equal(
        fact_df, [make_fare(0, float(price)) for price in (*range(12), 500)]
    )
    assert len(merged_paths) == len(set(merged_paths)) == 3


def test_small_files_are_coalesced_into_fewer_tasks(spark, places, write_day):
    n_files = 40 * max(8, spark.sparkContext.defaultParallelism)
    for collector in range(n_files):
        write_day(str(collector), 0, collector)
    with (
        setting(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", 32),
        setting(spark, "spark.sql.files.openCostInBytes", "4m"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "8m"),
    ):
        max_tasks = measure_max_stage_tasks(
            spark, lambda: folders.ingest_snapshot_folder(spark, **places)
        )
    assert spark.read.parquet(places["target"]).count() == n_files
    assert max_tasks <= n_files / 10


def test_advice_is_upserted_by_itinerary_not_by_fare(spark, places, monkeypatch):
    original_merge = PartitionedTable.merge
    row_counts = {}

    def spy_merge(table, batch, combine):
        row_counts[table.path] = batch.count()
        return original_merge(table, batch, combine)

    monkeypatch.setattr(PartitionedTable, "merge", spy_merge)
    write_input_file(
        Path(places["source"]),
        [make_fare(d, 100.0 - d) for d in range(21)],
        schemas.FACT,
    )
    advice_df = advice.stream_rule_advice(spark, **places)
    assert_rows_equal(advice_df, [("AAA-BBB", day(200), day(20), 80.0, 90.5, "BUY")])
    assert row_counts[places["target"]] == 1


def test_replay_scales_files_per_batch_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(replay, "MAX_FILE_ROWS", 10)
    source_dir, files_per_batch = replay.create_replay_source(
        spark.range(600, numPartitions=2)
    )
    assert files_per_batch >= 20
    assert column(spark.read.parquet(source_dir), "id", "id") == list(range(600))


def test_only_large_or_backdated_files_are_read_by_path(
    spark, places, write_day, monkeypatch
):
    original_scan_lines = snapshots.scan_lines
    scanned_collectors = []

    def spy_scan_lines(spark, paths):
        scanned_collectors.extend(Path(path).parent.name for path in paths)
        return original_scan_lines(spark, paths)

    monkeypatch.setattr(snapshots, "scan_lines", spy_scan_lines)
    write_day("first", 0, 1)
    write_day("large", 0, *[2] * 40_000)
    folders.ingest_snapshot_folder(spark, **places)
    write_day("later", 0, 3)
    os.utime(write_day("backdated", 0, 4), (1_000, 1_000))
    changes_df = folders.apply_file_reruns(spark, **places).select("price", "change")
    assert_rows_equal(
        changes_df, [(1.0, "kept"), (2.0, "kept"), (3.0, "added"), (4.0, "added")]
    )
    assert scanned_collectors == ["large", "backdated"]


def test_refresh_deduplicates_only_fares_affected_by_changed_files(
    spark, places, write_day, monkeypatch
):
    deduplicated_prices = set()

    def spy_dedupe_fares(fares):
        deduplicated_prices.update(column(fares, "price"))
        return cleaning.dedupe_fares(fares)

    write_day("a", 0, 1, 2)
    write_day("b", 0, 2, 3, 4)
    folders.ingest_snapshot_folder(spark, **places)
    write_day("a", 0, 5)
    monkeypatch.setattr(folders, "dedupe_fares", spy_dedupe_fares)
    fact_df = folders.ingest_snapshot_folder(spark, **places)
    assert_rows_equal(fact_df, [make_fare(0, price) for price in (2.0, 3.0, 4.0, 5.0)])
    assert deduplicated_prices == {2.0, 5.0}


def test_affected_partitions_are_derived_from_batch_itineraries(
    spark, places, monkeypatch
):
    original_partitions_of = PartitionedTable.partitions_of
    row_counts = []

    def spy_partitions_of(table, df):
        row_counts.append(df.count())
        return original_partitions_of(table, df)

    monkeypatch.setattr(PartitionedTable, "partitions_of", spy_partitions_of)
    write_input_file(
        Path(places["source"]),
        [make_fare(d, 100.0 - d) for d in range(21)],
        schemas.FACT,
    )
    advice_df = advice.stream_rule_advice(spark, **places)
    assert_rows_equal(advice_df, [("AAA-BBB", day(200), day(20), 80.0, 90.5, "BUY")])
    assert set(row_counts) == {1}
