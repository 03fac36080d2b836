"""Tests for parsing fare service responses. All response bodies are synthetic."""

import json

from faretide import schemas
from faretide.jobs.collect import collect_snapshots
from faretide.operators import collection
from faretide.sources.snapshots import merge_snapshot_files, read_daily_snapshots
from tests.helpers import (
    assert_rows_equal,
    column,
    day,
    make_fact_df,
    make_fare,
    make_df,
)
from tests.odd_tables import make_timestamp


def body(*items):
    return json.dumps({"success": True, "data": list(items)})


def make_response_item(value, depart_day=30):
    return {"depart_date": str(day(depart_day)), "value": value}


def responses(spark, *day_body_pairs, origin="AAA"):
    rows = [
        (i, origin, "BBB", day(d), make_timestamp(i), text)
        for i, (d, text) in enumerate(day_body_pairs)
    ]
    return make_df(spark, rows, schemas.PRICE_RESPONSES)


def test_drops_only_malformed_items(spark):
    items = [
        make_response_item(1),
        "junk",
        {"value": 2},
        {"depart_date": "2025-02-05"},
        make_response_item("3"),
        make_response_item(None),
        make_response_item(1),
    ]
    fares_df = collection.flatten_price_responses(responses(spark, (0, body(*items))))
    assert column(fares_df, "price") == [1.0, None, None, 1.0]


def test_tolerates_duplicate_json_keys_and_non_object_items(spark):
    duplicate_key_item = json.dumps(make_response_item(2)).replace(
        "}", ', "gate": "a", "gate": "b"}'
    )
    text = body(
        make_response_item(1),
        "REPEATS",
        json.dumps(make_response_item(3)),
        [make_response_item(4)],
    ).replace('"REPEATS"', duplicate_key_item)
    parsed_df = collection.with_fares(responses(spark, (0, text)))
    assert column(parsed_df, "outcome") == ["ok"]
    assert column(collection.explode_fares(parsed_df), "price") == [1.0, 2.0]


def test_audit_flags_responses_superseded_by_rerun(spark):
    responses_df = responses(
        spark,
        (0, body(make_response_item(1), make_response_item(1))),
        (0, body(make_response_item(2))),
        (1, body(make_response_item(3))),
    )
    audit_df = collection.audit_reruns(responses_df.union(responses_df))
    assert "fetched_at" in audit_df.columns
    expected = [(0, 1.0, True), (0, 1.0, True), (1, 2.0, False), (2, 3.0, False)]
    assert_rows_equal(audit_df.select("response_id", "price", "superseded"), expected)


def test_depart_date_ignores_timezone_offset(spark):
    item = {"depart_date": "2025-02-05T23:40:00-08:00", "value": 1}
    fares_df = collection.flatten_price_responses(responses(spark, (0, body(item))))
    assert column(fares_df, "depart_date") == [day(30)]


def test_horizon_is_inclusive_and_has_no_lower_bound(spark):
    response_body = body(
        make_response_item(1, -1),
        make_response_item(2, 150),
        make_response_item(3, 151),
    )
    assert column(
        collection.flatten_price_responses(responses(spark, (0, response_body))),
        "price",
    ) == [1, 2]
    fares_df = make_fact_df(
        spark, [make_fare(0, 1.0, departs=d) for d in (-1, 150, 151)]
    )
    assert column(collection.filter_within_horizon(fares_df), "lead_time_days") == [
        -1,
        150,
    ]


def test_body_must_be_single_complete_json_object(spark):
    valid = body(make_response_item(1))
    outcomes = {valid: "ok", f"\n{valid} ": "ok", body(): "no_data", "{}": "no_data"}
    malformed = [
        valid[:-1],
        valid + "}",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
        "",
    ]
    suffixes = [',"more":1', '],"x":[1', "]", "," + valid, ',{"_seal":"0"}]']
    outcomes |= dict.fromkeys(
        [*malformed, *(valid + suffix for suffix in suffixes), None], "error"
    )
    non_array_payloads = [
        {"success": True, "data": data} for data in ("[1]", {"a": [1]}, 7)
    ]
    outcomes |= dict.fromkeys(map(json.dumps, non_array_payloads), "no_data")
    parsed_df = collection.parse_responses(
        responses(spark, *[(0, text) for text in outcomes])
    )
    assert column(parsed_df, "outcome", "response_id") == list(outcomes.values())


def test_rerun_overwrites_only_requested_date_partitions(spark, tmp_path):
    output_path = str(tmp_path / "snapshots")

    def run_collection(name, *day_body_pairs, days=None):
        responses(spark, *day_body_pairs).write.parquet(str(tmp_path / name))
        collect_snapshots(spark, str(tmp_path / name), output_path, days)
        return read_daily_snapshots(spark, output_path).select("search_date", "price")

    run_collection("first", *[(d, body(make_response_item(10))) for d in range(3)])
    rerun = [
        (0, body(make_response_item(20))),
        (1, "<html>503</html>"),
        (2, body(make_response_item(30))),
    ]
    assert_rows_equal(
        run_collection("rerun", *rerun, days=[day(0), day(1)]),
        [(day(0), 20.0), (day(2), 10.0)],
    )

    for part_file in (tmp_path / "snapshots").glob("*/*.csv"):
        assert part_file.read_text().splitlines()[0] == ",".join(schemas.SNAPSHOT.names)
    merged_df = merge_snapshot_files(spark, output_path).fares.select(
        "source_name", "price"
    )
    assert_rows_equal(
        merged_df,
        [
            (f"flight_prices_{day(0)}.csv", "20.0"),
            (f"flight_prices_{day(2)}.csv", "10.0"),
        ],
    )


def test_origin_codes_round_trip_through_snapshot_files(spark, tmp_path):
    codes = [
        "",
        " a\t",
        'q"u,o',
        "line\nbreak",
        "cr\r\nlf",
        "cr\ronly",
        "#hash",
        "back\\",
    ]
    rows = [
        (i, code, "B", day(0), make_timestamp(0), body(make_response_item(None)))
        for i, code in enumerate(codes)
    ]
    make_df(spark, rows, schemas.PRICE_RESPONSES).write.parquet(str(tmp_path / "in"))
    snapshots_df = collect_snapshots(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows_equal(
        snapshots_df.select("origin", "price"), [(code, None) for code in codes]
    )
