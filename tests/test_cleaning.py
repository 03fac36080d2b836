"""Tests for parsing, casting and deduplicating fares. The corrupted values are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from faretide import schemas
from faretide.functions import dates, text
from faretide.functions.numeric import to_cents
from faretide.operators import cleaning
from tests.helpers import assert_rows_equal, column, day, make_df


def check_expression(spark, function, cases, data_type="string"):
    df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", function(col("value"))).collect()) == cases


def test_parse_price_accepts_only_finite_decimals(spark):
    valid = {
        " 12 ": 12,
        "4.12e2": 412,
        "+.5": 0.5,
        "7.": 7,
        "-1": -1,
        "\N{EM SPACE}3\n": 3,
    }
    invalid = [
        "abc",
        "NaN",
        "inf",
        "12d",
        "1,50",
        "1e999",
        "0x10",
        "1 2",
        "١٢",
        ".",
        "",
        None,
    ]
    check_expression(spark, text.parse_price, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "\t2025-05-01\N{NO-BREAK SPACE}": date(2025, 5, 1),
    }
    invalid = [
        "2025-02-30",
        "2025-5-1",
        "2025",
        "0000-01-01",
        "2025-05-01T10:00",
        "01/05/2025",
        None,
    ]
    check_expression(spark, text.parse_date, valid | dict.fromkeys(invalid))


def test_extracts_first_date_from_file_name(spark):
    cases = {
        "flight_prices_2025-05-01_2025-06-01.csv": date(2025, 5, 1),
        "flight_prices_2025-13-01_2025-06-01.csv": None,
        "notes.csv": None,
    }
    check_expression(spark, text.date_in_name, cases)


def test_glob_supports_only_star_and_question_mark_wildcards(spark):
    cases = {"a_1.csv": True, "a_1 (2).csv": True, "a_.csv": False, "ab1.csv": False}
    cases |= {"A_1.csv": False, "a_1.csv.bak": False}
    check_expression(spark, lambda name: text.matches_glob(name, "a_?*.csv"), cases)


def test_lead_bands(spark):
    cases = {
        -1: "00–07",
        7: "00–07",
        8: "08–14",
        42: "29–42",
        60: "43–60",
        61: "61+",
        None: "61+",
    }
    check_expression(spark, dates.lead_band, cases, "int")


def test_to_cents_rounds_half_up_despite_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        1.0049999999999997: 1.01,
        1.00499: 1.0,
        -1.005: -1.01,
        1e30: 1e30,
    }
    check_expression(spark, to_cents, cases, "double")


def test_route_requires_origin_and_destination(spark):
    codes_df = make_df(
        spark, [("\tdxb ", "sin"), (None, "SIN")], "origin string, destination string"
    )
    assert_rows_equal(
        cleaning.with_route(codes_df),
        [("\tdxb ", "sin", "DXB-SIN"), (None, "SIN", None)],
    )
    normalized_df = cleaning.with_route(codes_df, normalize_codes=True)
    assert_rows_equal(normalized_df, [("DXB", "SIN", "DXB-SIN"), (None, "SIN", None)])


def test_deduplicates_on_parsed_values_and_keeps_first_source_name(spark):
    quotes = [("100", "b"), ("100.0", "a"), ("101", "b"), ("n/a", "d"), (None, "c")]
    raw_rows = [
        ("A", "B", "2025-01-06", "2025-01-05", price, name) for price, name in quotes
    ]
    fact_df = cleaning.build_fact(make_df(spark, raw_rows, schemas.RAW_FARES))
    result = fact_df.select("price", "source_name", "lead_time_days")
    assert_rows_equal(result, [(100.0, "a", -1), (101.0, "b", -1), (None, "c", -1)])


def test_schema_error_names_missing_column(spark):
    with pytest.raises(schemas.SchemaError, match=r"missing columns \['price'\]"):
        cleaning.build_fact(make_df(spark, [], schemas.RAW_FARES).drop("price"))


def test_unions_snapshots_by_column_name(spark):
    dfs = [
        make_df(spark, [(1, 2)], "a int, b int"),
        make_df(spark, [(2, 1)], "b int, a int"),
    ]
    assert_rows_equal(cleaning.union_snapshots(dfs), [(1, 2), (1, 2)])


def test_model_input_accepts_aliased_or_canonical_columns(spark):
    rows = [
        ("a-b", " 2025-01-06", "2025-01-08", p)
        for p in (-1.0, 0.0, 1.0, float("nan"), None)
    ]
    aliased_df = make_df(spark, rows, schemas.FARE_CHECKS)
    for fares_df in (
        aliased_df,
        aliased_df.toDF("route_id", "snapshot_date", "depart_date", "price"),
    ):
        assert_rows_equal(
            cleaning.prepare_model_input(fares_df), [("a-b", day(2), day(0), 1.0)]
        )


def test_strict_mode_raises_on_malformed_but_not_missing_dates(spark):
    rows = [
        ("A-B", snapshot_date, "2025-01-08", 1.0)
        for snapshot_date in ("2025-01-06", " ", None)
    ]
    assert (
        cleaning.prepare_model_input(
            make_df(spark, rows, schemas.FARE_CHECKS), True
        ).count()
        == 1
    )

    checks_df = make_df(
        spark, [*rows, (None, "soon", "2025-01-08", 0.0)], schemas.FARE_CHECKS
    )
    assert column(cleaning.get_rejected_model_input(checks_df), "snapshot_date") == [
        "soon"
    ]
    with pytest.raises(SparkRuntimeException, match="unreadable date.*soon"):
        cleaning.prepare_model_input(checks_df, strict=True).collect()
