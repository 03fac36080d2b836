"""Data-quality profiles and summary tables for the exploratory charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sqrt,
    std,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from faretide import schemas
from faretide.functions import text
from faretide.operators.cleaning import drop_incomplete, type_fares
from faretide.operators.quantiles import quantiles_from_counts
from faretide.schemas import DOUBLE, FARE_KEY, INT, LONG
from faretide.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
RANGE_COLUMNS = ("search_date", "depart_date", "price", "lead_time_days")

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_HISTOGRAM_SCHEMA = schemas.build_schema(
    bin=INT, lower_edge=DOUBLE, upper_edge=DOUBLE, n=LONG
)


def _aggregate_per_column(
    df: DataFrame, measures: dict[str, dict[str, Column]]
) -> DataFrame:
    """Evaluate every column's aggregates in one pass and return one row per column."""
    rows = [
        struct(
            lit(column).alias("column_name"),
            *[m.alias(name) for name, m in aggs.items()],
        )
        for column, aggs in measures.items()
    ]
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_df = df.select(*[col(name).cast("double") for name in names])
    agg_funcs = {
        "n": count,
        "mean": avg,
        "std": std,
        "min_value": F.min,
        "max_value": F.max,
    }
    moments = _aggregate_per_column(
        numeric_df,
        {
            name: {stat: func(name) for stat, func in agg_funcs.items()}
            for name in names
        },
    )
    counts = (
        numeric_df.unpivot([], names, "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    quartiles = quantiles_from_counts(counts, ["column_name"], "value", QUARTILES)
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def _null_measures(name: str, data_type: str) -> dict[str, Column]:
    return {
        "data_type": lit(data_type),
        "n_filled": count(name),
        "n_null": count("*") - count(name),
    }


def null_profile(df: DataFrame) -> DataFrame:
    """Return the data type, non-null count and null count of each column."""
    return _aggregate_per_column(
        df, {name: _null_measures(name, dtype) for name, dtype in df.dtypes}
    )


def profile_cast_failures(raw: DataFrame) -> DataFrame:
    """Return the `null_profile` of typed fares, plus the count of values missing before casting.

    The difference between `n_null` and `n_raw_null` is the number of values that failed to parse.
    """
    raw_names = schemas.RAW_FARES.names
    missing_flags = {
        f"_no_{name}": text.empty_to_null(col(name)).isNull() for name in raw_names
    }
    measures = {}
    for field in schemas.FACT:
        n_raw_null = (
            count_if(f"_no_{field.name}") if field.name in raw_names else lit(None)
        )
        typed_measures = _null_measures(field.name, field.dataType.simpleString())
        measures[field.name] = typed_measures | {
            "n_raw_null": n_raw_null.cast("bigint")
        }
    return _aggregate_per_column(type_fares(raw.withColumns(missing_flags)), measures)


def _value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the count `n` of each `value` per column, so only distinct values need parsing."""
    unpivoted = df.unpivot(
        list(by), [schemas.column(c) for c in columns], "column_name", "value"
    )
    return unpivoted.groupBy(*by, "column_name", "value").agg(count("*").alias("n"))


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))


def _type_measures() -> dict[str, Column]:
    """Build type-inference aggregates over `_value_counts`. Blank values match any type."""
    value = col("value")
    n_values = _weighted_count_if(text.strip(value) != "")
    is_number = text.parse_price(value).isNotNull()
    is_date = text.parse_date(value).isNotNull()

    def infer_type(default: str, checks: dict[str, Column]) -> Column:
        candidates = [
            when((n_values > 0) & (_weighted_count_if(is_valid) == n_values), dtype)
            for dtype, is_valid in checks.items()
        ]
        return coalesce(*candidates, lit(default))

    is_integer = text.is_integer(value)
    integer_checks = {
        t: is_integer & text.strip(value).try_cast(t).isNotNull()
        for t in ("bigint", "decimal(38,0)")
    }
    return {
        "inferred_type": infer_type(
            "text", {"integer": is_integer, "number": is_number, "date": is_date}
        ),
        "n_values": n_values,
        "n_number": _weighted_count_if(is_number),
        "n_date": _weighted_count_if(is_date),
        "storage_type": infer_type(
            "string",
            integer_checks
            | {"string": is_integer, "double": is_number, "date": is_date},
        ),
    }


def infer_column_types(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = ("source_name",),
    with_storage_type: bool = False,
) -> DataFrame:
    """Infer the narrowest of integer, number, date and text that fits every value of a text column.

    `with_storage_type` adds the Spark type that stores all those values losslessly.
    """
    measures = [measure.alias(name) for name, measure in _type_measures().items()]
    inferred = _value_counts(df, columns, by).groupBy(*by, "column_name").agg(*measures)
    return inferred if with_storage_type else inferred.drop("storage_type")


def profile_raw_columns(df: DataFrame) -> DataFrame:
    """Profile each column as text: inferred type, null counts, mode and numeric summary.

    Values are compared exactly, and empty strings count as null. The numeric summary covers all
    values that parse as numbers, even if a few invalid values make the inferred type text.
    """
    names = df.columns
    string_df = df.select(
        *[text.empty_to_null(schemas.column(c).cast("string")).alias(c) for c in names]
    )
    raw_counts = _value_counts(string_df, names, by=())
    counts = materialize(
        raw_counts.withColumn("number", text.parse_price(col("value")))
    )

    is_not_null = isnotnull("value")
    type_measures = _type_measures()
    mode = F.min(when(is_not_null, struct((-col("n")).alias("minus_n"), "value")))
    column_stats = counts.groupBy("column_name").agg(
        type_measures["inferred_type"].alias("inferred_type"),
        _weighted_count_if(is_not_null).alias("n_filled"),
        _weighted_count_if(~is_not_null).alias("n_null"),
        count("value").alias("n_distinct"),
        mode["value"].alias("top_value"),
        (-mode["minus_n"]).alias("top_count"),
        type_measures["n_number"].alias("n_number"),
    )
    columns = df.sparkSession.tvf.posexplode(lit(names)).toDF("position", "column_name")
    return (
        columns.join(column_stats, "column_name", "left")
        .fillna(0)
        .fillna({"inferred_type": "text"})
        .join(_describe_numeric_from_counts(counts), "column_name", "left")
        .orderBy("position")
        .drop("position")
    )


def _describe_numeric_from_counts(counts: DataFrame) -> DataFrame:
    """Compute the `describe_numeric` statistics from the count `n` of each `number`."""
    n, number = col("n"), col("number")
    numeric_counts = (
        counts.filter(number.isNotNull())
        .groupBy("column_name", number)
        .agg(F.sum(n).alias("n"))
    )
    means = numeric_counts.groupBy("column_name").agg(
        (F.sum(n * number) / F.sum(n)).alias("mean")
    )
    sum_squares = F.sum(n * F.pow(number - col("mean"), 2))
    moments = (
        numeric_counts.join(broadcast(means), "column_name")
        .groupBy("column_name", "mean")
        .agg(
            sqrt(try_divide(sum_squares, F.sum(n) - 1)).alias("std"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )
    quartiles = quantiles_from_counts(
        numeric_counts, ["column_name"], "number", QUARTILES
    )
    summary = moments.join(quartiles, "column_name")
    return summary.select(
        "column_name", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def range_measures(columns: Sequence[str] = RANGE_COLUMNS) -> list[Column]:
    """Return the `range_profile` aggregates, for combining with others in one pass."""
    agg_funcs = {"min": F.min, "max": F.max}
    return [
        f(name).alias(f"{stat}_{name}")
        for name in columns
        for stat, f in agg_funcs.items()
    ]


def range_profile(fact: DataFrame, columns: Sequence[str] = RANGE_COLUMNS) -> DataFrame:
    """Return one row with the minimum and maximum of each column."""
    return fact.agg(*range_measures(columns))


def duplicate_report(df: DataFrame) -> DataFrame:
    """Return a one-row report of how many typed fares deduplication would remove."""
    rows_before = zeroifnull(F.sum("count"))
    rows_after = count("*")
    key_counts = df.groupBy(*FARE_KEY).count()
    return key_counts.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
    )


def dataset_summary(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with the row and route counts, and the first and last date."""
    return df.agg(
        count("*").alias("n"),
        count_distinct("route").alias("routes"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )


def snapshot_totals(fact: DataFrame) -> DataFrame:
    """Return control totals for reconciling a load: rows, routes and price sum per snapshot."""
    return fact.groupBy("snapshot_date").agg(
        count("*").alias("n"),
        count_distinct("route").alias("routes"),
        F.sum("price").alias("price_sum"),
    )


def price_histogram(df: DataFrame, bins: int = 40) -> DataFrame:
    """Count prices in equal-width bins from min to max; the last bin includes its upper edge."""
    prices = df.select("price").filter(isnotnull("price"))
    low, high = prices.agg(F.min("price"), F.max("price")).first()
    if low is None:
        return schemas.create_empty_df(df.sparkSession, _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + (high - low) * index / bins)

    # Rounding error can put a boundary price in the adjacent bin, so correct it against the edges.
    price = col("price")
    approx_bin = floor((price - low) / (high - low) * bins)
    index = (
        approx_bin
        - (price < bin_edge(approx_bin)).cast("int")
        + (price >= bin_edge(approx_bin + 1)).cast("int")
    )
    counts = prices.groupBy(least(index, lit(bins - 1)).alias("id")).count()
    all_bins = df.sparkSession.range(bins, numPartitions=1).join(counts, "id", "left")
    return all_bins.orderBy("id").select(
        col("id").cast("int").alias("bin"),
        bin_edge(col("id")).alias("lower_edge"),
        bin_edge(col("id") + 1).alias("upper_edge"),
        zeroifnull("count").alias("n"),
    )


def lead_price_points(df: DataFrame) -> DataFrame:
    """Count fares per lead time and price, for use in a scatter plot."""
    group_cols = ["lead_time_days", "price"]
    return (
        drop_incomplete(df, group_cols).groupBy(*group_cols).agg(count("*").alias("n"))
    )


def preview(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int = 10,
    number_as: str = "row_no",
) -> DataFrame:
    """Return the first `n` rows, numbered from 1. Keys given by name sort ascending, nulls last."""
    order = [asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(number_as), "*")


def top_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` routes with the most fares, breaking ties by name."""
    counts = (
        drop_incomplete(fact, ["route"]).groupBy("route").agg(count("*").alias("n"))
    )
    return preview(counts, [desc("n"), "route"], k, number_as="route_rank")


def busiest_route_trend(fact: DataFrame) -> DataFrame:
    """Return all prices for the route with the most fares, ordered by search date."""
    busiest = [row.route for row in top_routes(fact, k=1).collect()]
    trend = fact.filter(col("route").isin(busiest)).select(
        "route", "search_date", "price"
    )
    return trend.orderBy(asc_nulls_last("search_date"), "price")


def approx_route_quartiles(
    fact: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return approximate price quartiles per route, plus a grand total row with a null route."""
    estimates = percentile_approx("price", list(QUARTILES.values()), accuracy)
    return (
        drop_incomplete(fact, ["route", "price"])
        .rollup("route")
        .agg(
            count("*").alias("n"),
            F.min("price").alias("min_price"),
            *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max("price").alias("max_price"),
        )
    )


def approx_snapshot_summary(fact: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count rows per snapshot, with HyperLogLog estimates of distinct routes and itineraries.

    The default sketch takes at most 16 KB and has a standard error of 0.8%.
    """

    def estimate_distinct(condition: Column, *columns: str) -> Column:
        sketch = hll_sketch_agg(when(condition, xxhash64(*columns)), log2_registers)
        return hll_sketch_estimate(sketch)

    has_route = isnotnull("route")
    has_itinerary = has_route & isnotnull("depart_date")
    return fact.groupBy("snapshot_date").agg(
        count("*").alias("n"),
        estimate_distinct(has_route, "route").alias("routes"),
        estimate_distinct(has_itinerary, *schemas.ITINERARY_KEY).alias("itineraries"),
    )
