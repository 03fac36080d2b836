"""Plan the daily collection and parse fare API responses into fares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from faretide.functions.text import finite_or_null, extract_local_date
from faretide.operators.joins import first_per_group

DAYS_AHEAD = 150
REQUEST_KEY = ("origin", "destination", "search_date")

# Items are first read as JSON strings so that a malformed item does not affect the rest. Variants
# preserve JSON types, distinguishing `true` from `"true"`, numbers from strings and null from absent.
BODY_SCHEMA = "struct<success: variant, data: array<string>, _seal: string>"
ITEM_SCHEMA = "struct<depart_date: string, value: variant>"

_ESCAPED_QUOTE = r'\\(?:[\\"]|u0022)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def route_pairs(cities: DataFrame) -> DataFrame:
    """Return every directed route between two watched cities.

    The output is quadratic in the size of the watch list, so any practical list fits in a single
    array. Origins are repartitioned across tasks before their destinations are exploded.
    """
    watched = cities.filter("watched").agg(collect_set("code").alias("codes"))
    origins = watched.select(explode("codes").alias("origin"), "codes").repartition(
        "origin"
    )
    destinations = array_remove("codes", col("origin"))
    return origins.select("origin", explode(destinations).alias("destination"))


def _latest_first_order() -> list[Column]:
    return [desc("fetched_at"), desc("response_id")]


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per route and day. Even a failed rerun supersedes the original."""
    return first_per_group(responses, REQUEST_KEY, _latest_first_order())


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with its `outcome` (`ok`, `no_data` or `error`) and its JSON `items`."""
    # Replace escaped quotes so that a string item cannot be parsed as an object.
    sanitized_body = regexp_replace("body", _ESCAPED_QUOTE, "_")
    # `from_json` returns partial results for truncated input and ignores trailing text. To detect
    # both, append the body's hash as a sentinel, which is only reached after one valid JSON value.
    sentinel = xxhash64("body").cast("string")
    envelope = concat(
        lit("["), sanitized_body, lit(',{"_seal":"'), sentinel, lit('"}]')
    )
    parsed = from_json(envelope, f"array<{BODY_SCHEMA}>", _STRICT_JSON_OPTIONS)

    body = get("_parsed", 0)
    is_valid = get("_parsed", 1)["_seal"].eqNullSafe(sentinel) & body.isNotNull()
    items = when(is_valid & (to_json(body["success"]) == "true"), body["data"])
    outcome = (
        when(~is_valid, "error").when(size("items") > 0, "ok").otherwise("no_data")
    )
    return (
        responses.withColumn("_parsed", parsed)
        .withColumn("items", items)
        .withColumn("outcome", outcome)
        .drop("body", "_parsed")
    )


def _parse_fare(item: Column) -> Column:
    is_number = ~schema_of_variant(item["value"]).isin("STRING", "BOOLEAN")
    price = finite_or_null(when(is_number, item["value"].try_cast("double")))
    fare = struct(
        extract_local_date(item["depart_date"]).alias("depart_date"),
        price.alias("price"),
    )
    return when(item["value"].isNotNull(), fare)


def with_fares(responses: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Replace `body` with its `outcome` and an array of the valid `fares` within the horizon.

    An item needs a `value` field and a parseable departure date. The local date is used regardless
    of time zone. A non-numeric value produces a fare with a null price.
    """
    items = transform(
        "items", lambda item: from_json(item, ITEM_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    fares = F.filter(
        transform(items, _parse_fare),
        lambda fare: _is_within_horizon(fare["depart_date"], days_ahead),
    )
    return parse_responses(responses).withColumn("fares", fares).drop("items")


def _is_within_horizon(depart_date: Column, days_ahead: int) -> Column:
    return datediff(depart_date, "search_date") <= days_ahead


def filter_within_horizon(df: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Keep departures up to `days_ahead` days after the search date, including past departures."""
    return df.filter(_is_within_horizon(col("depart_date"), days_ahead))


def explode_fares(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode `fares` into one snapshot row per element, appending the columns in `keep`."""
    return responses.select(*REQUEST_KEY, inline(coalesce("fares", array())), *keep)


def flatten_price_responses(
    responses: DataFrame, days_ahead: int = DAYS_AHEAD
) -> DataFrame:
    """Return one snapshot row per valid item, skipping invalid responses and items."""
    return explode_fares(with_fares(responses, days_ahead))


def audit_reruns(responses: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Return every response's fares with its ID, fetch time and whether a rerun `superseded` it.

    Duplicate deliveries of the same response are dropped.
    """
    window = Window.partitionBy(*REQUEST_KEY).orderBy(*_latest_first_order())
    rank = F.rank().over(window)
    row_number = F.row_number().over(window)
    flags = {"superseded": rank > 1, "_is_first_delivery": row_number == rank}
    deduplicated = (
        with_fares(responses, days_ahead)
        .withColumns(flags)
        .filter("_is_first_delivery")
    )
    return explode_fares(deduplicated, keep=["response_id", "fetched_at", "superseded"])


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses, routes and items per search date and outcome.

    Response bodies are parsed before deduplication to avoid shuffling them.
    """
    n_items = when(col("outcome") == "ok", size("items")).otherwise(0).alias("n_items")
    parsed = parse_responses(responses).select(
        "response_id", *REQUEST_KEY, "outcome", n_items
    )
    return (
        parsed.distinct()
        .groupBy("search_date", "outcome")
        .agg(
            count("*").alias("responses"),
            count_distinct("origin", "destination").alias("routes"),
            F.sum("n_items").alias("n_items"),
        )
    )


def collection_coverage(
    cities: DataFrame, responses: DataFrame, days_ahead: int = DAYS_AHEAD
) -> DataFrame:
    """Count the days each watched route was requested and the days it returned fares.

    Fares are counted before selecting the latest responses to avoid shuffling response bodies.
    """
    route_keys = ["origin", "destination"]
    fare_counts = with_fares(responses, days_ahead).withColumn(
        "n_fares", array_size("fares")
    )
    latest_responses = get_latest_responses(fare_counts.drop("fares"))
    has_fares = col("n_fares") > 0
    route_stats = latest_responses.groupBy(*route_keys).agg(
        count("*").alias("days_asked"),
        count_if(has_fares).alias("days_with_fares"),
        F.sum("n_fares").alias("n_fares"),
        F.max(when(has_fares, col("search_date"))).alias("last_fare_date"),
    )
    coverage = route_pairs(cities).join(route_stats, route_keys, "left")
    return coverage.fillna(0, ["days_asked", "days_with_fares", "n_fares"])
