"""Enrich fares with calendar, lead-time band, holiday and currency columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnan,
    isnotnull,
    month,
    weekday,
    when,
)

from faretide.functions import dates
from faretide.functions.text import normalize_code
from faretide.operators.joins import asof_join, first_per_group

BASE_CURRENCY = "USD"


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add `dow` (Monday is 0), `month` and the 0/1 flag `is_weekend`, derived from `date_col`."""
    return df.withColumns(
        {
            "dow": weekday(date_col),
            "month": month(date_col),
            "is_weekend": dates.is_weekend(date_col).cast("int"),
        }
    )


def with_lead_band(df: DataFrame) -> DataFrame:
    """Add `lead_band` by binning `lead_time_days`."""
    return df.withColumn("lead_band", dates.lead_band(col("lead_time_days")))


def with_holiday_flag(
    df: DataFrame,
    holidays: DataFrame,
    date_col: str = "snapshot_date",
    out: str = "is_holiday",
) -> DataFrame:
    """Add a flag that is 1 if the date is a `holiday_date`, 0 if not and null for a null date."""
    # Deduplicate by date to bound the broadcast size and keep the join from duplicating fares.
    holiday_dates = broadcast(
        holidays.select(col("holiday_date").alias("_holiday")).distinct()
    )
    is_holiday = when(isnotnull(date_col), isnotnull("_holiday").cast("int"))
    joined = df.join(holiday_dates, col(date_col) == col("_holiday"), "left")
    return joined.withColumn(out, is_holiday).drop("_holiday")


def standardize_currency(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `price_usd` using the latest positive exchange rate on or before each search date.

    If a day has several rates, the most recently published one is used. `rate_date` and
    `usd_per_unit` record the applied rate. Fares with no matching rate are kept, with nulls.
    """
    currency = normalize_code(col("currency"))
    valid_rates = rates.filter((col("usd_per_unit") > 0) & ~isnan("usd_per_unit"))
    daily_rates = first_per_group(
        valid_rates.withColumn("currency", currency),
        ["currency", "rate_date"],
        [desc("published_at"), desc("usd_per_unit")],
    ).select("currency", "rate_date", "usd_per_unit")
    fares = df.withColumn("currency", currency)
    joined = asof_join(fares, daily_rates, ["currency"], "search_date", "rate_date")

    is_base_currency = col("currency") == BASE_CURRENCY
    rate = when(is_base_currency, 1.0).otherwise(col("usd_per_unit"))
    return joined.select(
        *df.columns,
        when(~is_base_currency, col("rate_date")).alias("rate_date"),
        rate.alias("usd_per_unit"),
        (col("price") * rate).alias("price_usd"),
    )
