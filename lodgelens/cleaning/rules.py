"""Cleaning rules. Columns without a rule pass through unchanged, and duplicate rows are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.functions.parsing import (
    pushdown_barrier,
    parse_availability,
    parse_date,
    parse_percent,
    parse_price,
    required,
)
from lodgelens.operators.quantiles import column_medians

LISTING_PARSERS = {
    "price": parse_price,
    "host_since": parse_date,
    "host_response_rate": parse_percent,
    "host_acceptance_rate": parse_percent,
}
IMPUTED_COLUMNS = ("bedrooms", "beds")
# Used when a column has no non-null values to compute a median from.
IMPUTATION_FALLBACKS = {"bedrooms": 1.0}


def clean_listings(raw_df: DataFrame, bbox: BoundingBox = MARKET_BOX) -> DataFrame:
    """Parse and impute raw listings, then keep those inside `bbox` that have a positive price.

    Order matters: medians are computed over all rows, including those filtered out afterwards.
    """
    return filter_valid_prices(
        filter_within_bounds(parse_listings(impute_capacities(raw_df)), bbox)
    )


def parse_listings(raw_df: DataFrame) -> DataFrame:
    """Parse the price, host start date and host rate columns, skipping any not present in `raw_df`."""
    input_columns = raw_df.columns
    return raw_df.withColumns(
        {
            name: parse(F.col(name))
            for name, parse in LISTING_PARSERS.items()
            if name in input_columns
        }
    )


def impute_capacities(listings: DataFrame) -> DataFrame:
    """Impute null bedrooms and beds with their exact medians. Requires one scan, unless both columns are absent."""
    columns = [name for name in IMPUTED_COLUMNS if name in listings.columns]
    if not columns:
        return listings
    fill_values = IMPUTATION_FALLBACKS | column_medians(listings, columns)
    return listings.withColumns(
        {
            name: F.coalesce(name, F.lit(fill_values[name]))
            for name in columns
            if name in fill_values
        }
    )


def filter_within_bounds(
    listings: DataFrame, bbox: BoundingBox = MARKET_BOX
) -> DataFrame:
    """Drop listings whose coordinates are null or outside the bounding box."""
    return listings.filter(bbox.contains_point())


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Drop rows whose parsed price is null, zero or negative."""
    return df.withColumn("price", pushdown_barrier("price")).filter("price > 0")


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Drop rows whose parsed date is null."""
    return df.withColumn("date", pushdown_barrier("date")).filter("date IS NOT NULL")


def clean_calendar(raw_df: DataFrame) -> DataFrame:
    """Parse the date and availability flag of a batch or stream. Keeps all rows, but fails on a null `listing_id`."""
    return raw_df.withColumns(
        {
            "listing_id": required(
                F.col("listing_id"), "A calendar record has no whole listing_id."
            ),
            "date": parse_date(F.col("date")),
            "available": parse_availability(F.col("available")),
        }
    )


def clean_calendar_updates(raw_df: DataFrame) -> DataFrame:
    """Clean bookings and cancellations, dropping those with a missing or unparseable date."""
    return filter_valid_dates(clean_calendar(raw_df))
