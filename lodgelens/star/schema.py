"""The three star schema tables, derived from cleaned listings and a cleaned calendar.

Rows are not deduplicated by key: a listing id that occurs twice produces two fact rows for each night.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import occupied_flag
from lodgelens.operators.joins import prepare_many_to_many_join

HOST_COLUMNS = (
    "host_id",
    "host_name",
    "host_since",
    "host_location",
    "host_response_time",
    "host_response_rate",
    "host_acceptance_rate",
    "host_is_superhost",
    "host_total_listings_count",
)
LISTING_COLUMNS = (
    "listing_id",
    "name",
    "host_id",
    "neighbourhood",
    "room_type",
    "property_type",
    "accommodates",
    "bedrooms",
    "beds",
    "listing_price",
    "latitude",
    "longitude",
    "amenities",
)
_STAR_COLUMN_RENAMES = {
    "id": "listing_id",
    "neighbourhood_cleansed": "neighbourhood",
    "price": "listing_price",
    "host_listings_count": "host_total_listings_count",
}
_OPTIONAL_RATES = ("host_response_rate", "host_acceptance_rate")


def build_host_dimension(cleaned: DataFrame) -> DataFrame:
    """Return one row per distinct host version. Conflicting host attributes across listings produce multiple rows."""
    missing_cols = {
        name: F.lit(None).cast("double")
        for name in _OPTIONAL_RATES
        if name not in cleaned.columns
    }
    return (
        _rename_to_star_columns(cleaned)
        .withColumns(missing_cols)
        .filter("host_id IS NOT NULL")
        .select(*HOST_COLUMNS)
        .distinct()
    )


def build_listing_dimension(cleaned: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return one row per cleaned listing, with the available dimension columns and the extra columns in `also`."""
    renamed = _rename_to_star_columns(cleaned)
    available_cols = renamed.columns
    return renamed.select(
        *(name for name in LISTING_COLUMNS if name in available_cols), *also
    )


def calendar_fact(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join calendar rows to their listing's price, dropping rows with no matching listing."""
    return make_fact_builder(listings)(calendar)


def make_fact_builder(listings: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Profile `listings` for the join once, and return a function that builds the `calendar_fact` for any calendar."""
    join_prices = prepare_many_to_many_join(
        listings.selectExpr("listing_id", "listing_price AS price"), "listing_id"
    )
    occupied = occupied_flag(F.col("available"))
    return lambda calendar: join_prices(
        calendar.select("listing_id", "date", "available")
    ).withColumn("occupied", occupied)


def _rename_to_star_columns(cleaned: DataFrame) -> DataFrame:
    # Full exports already use some of the target names, so drop those columns to avoid collisions.
    return cleaned.drop(*_STAR_COLUMN_RENAMES.values()).withColumnsRenamed(
        _STAR_COLUMN_RENAMES
    )
