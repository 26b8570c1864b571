"""Raw input schemas, as mappings of column name to Spark type. String columns are not yet cleaned."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTINGS = {
    "id": "bigint",
    "name": "string",
    "description": "string",
    "host_id": "bigint",
    "host_name": "string",
    "host_since": "string",
    "host_location": "string",
    "host_response_time": "string",
    "host_response_rate": "string",
    "host_acceptance_rate": "string",
    "host_is_superhost": "string",
    "host_listings_count": "int",
    "neighbourhood_cleansed": "string",
    "room_type": "string",
    "property_type": "string",
    "accommodates": "int",
    "bedrooms": "double",
    "beds": "double",
    "price": "string",
    "latitude": "double",
    "longitude": "double",
    "amenities": "string",
}

_NIGHT_FIELDS = {"listing_id": "bigint", "date": "string", "available": "string"}
_SCRAPE_FIELDS = {"update_id": "bigint", "scraped_at": "timestamp_ntz"}
# Updates are ordered by scrape time, with arrival order as the tiebreaker.
SCRAPE_ORDER = ("scraped_at", "update_id")

CALENDAR = {**_NIGHT_FIELDS, "price": "string", "minimum_nights": "int"}
NEIGHBOURHOODS = {"neighbourhood": "string", "neighbourhood_group": "string"}

TABLES = {
    "listings": LISTINGS,
    "calendar_days": CALENDAR,
    "listing_updates": {**_SCRAPE_FIELDS, **LISTINGS},
    "calendar_updates": {**_SCRAPE_FIELDS, **_NIGHT_FIELDS},
    "feed_files": {
        "delivery_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "file_name": "string",
        "kind": "string",
        "content": "string",
    },
    "price_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "accommodates": "double",
        "bedrooms": "double",
        "beds": "double",
    },
    "reviews": {"listing_id": "bigint", "date": "string"},
    "neighbourhoods": NEIGHBOURHOODS,
    "neighbourhood_shapes": {"neighbourhood": "string", "geojson": "string"},
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def with_null_scrape_columns(export_df: DataFrame) -> DataFrame:
    """Add null `update_id` and `scraped_at` columns to a full export so that any update takes precedence."""
    return export_df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in _SCRAPE_FIELDS.items()
        }
    )
