"""Complete-case filtering of the listing dimension for statistical analysis and model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import truncate_to_int
from lodgelens.star.measures import MEASURES

CAPACITY_COLUMNS = ("accommodates", "bedrooms", "beds")
GROUPING_COLUMNS = ("neighbourhood", "room_type")


def with_log_price(listings: DataFrame) -> DataFrame:
    """Add `price` and `log_price`. Prices are right-skewed, so every model is fitted on the log price."""
    return listings.selectExpr(
        "*", "listing_price AS price", "ln(listing_price) AS log_price"
    )


def analysis_rows(listings: DataFrame) -> DataFrame:
    """Drop listings with a missing capacity value and add the log price. Fractional capacities are preserved."""
    return with_log_price(listings.dropna(subset=list(CAPACITY_COLUMNS)))


def with_integer_capacities(df: DataFrame) -> DataFrame:
    """Truncate the capacity columns to integers, as the models expect."""
    return df.withColumns(
        {name: truncate_to_int(F.col(name)) for name in CAPACITY_COLUMNS}
    )


def training_rows(enriched_listings: DataFrame) -> DataFrame:
    """Build the price and segmentation training set from listings with all capacity values and calendar data."""
    complete_cases = with_integer_capacities(
        analysis_rows(enriched_listings).filter("occupancy_rate IS NOT NULL")
    )
    return complete_cases.select(
        "listing_id",
        "price",
        "log_price",
        "latitude",
        "longitude",
        *CAPACITY_COLUMNS,
        *MEASURES,
        *GROUPING_COLUMNS,
    )
