"""Validate price requests against the form's limits and recommend prices for the valid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.pricing.model import PriceModel

# Inclusive limits and default values of the request form.
CAPACITY_LIMITS = {"accommodates": (1, 16), "bedrooms": (1, 10), "beds": (1, 16)}
FORM_DEFAULTS = {
    "latitude": 52.3702,
    "longitude": 4.8952,
    "accommodates": 2,
    "bedrooms": 1,
    "beds": 1,
}


def validate_requests(
    requests_df: DataFrame, bounds: BoundingBox = MARKET_BOX
) -> DataFrame:
    """Add a `valid` flag and `reasons`, a comma-separated list of missing, fractional or out-of-range fields."""
    checks = {
        "latitude": F.col("latitude").between(bounds.south, bounds.north),
        "longitude": F.col("longitude").between(bounds.west, bounds.east),
    }
    for name, (low, high) in CAPACITY_LIMITS.items():
        checks[name] = F.expr(
            f"{name} BETWEEN {low} AND {high} AND {name} = rint({name})"
        )
    reasons = F.concat_ws(
        ",",
        *(F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()),
    )
    return requests_df.withColumn("reasons", reasons).withColumn(
        "valid", F.expr("reasons = ''")
    )


def price_valid_requests(model: PriceModel, validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from `validate_requests` with a `recommended_price` rounded to the nearest cent."""
    priced_df = model.predict(validated_df.filter("valid"), "recommended_price")
    return priced_df.withColumn("recommended_price", F.round("recommended_price", 2))


def recommend_prices(
    model: PriceModel, requests_df: DataFrame, bounds: BoundingBox = MARKET_BOX
) -> DataFrame:
    """Return every request, with a `recommended_price` if it is valid and rejection `reasons` otherwise."""
    validated_df = validate_requests(requests_df, bounds)
    return price_valid_requests(model, validated_df).unionByName(
        validated_df.filter("NOT valid"), allowMissingColumns=True
    )
