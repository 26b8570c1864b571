"""Price surface and drift reports for a fitted price model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import (
    filter_within_bounds,
    filter_valid_prices,
    parse_listings,
)
from lodgelens.functions.geo import MARKET_BOX, BoundingBox, cell_centre, grid_cell
from lodgelens.functions.statistics import prediction_errors
from lodgelens.pricing.model import PriceModel
from lodgelens.pricing.requests import FORM_DEFAULTS
from lodgelens.star.complete_rows import CAPACITY_COLUMNS, with_integer_capacities


def price_surface(model: PriceModel, training_df: DataFrame) -> DataFrame:
    """Predict the price of the form's default listing at the centre of each grid cell that has training rows."""
    cell_columns = grid_cell()
    cells_df = (
        training_df.withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(F.count("*").alias("n"), F.avg("price").alias("mean_price"))
    )
    default_features = cell_centre() | {
        name: F.lit(FORM_DEFAULTS[name]) for name in CAPACITY_COLUMNS
    }
    return model.predict(
        cells_df.withColumns(default_features), "recommended_price"
    ).drop(*default_features)


def weekly_drift(
    model: PriceModel, raw_scrapes_df: DataFrame, bounds: BoundingBox = MARKET_BOX
) -> DataFrame:
    """Compute weekly prediction errors on later scrapes.

    Weeks start on Monday. Scrapes with missing features are dropped, not imputed.
    """
    scrapes_df = parse_listings(
        raw_scrapes_df.select("update_id", "scraped_at", "price", *model.features)
    )
    # Rows with the same update_id are duplicates of a single delivery.
    valid_df = (
        filter_valid_prices(filter_within_bounds(scrapes_df, bounds))
        .dropna(subset=model.features)
        .distinct()
    )
    return (
        model.predict(with_integer_capacities(valid_df))
        .groupBy(F.expr("trunc(date(scraped_at), 'week') AS week_start"))
        .agg(
            F.count("*").alias("n"),
            F.avg("price").alias("mean_price"),
            F.avg("predicted_price").alias("mean_predicted"),
            *prediction_errors(F.col("predicted_price"), F.col("price")),
        )
        .drop("mean_error")
        .orderBy("week_start")
    )
