"""Serve stage: build the datasets for the dashboard's overview and location pages from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.market import maps, overview, prices
from lodgelens.operators.combining import union_all
from lodgelens.sources.workspace import Workspace


def refresh_dashboard(workspace: Workspace) -> DataFrame:
    """Overwrite the five dashboard datasets and return the row count and price range of each."""
    listings_df = workspace.star.read("dim_listings")
    fact_df = workspace.star.read("fact_calendar")
    datasets = workspace.dashboard.write_all(
        {
            "kpis": overview.market_kpis(listings_df),
            "room_prices": prices.capped_prices(listings_df).select(
                "room_type", "price"
            ),
            "daily_trend": prices.compute_daily_price_trend(fact_df),
            "map_points": maps.map_points(listings_df, band=None).select(
                "latitude", "longitude", "price", "room_type"
            ),
            "ranking": overview.neighbourhood_ranking(listings_df),
        }
    )
    return union_all([_summarise_data_set(name, df) for name, df in datasets.items()])


def _summarise_data_set(name: str, df: DataFrame) -> DataFrame:
    price_col = "price" if "price" in df.columns else "avg_price"
    return df.select(
        F.lit(name).alias("data_set"),
        F.count("*").alias("row_count"),
        F.min(price_col).alias("min_price"),
        F.max(price_col).alias("max_price"),
    )
