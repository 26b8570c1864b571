"""Star stage: build and publish the star schema from the cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lodgelens.operators.combining import count_table_rows
from lodgelens.sources.workspace import Warehouse, Workspace
from lodgelens.star.measures import enrich_listings
from lodgelens.star.schema import (
    calendar_fact,
    build_host_dimension,
    build_listing_dimension,
)

STAR_TABLES = ("dim_hosts", "dim_listings", "fact_calendar")


def build_star(workspace: Workspace) -> DataFrame:
    """Publish the star schema from the workspace's cleaned tables and return each table's row count."""
    listings_df = workspace.processed.read("listings")
    calendar_df = workspace.processed.read("calendar")
    return count_table_rows(publish_star(workspace.star, listings_df, calendar_df))


def publish_star(
    warehouse: Warehouse,
    listings_df: DataFrame,
    calendar_df: DataFrame,
    table_names: Sequence[str] = STAR_TABLES,
) -> dict[str, DataFrame]:
    """Overwrite the given star schema tables and return DataFrames that read them."""
    return warehouse.write_all(build_star_tables(listings_df, calendar_df, table_names))


def build_star_tables(
    listings_df: DataFrame,
    calendar_df: DataFrame,
    table_names: Sequence[str] = STAR_TABLES,
) -> dict[str, DataFrame]:
    """Build the given tables from cleaned data. The listing dimension is enriched here so it is written only once."""
    listing_dim_df = build_listing_dimension(listings_df)
    builders = {
        "dim_hosts": lambda: build_host_dimension(listings_df),
        "dim_listings": lambda: enrich_listings(listing_dim_df, calendar_df),
        "fact_calendar": lambda: calendar_fact(listing_dim_df, calendar_df),
    }
    return {name: builders[name]() for name in table_names}


def refresh_measures(warehouse: Warehouse, calendar_df: DataFrame) -> DataFrame:
    """Add or recompute occupancy and revenue in the published listing dimension, leaving other columns unchanged."""
    return warehouse.write(
        "dim_listings", enrich_listings(warehouse.read("dim_listings"), calendar_df)
    )


def register_star_views(workspace: Workspace) -> None:
    """Register the published tables as temporary views with unqualified names. No metastore is required."""
    for name in STAR_TABLES:
        workspace.star.read(name, partition_column=True).createOrReplaceTempView(name)
