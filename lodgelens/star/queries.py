"""Star schema queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.cleaning.rules import IMPUTED_COLUMNS, clean_listings
from lodgelens.operators.combining import count_table_rows
from lodgelens.plans import publish
from lodgelens.sources.workspace import Workspace
from lodgelens.star import audits, complete_rows, measures, schema
from lodgelens.star.views import MarketViews


def dim_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the host dimension, with every distinct version of each host in the cleaned listings."""
    raw_listings = MarketViews(spark, data_dir).raw("listings")
    return schema.build_host_dimension(
        clean_listings(raw_listings.drop(*IMPUTED_COLUMNS))
    )


def dim_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing dimension, before occupancy and revenue are merged in."""
    return schema.build_listing_dimension(
        MarketViews(spark, data_dir).cleaned_listings()
    )


def fact_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar fact: each night of a cleaned listing, with the listing's price and an occupied flag."""
    market = MarketViews(spark, data_dir)
    return schema.calendar_fact(market.listings(), market.calendar())


def listing_occupancy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's occupancy and revenue from its calendar."""
    market = MarketViews(spark, data_dir)
    return measures.listing_measures(market.listings(), market.calendar())


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listing dimension, merge occupancy and revenue into it, and return it."""
    market = MarketViews(spark, data_dir)
    warehouse = Workspace.scratch(spark).star
    warehouse.write(
        "dim_listings", schema.build_listing_dimension(market.cleaned_listings())
    )
    return publish.refresh_measures(warehouse, market.calendar())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each star schema table without writing the tables."""
    market = MarketViews(spark, data_dir)
    return count_table_rows(
        publish.build_star_tables(market.cleaned_listings(), market.calendar())
    )


def log_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing's price and the log price used for model fitting."""
    listings = MarketViews(spark, data_dir).listings()
    return complete_rows.with_log_price(listings).select(
        "listing_id", "price", "log_price"
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the training set for the price and segmentation models."""
    enriched_listings = MarketViews(spark, data_dir).enriched(
        *complete_rows.CAPACITY_COLUMNS
    )
    return complete_rows.training_rows(enriched_listings).drop(
        *complete_rows.GROUPING_COLUMNS
    )


def calendar_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit calendars for missing dates, duplicates and invalid values that distort occupancy and revenue."""
    return audits.audit_calendar_coverage(
        MarketViews(spark, data_dir).raw("calendar_days")
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the star schema's implicit primary and foreign key constraints."""
    market = MarketViews(spark, data_dir)
    return audits.audit_star_integrity(
        market.raw("listings"),
        market.raw("calendar_days"),
        market.raw("neighbourhoods"),
    )


def neighbourhood_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate listing coordinates against neighbourhood polygons, which are more precise than the bounding box."""
    market = MarketViews(spark, data_dir)
    return audits.audit_boundaries(
        market.listings(), market.raw("neighbourhood_shapes")
    )
