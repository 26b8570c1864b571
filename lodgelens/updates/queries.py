"""Incremental update queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.sources.tables import read_table
from lodgelens.sources.workspace import Workspace
from lodgelens.star.views import MarketViews
from lodgelens.updates import history, ledger
from lodgelens.updates.calendar import CalendarStore
from lodgelens.updates.listings import ListingStore, price_changes
from lodgelens.updates.star import LiveStar, neighbourhood_snapshot


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new scrapes: update existing listings, insert new ones, and drop those that became invalid."""
    store = ListingStore(Workspace.scratch(spark).current)
    store.load(read_table(spark, data_dir, "listings"))
    return store.merge(read_table(spark, data_dir, "listing_updates"))


def merge_calendar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bookings and cancellations into the stored calendar and refresh occupancy and revenue."""
    market = MarketViews(spark, data_dir)
    store = CalendarStore(Workspace.scratch(spark).current)
    listings = market.listings()
    store.load(market.calendar(), listings)
    return store.merge(market.raw("calendar_updates"), listings)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing price changes between consecutive scrapes."""
    return price_changes(read_table(spark, data_dir, "listing_updates"))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every listing version with its validity period to support point-in-time queries."""
    store = history.ListingHistory(Workspace.scratch(spark).current)
    store.load(read_table(spark, data_dir, "listings"))
    return store.merge(read_table(spark, data_dir, "listing_updates"))


def booking_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every booking and cancellation with its lead time, valued at the listing's price at booking time."""
    market = MarketViews(spark, data_dir)
    versions = history.initial_versions(market.raw("listings"))
    versions = versions.unionByName(
        history.scraped_versions(market.raw("listing_updates"))
    )
    events = ledger.booking_ledger(
        market.calendar(), market.raw("calendar_updates"), versions
    )
    return Workspace.scratch(spark).current.write("booking_ledger", events)


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates to the published star schema and return neighbourhood metrics before and after."""
    market = MarketViews(spark, data_dir)
    workspace = Workspace.scratch(spark)

    def write_snapshot(name: str) -> DataFrame:
        metrics = neighbourhood_snapshot(workspace.star).select(
            F.lit(name).alias("snapshot"), "*"
        )
        return workspace.current.write(f"snapshot_{name}", metrics)

    star = LiveStar(workspace)
    star.load(market.raw("listings"), market.raw("calendar_days"))
    before = write_snapshot("before")
    star.refresh(market.raw("listing_updates"), market.raw("calendar_updates"))
    return before.union(write_snapshot("after"))
