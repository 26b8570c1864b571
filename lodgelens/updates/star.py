"""Incremental refresh of the published star schema from scrapes, bookings and cancellations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import clean_calendar, clean_calendar_updates
from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.operators.combining import union_all
from lodgelens.operators.joins import BROADCAST_ROWS, lookup_join
from lodgelens.session import run_concurrently
from lodgelens.sources.scratch import checkpointed
from lodgelens.sources.workspace import Warehouse, Workspace
from lodgelens.star.measures import MEASURES, with_measures
from lodgelens.star.schema import (
    calendar_fact,
    build_host_dimension,
    build_listing_dimension,
)
from lodgelens.updates.calendar import CalendarStore
from lodgelens.updates.listings import ListingStore


class LiveStar:
    """Maintains a workspace's star schema and the listing and calendar stores it is derived from."""

    def __init__(self, workspace: Workspace, box: BoundingBox = MARKET_BOX) -> None:
        self._star = workspace.star
        self._listings = ListingStore(workspace.current, box)
        self._nights = CalendarStore(workspace.current)

    def load(self, raw_listings: DataFrame, raw_calendar: DataFrame) -> None:
        """Overwrite the stores from full exports and publish all three tables."""
        self._listings.load(raw_listings)
        cleaned = self._listings.cleaned()
        self._nights.load(
            clean_calendar(raw_calendar), build_listing_dimension(cleaned)
        )
        self._publish(
            cleaned,
            calendar_fact(
                build_listing_dimension(cleaned), self._nights.calendar.read()
            ),
        )

    def refresh(self, listing_updates: DataFrame, calendar_updates: DataFrame) -> None:
        """Merge raw listing and calendar updates and publish the result. If interrupted, retry with the same updates.

        If a batch affects listings across the whole market, the fact table is rebuilt in one scan of the stored
        calendar. Otherwise only the affected listings' nights are repriced, and the remaining rows are copied.
        Both dimensions are fully rebuilt, since any scrape can change the medians used to impute missing capacities.
        """
        nights = clean_calendar_updates(calendar_updates)
        upserts = partial(self._listings.upsert, listing_updates), partial(
            self._nights.calendar.upsert, nights
        )
        run_concurrently(self._star.spark, *upserts)
        affected_ids = checkpointed(
            nights.select("listing_id").union(listing_updates.select("id")).distinct()
        )

        cleaned = checkpointed(self._listings.cleaned().drop("description"))
        listings = build_listing_dimension(cleaned)
        full_calendar = (
            self._nights.calendar.read()
            if self._cheaper_to_price_all(affected_ids, listings)
            else None
        )
        self._nights.renew_measures(affected_ids, listings, full_calendar)
        self._publish(
            cleaned, self._renewed_fact(affected_ids, listings, full_calendar)
        )

    def _cheaper_to_price_all(
        self, affected_ids: DataFrame, listings: DataFrame
    ) -> bool:
        # With too many ids to broadcast, filtering costs two more shuffles than a full rebuild.
        if affected_ids.count() > BROADCAST_ROWS:
            return True
        # If a full calendar scan is needed anyway, broadcasting prices is cheaper than also scanning the old fact table.
        return (
            self._nights.spans_all_buckets(affected_ids)
            and listings.count() <= BROADCAST_ROWS
        )

    def _renewed_fact(
        self,
        affected_ids: DataFrame,
        listings: DataFrame,
        full_calendar: DataFrame | None,
    ) -> DataFrame:
        if full_calendar is not None:
            return calendar_fact(listings, full_calendar)
        unaffected = lookup_join(
            self._star.read("fact_calendar"), affected_ids, ["listing_id"], "left_anti"
        )
        return unaffected.unionByName(
            calendar_fact(listings, self._nights.calendar.read_matching(affected_ids))
        )

    def _publish(self, cleaned: DataFrame, fact: DataFrame) -> None:
        listings = with_measures(
            build_listing_dimension(cleaned), self._nights.measures()
        )
        self._star.write_all(
            {
                "dim_hosts": build_host_dimension(cleaned),
                "dim_listings": listings,
                "fact_calendar": fact,
            }
        )


def neighbourhood_snapshot(star: Warehouse) -> DataFrame:
    """Aggregate listing metrics, host row counts, nights and revenue by neighbourhood from the published tables."""
    listings = star.read("dim_listings")

    def join_neighbourhood(totals: DataFrame, join_key: str) -> DataFrame:
        return (
            listings.select("neighbourhood", join_key)
            .distinct()
            .join(totals, join_key)
            .drop(join_key)
        )

    host_counts = (
        star.read("dim_hosts").groupBy("host_id").agg(F.count("*").alias("host_rows"))
    )
    nights = star.read("fact_calendar").groupBy("listing_id")
    nights = nights.agg(
        F.count("*").alias("nights"), F.expr("sum(occupied * price) AS revenue")
    )
    metric_dfs = [
        listings.select("neighbourhood", *MEASURES, F.lit(1).alias("listed")),
        join_neighbourhood(host_counts, "host_id"),
        join_neighbourhood(nights, "listing_id"),
    ]
    agg_exprs = [
        F.count("listed").alias("listing_count"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        F.avg("estimated_revenue").alias("avg_revenue"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("host_rows", "nights", "revenue")
        ),
    ]
    return union_all(metric_dfs).groupBy("neighbourhood").agg(*agg_exprs)
