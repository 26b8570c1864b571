"""Occupancy trends, and signals that distinguish real stays from host-blocked nights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_date
from lodgelens.operators.day_sets import find_consecutive_day_runs
from lodgelens.star.measures import enrich_listings, night_totals

RECENT_DAYS = 365


def with_month(calendar: DataFrame) -> DataFrame:
    """Add `month_start`, the first day of each night's month."""
    return calendar.withColumn("month_start", F.trunc("date", "month"))


def compute_monthly_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate nights, occupancy and revenue by neighbourhood and month. Unparseable dates get a null month."""
    return (
        night_totals(
            listings,
            with_month(calendar),
            listing_by=["neighbourhood"],
            calendar_by=["month_start"],
        )
        .groupBy("neighbourhood", "month_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("nights", "occupied_nights", "revenue")
            )
        )
        .selectExpr(
            "neighbourhood",
            "month_start",
            "nights",
            "occupied_nights",
            "occupied_nights / nights AS occupancy_rate",
            "revenue",
            "revenue / nights AS revenue_per_night",
        )
    )


def find_occupied_runs(calendar: DataFrame) -> DataFrame:
    """Find runs of consecutive occupied nights per listing. A night is occupied if any row has `available = 0`."""
    return find_consecutive_day_runs(
        calendar.filter("available = 0"), "date", ["listing_id"]
    ).withColumnRenamed("days", "nights")


def summarise_review_activity(
    listings: DataFrame,
    calendar: DataFrame,
    raw_reviews: DataFrame,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return the occupancy rate and review statistics for each listing ID.

    Recent reviews fall within the `recent_days`-day window ending on the market's latest review date.
    """
    reviews = raw_reviews.withColumn("date", parse_date(F.col("date")))
    age_days = F.datediff(reviews.agg(F.max("date")).scalar(), "date")
    review_stats = (
        reviews.withColumn("recent", age_days < recent_days)
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("review_count"),
            F.min("date").alias("first_review"),
            F.max("date").alias("last_review"),
            F.count_if("recent").alias("recent_reviews"),
        )
    )
    occupancy = (
        enrich_listings(listings, calendar)
        .select("listing_id", "occupancy_rate")
        .distinct()
    )
    return occupancy.join(review_stats, "listing_id", "left").fillna(
        0, ["review_count", "recent_reviews"]
    )
