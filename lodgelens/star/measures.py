"""Occupancy and revenue measures.

These are sums over the calendar fact, computed without building it. Both sides of the join are
pre-aggregated per listing and their counts multiplied, so a listing with a very large calendar is
reduced to one row before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.parsing import occupied_flag
from lodgelens.operators.joins import join_group_summary, lookup_join

MEASURES = ("occupancy_rate", "estimated_revenue")


def night_totals(
    listings: DataFrame,
    calendar: DataFrame,
    listing_by: Sequence[str] = (),
    calendar_by: Sequence[str] = (),
    keep_without_nights: bool = False,
) -> DataFrame:
    """Add `nights`, `occupied_nights` and unrounded `revenue` to `price_totals`, further grouped by `calendar_by`."""
    day_counts = calendar.groupBy("listing_id", *calendar_by).agg(
        F.count("*").alias("days"),
        F.sum(occupied_flag(F.col("available"))).alias("taken"),
    )
    prices = price_totals(listings, listing_by)
    how = "left" if keep_without_nights else "inner"
    # With `listing_by`, a join key may still have many rows. Without it, a plain join needs no extra shuffle.
    joined = (
        join_group_summary(prices, day_counts, ["listing_id"], how)
        if listing_by
        else prices.join(day_counts, "listing_id", how)
    )
    return joined.selectExpr(
        "* EXCEPT (days, taken)",
        "days * listing_rows AS nights",
        "taken * listing_rows AS occupied_nights",
        "taken * price_total AS revenue",
    )


def price_totals(listings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count (`listing_rows`) and price sum (`price_total`) per listing id and `group_cols`."""
    return listings.groupBy("listing_id", *group_cols).agg(
        F.count("*").alias("listing_rows"), F.sum("listing_price").alias("price_total")
    )


def listing_measures(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute night counts, occupancy rate and estimated revenue for each listing with calendar data.

    Revenue is the price summed over the calendar's occupied nights; it is not annualised. `calendar` may be a stream.
    """
    return night_totals(listings, calendar).selectExpr(
        "listing_id",
        "nights AS total_days",
        "occupied_nights AS occupied_days",
        "round(occupied_nights / nights, 4) AS occupancy_rate",
        "round(revenue, 2) AS estimated_revenue",
    )


def enrich_listings(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add or refresh each listing's occupancy and revenue. Listings without calendar data get nulls, not zeros."""
    return with_measures(listings, listing_measures(listings, calendar))


def with_measures(listings: DataFrame, measures: DataFrame) -> DataFrame:
    """Left-join occupancy and revenue from a `listing_measures` result onto the listing dimension."""
    return join_group_summary(
        listings.drop(*MEASURES),
        measures.select("listing_id", *MEASURES),
        ["listing_id"],
        "left",
    )


def daily_measures(
    prices: DataFrame,
    calendar: DataFrame,
    previous_totals: DataFrame | None = None,
    price_row_count: int | None = None,
) -> DataFrame:
    """Compute the night count, average listing price, occupancy rate and underlying sums for each date.

    `prices` is the output of `price_totals`, and `price_row_count` is its row count, if known.
    Pass an earlier result of this function as `previous_totals` to update it incrementally.
    """
    nights = calendar.select(
        "listing_id", "date", occupied_flag(F.col("available")).alias("occupied")
    )
    partial_sums = lookup_join(
        nights, prices, ["listing_id"], lookup_rows=price_row_count
    ).selectExpr(
        "date",
        "listing_rows AS nights",
        "occupied * listing_rows AS occupied_nights",
        "price_total",
    )
    if previous_totals is not None:
        partial_sums = partial_sums.unionByName(
            previous_totals.select(*partial_sums.columns)
        )
    return (
        partial_sums.groupBy("date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("nights", "occupied_nights", "price_total")
            )
        )
        .selectExpr(
            "*",
            "price_total / nights AS avg_price",
            "occupied_nights / nights AS occupancy_rate",
        )
    )
