"""Approximate aggregations for interactive use. Tasks shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import filter_valid_dates
from lodgelens.market.occupancy import with_month
from lodgelens.market.prices import CHART_PRICE_CAP, capped_prices
from lodgelens.operators.distributions import QUARTILES
from lodgelens.star.measures import night_totals

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
REVENUE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_hosts(listings: DataFrame) -> DataFrame:
    """Count listings and estimate distinct hosts per neighbourhood, merging the HLL sketches for a market total."""
    sketches = listings.groupBy("neighbourhood").agg(
        F.count("*").alias("rows"), _hll_sketch("host_id").alias("hosts")
    )
    by_neighbourhood = sketches.selectExpr(
        "'neighbourhood' AS grain",
        "neighbourhood",
        "rows AS listing_count",
        "hll_sketch_estimate(hosts) AS approx_hosts",
    )
    market_total = sketches.selectExpr(
        "'all' AS grain",
        "coalesce(sum(rows), 0) AS listing_count",
        "hll_sketch_estimate(hll_union_agg(hosts)) AS approx_hosts",
    )
    return by_neighbourhood.unionByName(market_total, allowMissingColumns=True)


def estimate_bookable_supply(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count available nights per month exactly, and estimate the distinct listings and hosts offering them."""
    available_nights = with_month(filter_valid_dates(calendar.filter("available = 1")))
    return (
        night_totals(
            listings,
            available_nights,
            listing_by=["host_id"],
            calendar_by=["month_start"],
        )
        .groupBy("month_start")
        .agg(
            F.sum("nights").alias("free_nights"),
            F.hll_sketch_estimate(_hll_sketch("listing_id")).alias("approx_listings"),
            F.hll_sketch_estimate(_hll_sketch("host_id")).alias("approx_hosts"),
        )
    )


def estimate_price_quartiles(
    listings: DataFrame, price_cap: float = CHART_PRICE_CAP
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles of prices below `price_cap` per room type."""
    return (
        capped_prices(listings, price_cap)
        .groupBy("room_type")
        .agg(
            F.count("*").alias("n"),
            F.min("price").alias("min_price"),
            *_approx_quantiles("price", QUARTILES),
            F.max("price").alias("max_price"),
        )
    )


def estimate_revenue_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate revenue quantiles per neighbourhood for listings with calendar data."""
    return (
        listings.filter("estimated_revenue IS NOT NULL")
        .groupBy("neighbourhood")
        .agg(
            F.count("*").alias("n"),
            *_approx_quantiles("estimated_revenue", REVENUE_QUANTILES),
            F.max("estimated_revenue").alias("max_revenue"),
        )
    )


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_REGISTER_BITS)


def _approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
