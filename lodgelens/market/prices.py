"""Nightly price distributions, amenity premiums and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import filter_valid_prices
from lodgelens.functions.parsing import parse_name_list, parse_price
from lodgelens.operators.day_sets import get_distinct_days
from lodgelens.operators.distributions import BoxPlot, Distribution
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.quantiles import SortedCounts

CHART_PRICE_CAP = 800.0


def capped_prices(listings: DataFrame, price_cap: float = CHART_PRICE_CAP) -> DataFrame:
    """Return listings priced strictly below `price_cap`, so luxury outliers do not distort the charts."""
    below_cap = listings.filter(F.col("listing_price") < price_cap)
    return below_cap.selectExpr(
        "listing_id", "room_type", "listing_price AS price", "neighbourhood"
    )


def build_price_distribution(
    listings: DataFrame, price_cap: float = CHART_PRICE_CAP
) -> Distribution:
    """Build the distribution of prices below `price_cap`, for use in a histogram or density curve."""
    return Distribution.of(capped_prices(listings, price_cap), "price")


def build_room_type_box_plot(
    listings: DataFrame, price_cap: float = CHART_PRICE_CAP
) -> BoxPlot:
    """Build a box plot of prices below `price_cap` by room type, providing box statistics and outliers."""
    return BoxPlot.of(
        capped_prices(listings, price_cap).drop("neighbourhood"), "price", ["room_type"]
    )


def compute_daily_price_trend(calendar_fact: DataFrame) -> DataFrame:
    """Compute the daily mean listing price from a stored calendar fact table. It varies only with the listing mix."""
    return sort_by_date(
        calendar_fact.groupBy("date").agg(F.avg("price").alias("avg_price"))
    )


def sort_by_date(df: DataFrame) -> DataFrame:
    """Sort by date, with null (unparseable) dates last."""
    return df.orderBy(F.asc_nulls_last("date"))


def compute_asking_price_seasonality(
    listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the mean and median calendar price per date, deduplicating offers by listing, date and price."""
    matched_nights = lookup_join(
        calendar, listings.select("listing_id"), ["listing_id"], "left_semi"
    )
    priced_nights = filter_valid_prices(
        matched_nights.withColumn("price", parse_price(F.col("price")))
    )
    offers = get_distinct_days(priced_nights, "date", ["listing_id", "price"])
    avg_price = F.expr("sum(price * copies) / sum(copies) AS avg_price")
    daily_stats = SortedCounts.of(offers, "price", ["date"]).quantiles(
        {"median_price": 0.5}, also=[avg_price]
    )
    return daily_stats.selectExpr("date", "n AS offers", "avg_price", "median_price")


def compute_amenity_premiums(listings: DataFrame) -> DataFrame:
    """Compute each amenity's listing count and share, and the mean price of listings with and without it."""
    total_listings, total_price = listings.agg(
        F.count("*"), F.sum("listing_price")
    ).first()
    listing_count = F.count("*")
    price_sum = F.sum("listing_price")
    return (
        listings.select(
            F.explode(parse_name_list(F.col("amenities"))).alias("amenity"),
            "listing_price",
        )
        .groupBy("amenity")
        .agg(
            listing_count.alias("listing_count"),
            (listing_count / total_listings).alias("listing_share"),
            (price_sum / listing_count).alias("avg_price_with"),
            F.try_divide(total_price - price_sum, total_listings - listing_count).alias(
                "avg_price_without"
            ),
        )
    )
