"""Market queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.market import competition, estimates, maps, occupancy, overview, prices
from lodgelens.star.measures import daily_measures, price_totals
from lodgelens.star.views import MarketViews


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market KPIs: listing and host counts, and mean price, occupancy and revenue."""
    return overview.market_kpis(MarketViews(spark, data_dir).enriched())


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct hosts with a valid listing, without reading the calendar."""
    return (
        MarketViews(spark, data_dir)
        .listings()
        .selectExpr("count(DISTINCT host_id) AS total_hosts")
    )


def market_kpis_by_area_and_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market KPIs by neighbourhood and room type, with subtotals."""
    return overview.compute_kpis_by_area_and_room(
        MarketViews(spark, data_dir).enriched()
    )


def neighbourhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all neighbourhoods by mean nightly price, with listing count, occupancy and revenue."""
    return overview.neighbourhood_ranking(MarketViews(spark, data_dir).enriched())


def top_earners_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-earning listings in each neighbourhood."""
    return overview.get_top_earners(MarketViews(spark, data_dir).enriched())


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by estimated revenue to show market concentration among commercial operators."""
    market = MarketViews(spark, data_dir)
    return overview.summarise_host_portfolios(market.listings(), market.calendar())


def capped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prices below 800 used in the charts, with room type and neighbourhood."""
    return prices.capped_prices(MarketViews(spark, data_dir).listings())


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nightly prices below 800 in 40 equal bins."""
    return prices.build_price_distribution(
        MarketViews(spark, data_dir).listings()
    ).histogram()


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed density curve of nightly prices below 800, scaled to overlay the histogram."""
    return prices.build_price_distribution(
        MarketViews(spark, data_dir).listings()
    ).density()


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers per room type for prices below 800."""
    return prices.build_room_type_box_plot(
        MarketViews(spark, data_dir).listings()
    ).boxes()


def price_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced outside the box plot whiskers for their room type."""
    return prices.build_room_type_box_plot(
        MarketViews(spark, data_dir).listings()
    ).outliers()


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean nightly listing price for each calendar date."""
    market = MarketViews(spark, data_dir)
    daily_stats = daily_measures(price_totals(market.listings()), market.calendar())
    return prices.sort_by_date(daily_stats.select("date", "avg_price"))


def asking_price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonality from nightly calendar prices, since listing prices do not vary by date."""
    market = MarketViews(spark, data_dir)
    return prices.compute_asking_price_seasonality(market.listings(), market.calendar())


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of listings with and without each amenity."""
    return prices.compute_amenity_premiums(
        MarketViews(spark, data_dir).listings("amenities")
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price and occupancy with the ten nearest listings of the same room type and capacity."""
    return competition.find_comparable_listings(
        MarketViews(spark, data_dir).enriched("accommodates")
    )


def geo_price_band(
    spark: SparkSession, data_dir: str, band: maps.PriceBand = maps.DEFAULT_PRICE_BAND
) -> DataFrame:
    """Return map points for listings priced within `band` (default: 50 to 400)."""
    return maps.map_points(MarketViews(spark, data_dir).listings(), band).drop(
        "neighbourhood"
    )


def geo_density_grid(
    spark: SparkSession, data_dir: str, band: maps.PriceBand = maps.DEFAULT_PRICE_BAND
) -> DataFrame:
    """Aggregate map points into grid cells so the map scales to millions of listings."""
    return maps.build_density_grid(
        maps.map_points(MarketViews(spark, data_dir).listings(), band)
    )


def map_point_sample(
    spark: SparkSession, data_dir: str, band: maps.PriceBand = maps.DEFAULT_PRICE_BAND
) -> DataFrame:
    """Return a small, reproducible sample of map points, stratified by neighbourhood."""
    return maps.sample_points(
        maps.map_points(MarketViews(spark, data_dir).listings(), band)
    )


def monthly_neighbourhood_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy and revenue per neighbourhood and month."""
    market = MarketViews(spark, data_dir)
    return occupancy.compute_monthly_occupancy(market.listings(), market.calendar())


def occupied_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive occupied nights to distinguish short stays from long host-blocked periods."""
    return occupancy.find_occupied_runs(MarketViews(spark, data_dir).calendar())


def listing_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review activity with occupancy to identify listings that appear booked but have no guests."""
    market = MarketViews(spark, data_dir)
    return occupancy.summarise_review_activity(
        market.listings(), market.calendar(), market.raw("reviews")
    )


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts per neighbourhood and for the whole market."""
    return estimates.estimate_distinct_hosts(MarketViews(spark, data_dir).listings())


def approx_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per room type in a single pass."""
    return estimates.estimate_price_quartiles(MarketViews(spark, data_dir).listings())


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing revenue quantiles per neighbourhood to show variation that the mean does not capture."""
    return estimates.estimate_revenue_quantiles(MarketViews(spark, data_dir).enriched())


def approx_bookable_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listings and hosts with at least one available night in each month."""
    market = MarketViews(spark, data_dir)
    return estimates.estimate_bookable_supply(market.listings(), market.calendar())
