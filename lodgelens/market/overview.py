"""KPIs and rankings computed from the enriched listing dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.quantiles import with_descending_rank
from lodgelens.operators.sampling import top_n_per_group
from lodgelens.sources.scratch import checkpointed
from lodgelens.star.measures import MEASURES, night_totals

NUM_TOP_EARNERS = 10


def market_kpis(listings: DataFrame) -> DataFrame:
    """Return one row with listing and host counts and the mean price, occupancy percentage and revenue."""
    return listings.selectExpr(
        "count(*) AS total_listings",
        "count(DISTINCT host_id) AS total_hosts",
        "round(avg(listing_price), 2) AS avg_price",
        "round(avg(occupancy_rate) * 100, 2) AS avg_occupancy",
        "round(avg(estimated_revenue), 2) AS avg_revenue",
    )


def compute_kpis_by_area_and_room(listings: DataFrame) -> DataFrame:
    """Compute unrounded KPIs by neighbourhood and room type. `grain` distinguishes subtotals from null groups."""
    metrics = {
        "listing_count": F.count("*"),
        "host_count": F.count_distinct("host_id"),
        "avg_price": F.avg("listing_price"),
        "avg_occupancy_rate": F.avg("occupancy_rate"),
        "avg_revenue": F.avg("estimated_revenue"),
    }
    grain = F.expr(
        "elt(int(grouping_id()) + 1, 'both', 'neighbourhood', 'room_type', 'all') AS grain"
    )
    return (
        listings.cube("neighbourhood", "room_type")
        .agg(grain, *(metric.alias(name) for name, metric in metrics.items()))
        .select("grain", "neighbourhood", "room_type", *metrics)
    )


def neighbourhood_ranking(listings: DataFrame) -> DataFrame:
    """Rank all neighbourhoods by descending mean price, with listing count, occupancy percentage and revenue."""
    neighbourhood_stats = listings.groupBy("neighbourhood").agg(
        F.expr("count(*) AS listing_count"),
        F.expr("round(avg(listing_price), 2) AS avg_price"),
        F.expr("round(avg(occupancy_rate) * 100, 2) AS average_occupancy_rate"),
        F.expr("round(avg(estimated_revenue), 2) AS average_annual_revenue"),
    )
    # The unpartitioned window is safe: it has one row per neighbourhood, regardless of the listing count.
    rank = F.rank().over(Window.orderBy(F.desc("avg_price")))
    return neighbourhood_stats.withColumn("price_rank", rank).orderBy(
        "price_rank", F.asc_nulls_last("neighbourhood")
    )


def get_top_earners(listings: DataFrame, n: int = NUM_TOP_EARNERS) -> DataFrame:
    """Return the top `n` listings by revenue per neighbourhood, breaking ties by lowest ID."""
    candidates = listings.filter("estimated_revenue IS NOT NULL").select(
        "neighbourhood", "listing_id", *MEASURES
    )
    top_earners = top_n_per_group(
        candidates.distinct(),
        ["neighbourhood"],
        [F.desc("estimated_revenue"), "listing_id"],
        n,
    )
    return top_earners.select("neighbourhood", "place", "listing_id", *MEASURES)


def summarise_host_portfolios(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each host's listing count, mean price, occupancy and revenue, with revenue share and rank."""
    listings_with_host = listings.filter("host_id IS NOT NULL")
    host_stats = checkpointed(
        night_totals(
            listings_with_host,
            calendar,
            listing_by=["host_id"],
            keep_without_nights=True,
        )
        .groupBy("host_id")
        .agg(
            F.expr("count(*) AS listing_count"),
            F.expr("sum(price_total) / sum(listing_rows) AS avg_price"),
            F.expr("sum(occupied_nights) / sum(nights) AS occupancy_rate"),
            F.expr("round(coalesce(sum(revenue), 0), 2) AS revenue"),
        )
    )
    revenue_share = F.try_divide("revenue", host_stats.agg(F.sum("revenue")).scalar())
    ranked = with_descending_rank(host_stats, "revenue", "revenue_rank")
    return ranked.select(
        *host_stats.columns, revenue_share.alias("revenue_share"), "revenue_rank"
    )
