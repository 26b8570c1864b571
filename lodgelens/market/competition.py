"""Compare each listing with its nearest competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import lookup_join
from lodgelens.operators.nearest import MAX_BROADCAST_POINTS, find_nearest_neighbours
from lodgelens.sources.scratch import checkpointed

NUM_COMPARABLES = 10
COMPARABLE_KEY = ["room_type", "accommodates"]


def find_comparable_listings(
    listings: DataFrame, size: int = NUM_COMPARABLES
) -> DataFrame:
    """Compare each enriched listing with its `size` nearest neighbours of the same room type and capacity.

    There is no distance limit. Distance ties in whole metres are broken by lowest ID, then lowest price.
    Listings with a null room type or capacity have no matches.
    """
    join_keys = ["listing_id", *COMPARABLE_KEY, "latitude", "longitude"]
    listings = checkpointed(
        listings.select(*join_keys, "listing_price", "occupancy_rate")
    )
    neighbours = find_nearest_neighbours(
        listings.dropna(subset=COMPARABLE_KEY),
        "listing_id",
        COMPARABLE_KEY,
        size,
        then_by=["listing_price"],
    )
    # A window reuses the neighbour search's partitioning; grouping by coordinates would add a shuffle.
    listing_window = Window.partitionBy(
        *COMPARABLE_KEY, "latitude", "longitude", "listing_id"
    )
    ranked_ids = F.collect_list(
        F.expr("struct(place, string(other.listing_id) AS id)")
    ).over(listing_window)
    metrics = {
        "comparables": F.count("*").over(listing_window).cast("int"),
        "comparable_ids": F.array_join(F.sort_array(ranked_ids)["id"], ","),
        "farthest_m": F.max("metres").over(listing_window),
        "median_price": F.median("other.listing_price").over(listing_window),
        "avg_occupancy_rate": F.avg("other.occupancy_rate").over(listing_window),
    }
    summary = checkpointed(
        neighbours.withColumns(metrics).filter("place = 1").select(*join_keys, *metrics)
    )
    joined = lookup_join(
        listings,
        summary,
        join_keys,
        "left",
        match_nulls=True,
        broadcast_rows=MAX_BROADCAST_POINTS,
    )
    return joined.select(
        "listing_id", "listing_price", "occupancy_rate", *metrics
    ).fillna(0, ["comparables"])
