"""Map datasets: individual points, a density grid and a sample small enough to render."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.geo import CELLS_PER_DEGREE, grid_cell
from lodgelens.operators.quantiles import SortedCounts
from lodgelens.operators.sampling import sample_per_group

PriceBand = tuple[float, float]

MAP_PRICE_CAP = 1000.0
DEFAULT_PRICE_BAND = (50.0, 400.0)
SAMPLE_SIZE = 50
SAMPLE_SEED = 42


def map_points(
    listings: DataFrame,
    band: PriceBand | None = DEFAULT_PRICE_BAND,
    price_cap: float = MAP_PRICE_CAP,
) -> DataFrame:
    """Return listings priced strictly below `price_cap` and within the inclusive price `band`, if given."""
    points = listings.filter(F.col("listing_price") < price_cap).selectExpr(
        "listing_id",
        "latitude",
        "longitude",
        "listing_price AS price",
        "room_type",
        "neighbourhood",
    )
    return points.filter(F.col("price").between(*band)) if band else points


def build_density_grid(
    points: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate `map_points` by grid cell into a listing count, mean and median price, and centroid."""
    cell_cols = grid_cell(cells_per_degree)
    coordinate_sums = [
        F.sum("latitude").alias("latitudes"),
        F.sum("longitude").alias("longitudes"),
    ]
    means = [
        F.expr("sum(price * copies) / sum(copies) AS avg_price"),
        F.expr("sum(latitudes) / sum(copies) AS latitude"),
        F.expr("sum(longitudes) / sum(copies) AS longitude"),
    ]
    price_counts = SortedCounts.of(
        points.withColumns(cell_cols), "price", list(cell_cols), also=coordinate_sums
    )
    cell_stats = price_counts.quantiles({"median_price": 0.5}, also=means)
    return cell_stats.selectExpr(
        *cell_cols,
        "n AS listing_count",
        "avg_price",
        "median_price",
        "latitude",
        "longitude",
    )


def sample_points(
    points: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample up to `sample_size` map points per neighbourhood, weighted by how many listings each represents."""
    candidates = points.select(
        "neighbourhood", "listing_id", "latitude", "longitude", "price"
    )
    return sample_per_group(candidates, ["neighbourhood"], sample_size, seed)
