"""Geospatial expressions over `latitude` and `longitude` columns, in degrees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 100
EARTH_RADIUS_M = 6_371_000


@dataclass(frozen=True)
class BoundingBox:
    """Geographic bounds of a market. All bounds are inclusive."""

    south: float
    north: float
    west: float
    east: float

    def contains_point(self) -> Column:
        """Check whether a row's coordinates are within the bounds. Null coordinates never match."""
        return F.col("latitude").between(self.south, self.north) & F.col(
            "longitude"
        ).between(self.west, self.east)


MARKET_BOX = BoundingBox(south=52.0, north=53.0, west=4.5, east=5.5)


def grid_cell(cells_per_degree: int = CELLS_PER_DEGREE) -> dict[str, Column]:
    """Return `cell_row` and `cell_col` expressions for the grid cell containing a row's coordinates."""
    return {
        "cell_row": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_col": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def cell_centre(cells_per_degree: int = CELLS_PER_DEGREE) -> dict[str, Column]:
    """Return `latitude` and `longitude` expressions for the centre of a row's `grid_cell`."""
    return {
        "latitude": (F.col("cell_row") + 0.5) / cells_per_degree,
        "longitude": (F.col("cell_col") + 0.5) / cells_per_degree,
    }


def haversine_distance_m(latitude: Column, longitude: Column) -> Column:
    """Compute the haversine distance in metres from a row's coordinates to the given point."""
    sin_half_dlat = F.sin(F.radians(latitude - F.col("latitude")) / 2)
    sin_half_dlon = F.sin(F.radians(longitude - F.col("longitude")) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians("latitude"))
        * F.cos(F.radians(latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))
