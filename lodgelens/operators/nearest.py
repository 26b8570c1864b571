"""Exact geospatial k-nearest-neighbour search within groups, using equi-joins on a density-adaptive grid.

A point's neighbours along a space-filling curve give an upper bound on its search radius. Space is divided into cubes
whose side length doubles at each level, and each point searches the eight or fewer cubes that just cover its radius.
Pairs outside the radius are filtered out in the join itself, so they are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.geo import EARTH_RADIUS_M, haversine_distance_m
from lodgelens.operators.joins import (
    MAX_FAN_OUT,
    lookup_join,
    salted_join,
    split_by_bloom_filter,
)
from lodgelens.operators.sampling import top_n_per_group
from lodgelens.sources.scratch import checkpointed

# A cube's side length is 2 ** level metres. A single top-level cube contains the whole globe.
FINEST_LEVEL, TOP_LEVEL = 2, 24
MAX_BROADCAST_POINTS = 500_000
# An isolated point's cube may contain a whole city, which is then salted into buckets of this many points.
POINTS_PER_SPLIT = 20_000

_AXES = ("x", "y", "z")
_CENTRE = 2 ** (TOP_LEVEL - 1)
_CURVE_STEPS_PER_DEGREE = 2**20
# Prevents floating-point error from excluding a point that lies exactly on a boundary.
_TOLERANCE_M = 0.001
_join = partial(lookup_join, broadcast_rows=MAX_BROADCAST_POINTS)


def find_nearest_neighbours(
    points: DataFrame,
    owner_col: str,
    by: Sequence[str],
    k: int,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """For each distinct owner, group and location, find the `k` nearest points of other owners in the same group.

    Each neighbour is returned as a struct `other` of all its columns, with its 1-based rank (`place`) and rounded
    distance (`metres`). Ties are broken by `owner_col`, then by `then_by`. Keys and coordinates must be non-null.
    Duplicate points count as separate neighbours.
    """
    location_cols = [*by, "latitude", "longitude"]
    cell_cols = [*by, "level", *_AXES]
    # At each location, only the first k + 1 owners, with up to k points each, can be nearest neighbours.
    candidates = top_n_per_group(
        points, [*location_cols, owner_col], [owner_col, *then_by], k
    )
    candidates = candidates.withColumn(
        "place",
        F.dense_rank().over(Window.partitionBy(*location_cols).orderBy(owner_col)),
    )
    candidates = checkpointed(candidates.filter(F.col("place") <= k + 1).drop("place"))

    z_order_bounds = checkpointed(
        _with_z_order_radius(
            points.select(*location_cols, owner_col).distinct(), owner_col, by, k
        )
    )
    unbounded = z_order_bounds.filter("reach IS NULL").drop("reach")
    query_points = z_order_bounds.filter("reach IS NOT NULL").unionByName(
        _with_cube_radius(unbounded, candidates, owner_col, by, k)
    )
    # Widen the radius: a point further away can still tie if its distance rounds to the same metre.
    query_cells = _explode_covering_cubes(
        query_points.withColumn(
            "reach", F.round(F.col("reach") + _TOLERANCE_M) + 0.5 + _TOLERANCE_M
        )
    )

    candidate_cells, _ = split_by_bloom_filter(
        _explode_levels(candidates), query_cells, cell_cols, z_order_bounds.count()
    )
    # A struct would be shuffled whole, so build `other` last to let Spark prune unused columns.
    aliases = {name: f"_other_{name}" for name in points.columns if name not in by} | {
        owner_col: "rival"
    }
    candidate_cells = candidate_cells.select(
        *cell_cols, *(F.col(name).alias(alias) for name, alias in aliases.items())
    )
    skewed_owners = (
        candidates.groupBy(F.col(owner_col).alias("rival"))
        .count()
        .filter(F.col("count") > MAX_FAN_OUT)
    )
    distance = haversine_distance_m(
        F.col(aliases["latitude"]), F.col(aliases["longitude"])
    )
    pairs = (
        _join_candidates(
            query_cells,
            candidate_cells,
            checkpointed(skewed_owners.select("rival")),
            owner_col,
            cell_cols,
        )
        .filter(distance <= F.col("reach"))
        .select(
            *location_cols,
            owner_col,
            *aliases.values(),
            F.round(distance).cast("int").alias("metres"),
        )
    )
    nearest = top_n_per_group(
        pairs,
        [*location_cols, owner_col],
        ["metres", "rival", *(aliases.get(name, name) for name in then_by)],
        k,
    )
    neighbour = F.struct(
        *(F.col(aliases.get(name, name)).alias(name) for name in points.columns)
    )
    return nearest.select(
        *location_cols, owner_col, neighbour.alias("other"), "metres", "place"
    )


def _with_z_order_radius(
    query_points: DataFrame, owner_col: str, by: Sequence[str], k: int
) -> DataFrame:
    """Add the search radius `reach`, based on other owners' points nearby on a Z-order curve.

    The radius is the distance to the `k`-th nearest of those points, or null if there are fewer than `k`.
    """

    def spread_bits(coordinate_col: str) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit beside each one, ready for interleaving.
        return F.conv(
            F.bin(F.floor((F.col(coordinate_col) + 180) * _CURVE_STEPS_PER_DEGREE)),
            4,
            10,
        ).try_cast("bigint")

    order_by = ["_curve", owner_col]
    encoded = query_points.withColumn(
        "_curve",
        F.shiftleft(spread_bits("latitude"), 1).bitwiseOR(spread_bits("longitude")),
    )
    # Any k points give a valid upper bound, so the search result does not depend on the partition boundaries.
    partitioned = encoded.repartitionByRange(*by, *order_by).withColumn(
        "_stretch", F.spark_partition_id()
    )
    neighbour_window = (
        Window.partitionBy("_stretch", *by)
        .orderBy(*order_by)
        .rowsBetween(-2 * k, 2 * k)
    )
    with_neighbours = partitioned.withColumn(
        "_beside",
        F.collect_list(F.struct(owner_col, "latitude", "longitude")).over(
            neighbour_window
        ),
    )
    other_owner_points = F.filter(
        "_beside", lambda point: point[owner_col] != F.col(owner_col)
    )
    distances = F.transform(
        other_owner_points,
        lambda point: haversine_distance_m(point["latitude"], point["longitude"]),
    )
    return with_neighbours.select(
        *query_points.columns, F.get(F.sort_array(distances), k - 1).alias("reach")
    )


def _with_cube_radius(
    query_points: DataFrame,
    candidates: DataFrame,
    owner_col: str,
    by: Sequence[str],
    k: int,
) -> DataFrame:
    """Add a looser fallback search radius `reach` that is never null.

    The radius extends to the farthest corner of the smallest enclosing cube with more than `k` owners,
    or of the top-level cube if there is none.
    """
    cell_cols = [*by, "level", *_AXES]
    query_cells = _explode_levels(query_points)
    candidate_cells = _join(
        _explode_levels(candidates),
        query_cells.select(*cell_cols).distinct(),
        cell_cols,
        "left_semi",
    )
    eligible_cells = (
        candidate_cells.groupBy(*cell_cols)
        .agg(F.count_distinct(owner_col).alias("owners"))
        .filter(F.col("owners") > k)
    )
    level = F.min(
        F.when(F.isnotnull("owners"), F.col("level")).otherwise(TOP_LEVEL)
    ).alias("level")
    min_levels = (
        _join(query_cells, checkpointed(eligible_cells), cell_cols, "left")
        .groupBy(*query_points.columns)
        .agg(level)
    )

    side = F.pow(F.lit(2), "level")
    diameter = 2 * EARTH_RADIUS_M
    chord = F.sqrt(
        sum(
            F.pow(F.greatest(coordinate % side, side - coordinate % side), 2)
            for coordinate in _cartesian_coordinates().values()
        )
    )
    arc = diameter * F.asin(F.least(chord / diameter, F.lit(1.0)))
    return checkpointed(min_levels.select(*query_points.columns, arc.alias("reach")))


def _join_candidates(
    query_cells: DataFrame,
    candidate_cells: DataFrame,
    skewed_owners: DataFrame,
    owner_col: str,
    cell_cols: list[str],
) -> DataFrame:
    """Join each query cell to the candidate points of other owners in the same cube."""
    is_other_owner = F.col("rival") != F.col(owner_col)
    skewed_owner_count = skewed_owners.count()
    join_on_cell = partial(salted_join, keys=cell_cols, rows_per_task=POINTS_PER_SPLIT)
    if not skewed_owner_count:
        return join_on_cell(candidate_cells, query_cells).filter(is_other_owner)

    filter_by_skew = partial(
        _join, candidate_cells, skewed_owners, ["rival"], lookup_rows=skewed_owner_count
    )
    # Join to a cube's distinct owners first, so a skewed owner's points are never paired with each other.
    skewed_candidates = checkpointed(filter_by_skew("left_semi"))
    query_owner_pairs = _join(
        query_cells, skewed_candidates.select(*cell_cols, "rival").distinct(), cell_cols
    ).filter(is_other_owner)
    skewed_pairs = join_on_cell(
        skewed_candidates, query_owner_pairs, keys=[*cell_cols, "rival"]
    )
    return (
        join_on_cell(filter_by_skew("left_anti"), query_cells)
        .filter(is_other_owner)
        .unionByName(skewed_pairs)
    )


def _cartesian_coordinates() -> dict[str, Column]:
    """Return a point's Cartesian coordinates in metres, relative to a corner of the top-level cube."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return {
        axis: _CENTRE + EARTH_RADIUS_M * component
        for axis, component in zip(_AXES, unit_vector, strict=True)
    }


def _cube_index(coordinate: Column) -> Column:
    clamped = F.least(F.greatest(coordinate, F.lit(0)), F.lit(2**TOP_LEVEL - 1))
    return F.floor(clamped / F.pow(F.lit(2), "level")).cast("int")


def _explode_levels(points: DataFrame) -> DataFrame:
    """Explode each point into one row per `level`, with the indices of its enclosing cube."""
    levels = F.explode(F.sequence(F.lit(FINEST_LEVEL), F.lit(TOP_LEVEL)))
    exploded = points.withColumns(_cartesian_coordinates()).withColumn("level", levels)
    return exploded.withColumns({axis: _cube_index(F.col(axis)) for axis in _AXES})


def _explode_covering_cubes(points: DataFrame) -> DataFrame:
    """Explode each point into the cubes covering its `reach`, at the finest `level` where two per axis suffice."""
    level = F.least(
        F.greatest(F.ceil(F.log2(2 * F.col("reach"))), F.lit(FINEST_LEVEL)),
        F.lit(TOP_LEVEL),
    )
    points = points.withColumn("level", level.cast("int"))
    for axis, coordinate in _cartesian_coordinates().items():
        extent = _max_axis_offset(coordinate)
        points = points.withColumn(
            axis,
            F.explode(
                F.sequence(
                    _cube_index(coordinate - extent), _cube_index(coordinate + extent)
                )
            ),
        )
    return points


def _max_axis_offset(coordinate: Column) -> Column:
    """Return an upper bound on the change in `coordinate` within `reach`, given the surface's slope and curvature."""
    radius = F.col("reach")
    unit_component = (coordinate - _CENTRE) / EARTH_RADIUS_M
    slope = F.sqrt(F.greatest(1 - unit_component * unit_component, F.lit(0.0)))
    return F.least(
        radius, radius * slope + radius * radius / (2 * EARTH_RADIUS_M) + _TOLERANCE_M
    )
