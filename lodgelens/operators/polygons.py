"""Point-in-polygon lookup as an equi-join on grid cells.

Uses ray casting: a point is inside a polygon if an eastward ray from it crosses the boundary an odd number of
times, which also excludes holes. Only edges in the point's grid row can cross that ray, so each cell stores
just those edges of nearby polygons, and the test is evaluated as a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.geo import CELLS_PER_DEGREE, grid_cell
from lodgelens.operators.joins import join_group_summary


def locate_points(
    points: DataFrame,
    shapes: DataFrame,
    label_col: str,
    output_col: str,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Add `output_col` with the minimum `label_col` of the shapes that contain each point, or null if none does.

    `shapes` holds a GeoJSON Polygon or MultiPolygon in `geojson`. Degrees are treated as planar coordinates.
    """
    containing_polygons = F.filter(
        "_polygons",
        lambda polygon: F.size(F.filter(polygon.edges, _crosses_ray)) % 2 == 1,
    )
    cell_cols = grid_cell(cells_per_degree)
    joined = join_group_summary(
        points.withColumns(cell_cols),
        _polygons_by_cell(shapes, label_col, cells_per_degree),
        list(cell_cols),
        "left",
    )
    return joined.select(
        *points.columns,
        F.array_min(containing_polygons.getField("label")).alias(output_col),
    )


def _crosses_ray(edge: Column) -> Column:
    x, y = F.col("longitude"), F.col("latitude")
    intersection_x = edge.x1 + F.try_divide(
        (y - edge.y1) * (edge.x2 - edge.x1), edge.y2 - edge.y1
    )
    return ((edge.y1 > y) != (edge.y2 > y)) & (x < intersection_x)


def _polygons_by_cell(
    shapes: DataFrame, label_col: str, cells_per_degree: int
) -> DataFrame:
    def explode_cell_range(start_col: str, end_col: str) -> Column:
        bounds = (
            f"int(floor({name} * {cells_per_degree}))" for name in (start_col, end_col)
        )
        return F.explode(F.sequence(*map(F.expr, bounds)))

    return (
        _edges(shapes, label_col)
        .withColumn("cell_row", explode_cell_range("y1", "y2"))
        .groupBy("label", "polygon", "cell_row")
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(F.least("x1", "x2")).alias("west"),
            F.max(F.greatest("x1", "x2")).alias("east"),
        )
        .withColumn("cell_col", explode_cell_range("west", "east"))
        .groupBy("cell_row", "cell_col")
        .agg(F.collect_list(F.struct("label", "edges")).alias("_polygons"))
    )


def _edges(shapes: DataFrame, label_col: str) -> DataFrame:
    """Return one row per edge of each distinct polygon; a duplicate polygon would cancel out its own ray crossings."""
    rings_schema = "array<array<array<double>>>"
    coordinates = F.get_json_object("geojson", "$.coordinates")
    is_single_polygon = F.get_json_object("geojson", "$.type") == "Polygon"
    polygons = F.when(
        is_single_polygon, F.array(F.from_json(coordinates, rings_schema))
    ).otherwise(F.from_json(coordinates, f"array<{rings_schema}>"))
    return (
        shapes.select(
            F.col(label_col).alias("label"), F.explode(polygons).alias("rings")
        )
        .distinct()
        .selectExpr(
            "label", "sha2(to_json(rings), 256) AS polygon", "explode(rings) AS ring"
        )
        .selectExpr(
            "label",
            "polygon",
            """inline(transform(ring, (corner, i) -> named_struct(
                'x1', corner[0], 'y1', corner[1],
                'x2', ring[(i + 1) % size(ring)][0], 'y2', ring[(i + 1) % size(ring)][1])))""",
        )
    )
