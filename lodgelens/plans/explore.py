"""Explore stage: build one dataset per chart from the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lodgelens.market import prices
from lodgelens.operators.combining import union_all
from lodgelens.session import run_concurrently
from lodgelens.sources.workspace import Workspace


def explore(workspace: Workspace) -> DataFrame:
    """Write the price distribution, room type and seasonality chart data, and return all plotted values."""
    listings_df = workspace.star.read("dim_listings")
    fact_df = workspace.star.read("fact_calendar")
    distribution, box_plot = run_concurrently(
        workspace.spark,
        lambda: prices.build_price_distribution(listings_df),
        lambda: prices.build_room_type_box_plot(listings_df),
    )
    charts = workspace.charts.write_all(
        {
            "histogram": distribution.histogram(),
            "density": distribution.density(),
            "box": box_plot.boxes(),
            "box_outliers": box_plot.outliers(),
            "trend": prices.compute_daily_price_trend(fact_df),
        }
    )
    return workspace.charts.write(
        "exploration_report", _plotted_values(charts)
    ).orderBy("chart", "series", "point")


def _plotted_values(charts: Mapping[str, DataFrame]) -> DataFrame:
    box_stats_expr = "posexplode(array(whisker_low, q1, median, q3, whisker_high))"
    chart_dfs = [
        charts["histogram"].selectExpr(
            "'histogram' AS chart", "bin AS point", "double(n) AS value"
        ),
        charts["density"].selectExpr("'density' AS chart", "point", "scaled AS value"),
        charts["box"]
        .selectExpr("room_type", box_stats_expr)
        .selectExpr(
            "'box' AS chart", "room_type AS series", "pos + 1 AS point", "col AS value"
        ),
        # The unpartitioned window is safe because there is only one row per day.
        charts["trend"].selectExpr(
            "'trend' AS chart",
            "string(date) AS series",
            "row_number() OVER (ORDER BY date NULLS LAST) AS point",
            "avg_price AS value",
        ),
    ]
    return union_all(chart_dfs).select("chart", "series", "point", "value")
