"""Infer stage: build a report of hypothesis tests and regression results from the listing dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.inference import comparisons, diagnostics, regression
from lodgelens.operators.combining import union_all
from lodgelens.sources.workspace import Workspace
from lodgelens.star.complete_rows import analysis_rows


def infer(workspace: Workspace) -> DataFrame:
    """Write and return a report with one row per statistic. Sections with insufficient data are omitted."""
    analysis_df = analysis_rows(workspace.star.read("dim_listings"))
    model = regression.PriceRegression.fit(analysis_df)
    sections = [
        _unpivot_results(
            "test", F.lit("room_type"), comparisons.run_room_type_test(analysis_df)
        ),
        _unpivot_results("coefficient", F.col("term"), regression.coefficients(model)),
        _unpivot_results("fit", F.lit("model"), regression.fit_summary(model)),
        _unpivot_results(
            "residuals", F.lit("model"), diagnostics.residual_diagnostics(model)
        ),
        _unpivot_results(
            "vif",
            F.col("feature"),
            diagnostics.variance_inflation(model).drop("acceptable"),
        ),
    ]
    # The report has only a few dozen rows, so write a single file to preserve row order on read.
    return workspace.statistics.write(
        "statistical_report", union_all(sections).coalesce(1)
    )


def _unpivot_results(section: str, term: Column, results_df: DataFrame) -> DataFrame:
    map_entries = ", ".join(
        f"'{column}', double({column})"
        for column, dtype in results_df.dtypes
        if dtype != "string"
    )
    return results_df.select(
        F.lit(section).alias("section"),
        term.alias("term"),
        F.expr(f"explode(map({map_entries})) AS (statistic, value)"),
    )
