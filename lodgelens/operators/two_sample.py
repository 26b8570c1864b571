"""Two-sample comparison of means, computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.statistics import t_test_p_value, zero_if_constant


def compare_means(
    input_df: DataFrame,
    value_col: str,
    samples: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute Welch's t-test and Cohen's d per group, as the first sample minus the second.

    `samples` maps two labels to their filter conditions. The result has `n_<label>` and `mean_<label>`
    for both, followed by `t`, `df`, `p_value` and `cohens_d`. These four are null if either sample has fewer
    than two values. If both samples have zero variance, `cohens_d` is 0 and the other three are null.
    """
    a, b = samples
    agg_exprs = []
    for label, condition in samples.items():
        values = F.when(condition, F.col(value_col))
        agg_exprs += [
            F.count(values).alias(f"n_{label}"),
            F.avg(values).alias(f"mean_{label}"),
            zero_if_constant(values, F.var_samp(values)).alias(f"variance_{label}"),
        ]
    summary_cols = [
        *(f"`{name}`" for name in by),
        f"n_{a}",
        f"n_{b}",
        f"mean_{a}",
        f"mean_{b}",
    ]
    return (
        input_df.groupBy(*by)
        .agg(*agg_exprs)
        .selectExpr(
            *summary_cols,
            f"mean_{a} - mean_{b} AS difference",
            f"try_divide(variance_{a}, n_{a}) AS error_a",
            f"try_divide(variance_{b}, n_{b}) AS error_b",
            f"try_divide((n_{a} - 1) * variance_{a} + (n_{b} - 1) * variance_{b}, n_{a} + n_{b} - 2) AS pooled",
        )
        .selectExpr(
            *summary_cols,
            "try_divide(difference, sqrt(error_a + error_b)) AS t",
            "try_divide(pow(error_a + error_b, 2),"
            f" try_divide(error_a * error_a, n_{a} - 1) + try_divide(error_b * error_b, n_{b} - 1)) AS df",
            "IF(pooled = 0, 0D, try_divide(difference, sqrt(pooled))) AS cohens_d",
        )
        .select(
            *summary_cols,
            "t",
            "df",
            t_test_p_value(F.col("t"), F.col("df")).alias("p_value"),
            "cohens_d",
        )
    )
