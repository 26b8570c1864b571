"""Ordinary least squares for any number of groups at once.

A standard aggregation reduces each group to its means and centred cross products. The small normal
equations are then solved with column expressions, so a group's rows are never shuffled into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A column with less than this fraction of its variance unexplained is treated as a linear combination of the others.
EXACT_FIT_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress `label_col` on `features` and an intercept within each group. The label and features must be non-null.

    Returns one row per group with:

    - `n`, and `full_rank`, which is false if the terms are linearly dependent;
    - `intercept`, `slopes` and the residual sum of squares `rss`, all null if the fit is rank-deficient;
    - `tss`, the label's centred sum of squares;
    - the features' `means`, their centred cross-product matrix `scatter`, and its inverse `scatter_inverse`.
    """
    num_features = len(features)
    feature_indices = range(num_features)
    moments = _centred_moments(df, [*features, label_col], by).selectExpr(
        "*",
        f"{_matrix_sql(num_features)} AS scatter",
        f"{_moment_column_name(num_features, num_features)} AS tss",
    )
    for pivot in feature_indices:
        moments = _sweep(moments, pivot, num_features)

    rss = _moment_column_name(num_features, num_features)
    slopes = [_moment_column_name(i, num_features) for i in feature_indices]
    explained_mean = " + ".join(f"{slope} * mean_{i}" for i, slope in enumerate(slopes))
    return moments.selectExpr(
        *(f"`{name}`" for name in by),
        "n",
        f"{rss} IS NOT NULL AS full_rank",
        f"mean_{num_features} - ({explained_mean}) AS intercept",
        f"array({', '.join(slopes)}) AS slopes",
        f"IF({rss} <= {EXACT_FIT_TOLERANCE} * tss, 0D, {rss}) AS rss",
        "tss",
        f"array({', '.join(f'mean_{i}' for i in feature_indices)}) AS means",
        "scatter",
        f"{_matrix_sql(num_features, sign='-')} AS scatter_inverse",
    )


def _centred_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    values = [f"double(`{name}`)" for name in columns]
    aggregates = [
        "count(*) AS n",
        *(f"avg({value}) AS mean_{i}" for i, value in enumerate(values)),
    ]
    for (i, x), (j, y) in combinations_with_replacement(enumerate(values), 2):
        # A constant column must give exactly 0, without the rounding error from merging partial means.
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        aggregates.append(
            f"IF({both_vary}, covar_pop({x}, {y}) * count(*), 0D) AS {_moment_column_name(i, j)}"
        )
    return df.groupBy(*by).agg(*map(F.expr, aggregates))


def _sweep(moments: DataFrame, pivot: int, num_features: int) -> DataFrame:
    """Bring one feature into the fit (Goodnight, 1979). A dependent feature turns every cell to null.

    Once all are swept, the features' block holds minus the inverse scatter, the label's column the
    slopes, and the corner the residual sum of squares.
    """
    diagonal = _moment_column_name(pivot, pivot)
    divisor = f"IF({diagonal} > {EXACT_FIT_TOLERANCE} * scatter[{pivot}][{pivot}], {diagonal}, NULL)"
    entries = {}
    for i, j in combinations_with_replacement(range(num_features + 1), 2):
        if i == j == pivot:
            swept = f"-1 / {divisor}"
        elif pivot in (i, j):
            swept = f"{_moment_column_name(i, j)} / {divisor}"
        else:
            swept = f"{_moment_column_name(i, j)} - {_moment_column_name(i, pivot)} * {_moment_column_name(j, pivot)} / {divisor}"
        entries[_moment_column_name(i, j)] = F.expr(swept)
    return moments.withColumns(entries)


def _moment_column_name(i: int, j: int) -> str:
    """Return the column name for entry (i, j) of the symmetric moment matrix."""
    return f"cell_{min(i, j)}_{max(i, j)}"


def _matrix_sql(size: int, sign: str = "") -> str:
    matrix_rows = (
        ", ".join(sign + _moment_column_name(i, j) for j in range(size))
        for i in range(size)
    )
    return f"array({', '.join(f'array({row})' for row in matrix_rows)})"
