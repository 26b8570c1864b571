"""Linear regression of a listing's log price on its guest capacity, bedrooms and beds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.statistics import (
    f_test_p_value,
    prediction_errors,
    t_critical_value,
    t_test_p_value,
)
from lodgelens.operators.least_squares import fit_least_squares
from lodgelens.sources.tables import create_small_df
from lodgelens.star.complete_rows import CAPACITY_COLUMNS

CONFIDENCE_LEVEL = 0.95
MIN_GROUP_ROWS = 10


@dataclass(frozen=True)
class PriceRegression:
    """A least-squares regression of `log_price` fitted on `rows`. See `fit_least_squares` for the field definitions."""

    rows: DataFrame
    features: Sequence[str]
    n: int
    full_rank: bool
    intercept: float | None
    slopes: list[float | None]
    rss: float | None
    tss: float
    means: list[float | None]
    scatter: list[list[float]]
    scatter_inverse: list[list[float | None]]

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str] = CAPACITY_COLUMNS
    ) -> PriceRegression:
        """Fit the model in one pass over `rows`, collecting only aggregate moments to the driver."""
        return cls(
            rows,
            features,
            **fit_least_squares(rows, features, "log_price").first().asDict(),
        )

    @property
    def df_resid(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.features) - 1

    @property
    def estimable(self) -> bool:
        """False if there are too few rows or the terms are linearly dependent, in which case the reports are empty."""
        return self.full_rank and self.df_resid > 0

    def fitted(self) -> Column:
        """Return an expression for each row's fitted log price."""
        terms = (
            F.col(name) * slope
            for name, slope in zip(self.features, self.slopes, strict=True)
        )
        return sum(terms, F.lit(self.intercept).cast("double"))

    def cross_products(self) -> np.ndarray:
        """Return the uncentred X'X matrix, intercept first. Entries that overflow a double are infinite."""
        means = np.array([1.0, *(mean or 0.0 for mean in self.means)])
        with np.errstate(over="ignore"):
            return self.n * np.outer(means, means) + np.pad(
                np.array(self.scatter), (1, 0)
            )


def coefficients(
    fit: PriceRegression, confidence: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Return each term's estimate, classical standard error, t-test and confidence interval."""
    spark = fit.rows.sparkSession
    terms = []
    if fit.estimable:
        inverse = np.array(fit.scatter_inverse)
        means = np.array(fit.means)
        unscaled_variances = [1 / fit.n + means @ inverse @ means, *inverse.diagonal()]
        std_errors = np.sqrt(np.multiply(unscaled_variances, fit.rss / fit.df_resid))
        margins = std_errors * t_critical_value(spark, confidence, fit.df_resid)
        terms = zip(
            ["const", *fit.features],
            [fit.intercept, *fit.slopes],
            std_errors,
            margins,
            strict=True,
        )
    t = F.try_divide("estimate", "std_error")
    return create_small_df(
        spark, terms, "term string, estimate double, std_error double, margin double"
    ).select(
        "term",
        "estimate",
        "std_error",
        t.alias("t"),
        t_test_p_value(t, F.lit(fit.df_resid)).alias("p_value"),
        F.expr("estimate - margin AS ci_low"),
        F.expr("estimate + margin AS ci_high"),
    )


def fit_summary(fit: PriceRegression) -> DataFrame:
    """Return one row with R-squared, the overall F-test, the log-likelihood, AIC and BIC."""
    stats_df = create_small_df(
        fit.rows.sparkSession,
        (
            [(fit.n, len(fit.features), fit.df_resid, fit.rss, fit.tss)]
            if fit.estimable
            else []
        ),
        "n bigint, df_model int, df_resid bigint, rss double, tss double",
    )
    return stats_df.selectExpr(
        "*",
        "1 - try_divide(rss, tss) AS r_squared",
        "try_divide((tss - rss) / df_model, rss / df_resid) AS f_statistic",
        f"-n / 2 * (ln({math.tau}D * rss / n) + 1) AS log_likelihood",
    ).select(
        "n",
        "df_model",
        "df_resid",
        "r_squared",
        F.expr("1 - (1 - r_squared) * (n - 1) / df_resid AS adj_r_squared"),
        "f_statistic",
        f_test_p_value(
            F.col("f_statistic"), F.col("df_model"), F.col("df_resid")
        ).alias("f_p_value"),
        "log_likelihood",
        F.expr("2 * (df_model + 1) - 2 * log_likelihood AS aic"),
        F.expr("ln(n) * (df_model + 1) - 2 * log_likelihood AS bic"),
    )


def currency_error(fit: PriceRegression) -> DataFrame:
    """Return one row of error metrics for the exponentiated predictions, as a baseline for the price model."""
    errors_df = fit.rows.agg(
        F.count("*").alias("n"), *prediction_errors(F.exp(fit.fitted()), F.col("price"))
    )
    return errors_df.select("n", "mae", "rmse", "mean_error").filter(
        F.lit(fit.estimable)
    )


def fit_regression_by_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = CAPACITY_COLUMNS,
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Fit one regression per group with at least `min_rows` rows. Rank-deficient groups get null estimates."""
    fits_df = fit_least_squares(df, features, "log_price", by).filter(
        F.col("n") >= min_rows
    )
    slopes = [
        F.expr(f"slopes[{index}] AS coef_{name}") for index, name in enumerate(features)
    ]
    return fits_df.select(
        *by, "n", "intercept", *slopes, F.expr("1 - try_divide(rss, tss) AS r_squared")
    )
