"""Residual and multicollinearity diagnostics for the price regression."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.statistics import normality_p_value
from lodgelens.inference.regression import PriceRegression
from lodgelens.operators.least_squares import EXACT_FIT_TOLERANCE
from lodgelens.operators.sequences import with_lag
from lodgelens.sources.tables import create_small_df

MAX_ACCEPTABLE_VIF = 5.0
MIN_OMNIBUS_ROWS = 8


def residual_diagnostics(fit: PriceRegression) -> DataFrame:
    """Return one row with residual normality and autocorrelation statistics and the design matrix condition number."""
    stats_df = create_small_df(
        fit.rows.sparkSession,
        [(*_residual_statistics(fit), _condition_number(fit))] if fit.estimable else [],
        "skew double, kurtosis double, omnibus double, durbin_watson double, condition_number double",
    )
    jarque_bera = F.expr("skew * skew + pow(kurtosis - 3, 2) / 4") * (fit.n / 6)
    return stats_df.select(
        "skew",
        "kurtosis",
        jarque_bera.alias("jarque_bera"),
        normality_p_value(jarque_bera).alias("jarque_bera_p"),
        "omnibus",
        normality_p_value(F.col("omnibus")).alias("omnibus_p"),
        "durbin_watson",
        "condition_number",
    )


def variance_inflation(fit: PriceRegression, centred: bool = False) -> DataFrame:
    """Compute each feature's VIF: its total over its residual sum of squares when regressed on the other features.

    By default the auxiliary regressions have no intercept, which gives much higher factors for
    all-positive features than the standard `centred` form. The VIF is null for a perfect fit.
    """
    gram_matrix = np.array(fit.scatter) if centred else fit.cross_products()[1:, 1:]
    vif_rows = [
        (feature, _variance_inflation_factor(gram_matrix, index))
        for index, feature in enumerate(fit.features)
    ]
    is_acceptable = F.coalesce(F.col("vif") < MAX_ACCEPTABLE_VIF, F.lit(False))
    vif_df = create_small_df(
        fit.rows.sparkSession, vif_rows, "feature string, vif double"
    )
    return vif_df.withColumn("acceptable", is_acceptable)


def omnibus_statistic(n: int, skew: float, kurtosis: float) -> float | None:
    """Compute the K-squared normality statistic (D'Agostino et al., 1990). `kurtosis` is Pearson's (normal = 3)."""
    if n < MIN_OMNIBUS_ROWS:
        return None
    kurtosis_z = _kurtosis_z_score(n, kurtosis)
    return None if kurtosis_z is None else _skew_z_score(n, skew) ** 2 + kurtosis_z**2


def _variance_inflation_factor(gram_matrix: np.ndarray, index: int) -> float | None:
    if not np.isfinite(gram_matrix).all():
        return None
    predictor_mask = np.arange(len(gram_matrix)) != index
    tss = gram_matrix[index, index]
    cross_products = gram_matrix[predictor_mask, index]
    coefficients, *_ = np.linalg.lstsq(
        gram_matrix[np.ix_(predictor_mask, predictor_mask)],
        cross_products,
        rcond=EXACT_FIT_TOLERANCE,
    )
    rss = tss - cross_products @ coefficients
    return tss / rss if rss > EXACT_FIT_TOLERANCE * tss else None


def _residual_statistics(fit: PriceRegression) -> tuple[float | None, ...]:
    """Return skew, kurtosis, the omnibus statistic and Durbin-Watson (ordered by listing id, then residual)."""
    if fit.rss == 0:
        return None, None, None, None
    residuals = fit.rows.select(
        "listing_id", (F.col("log_price") - fit.fitted()).alias("residual")
    )
    skew, kurtosis = residuals.selectExpr(
        "skewness(residual)", "kurtosis(residual) + 3"
    ).first()
    # Duplicate rows sort adjacently and have a zero difference, so deduplicating does not change the sum.
    lagged_df = with_lag(
        residuals.distinct(), "residual", "previous", order=["listing_id", "residual"]
    )
    (sum_squared_diffs,) = lagged_df.selectExpr(
        "sum(pow(residual - previous, 2))"
    ).first()
    return (
        skew,
        kurtosis,
        omnibus_statistic(fit.n, skew, kurtosis),
        sum_squared_diffs / fit.rss,
    )


def _condition_number(fit: PriceRegression) -> float | None:
    min_eigenvalue, *_, max_eigenvalue = np.linalg.eigvalsh(fit.cross_products())
    return math.sqrt(max_eigenvalue / min_eigenvalue) if min_eigenvalue > 0 else None


def _skew_z_score(n: int, skew: float) -> float:
    standardised = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # Excess kurtosis of the sample skew, in integer arithmetic: subtracting 3 afterwards loses precision for large n.
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_one = 2 * excess_kurtosis / (math.sqrt(4 + 2 * excess_kurtosis) + 2)
    return math.asinh(standardised * math.sqrt(w2_minus_one / 2)) / math.sqrt(
        math.log1p(w2_minus_one) / 2
    )


def _kurtosis_z_score(n: int, kurtosis: float) -> float | None:
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    kurtosis_skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    kurtosis_skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / kurtosis_skew * (
        2 / kurtosis_skew + math.sqrt(1 + 4 / kurtosis_skew**2)
    )
    denominator = 1 + standardised * math.sqrt(2 / (shape - 4))
    if denominator == 0:
        return None
    return (
        1 - 2 / (9 * shape) - float(np.cbrt((1 - 2 / shape) / denominator))
    ) / math.sqrt(2 / (9 * shape))
