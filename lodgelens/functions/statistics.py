"""Dispersion aggregates, error metrics and tail probabilities.

The special functions come from Apache Commons Math, which ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300


def zero_if_constant(value: Column | str, dispersion: Column) -> Column:
    """Force the `dispersion` aggregate to exactly 0 when all values are equal.

    Merging partial means leaves a floating-point error near 1e-30 on constant input. Dividing by it
    would produce a huge number where the result should be undefined.
    """
    return dispersion * (F.min(value) < F.max(value)).cast("double")


def prediction_errors(predicted: Column, actual: Column) -> list[Column]:
    """Return the `mean_error`, `mae` and `rmse` aggregates of predicted minus actual."""
    error = predicted - actual
    return [
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error**2)).alias("rmse"),
    ]


def t_test_p_value(t_stat: Column, dof: Column) -> Column:
    """Return the two-sided tail probability of Student's t distribution."""
    return _regularized_incomplete_beta(
        F.try_divide(dof, dof + t_stat * t_stat), dof / 2, F.lit(0.5)
    )


def f_test_p_value(f_stat: Column, dof_model: Column, dof_resid: Column) -> Column:
    """Return the upper tail probability of the F distribution."""
    return _regularized_incomplete_beta(
        F.try_divide(dof_resid, dof_resid + dof_model * f_stat),
        dof_resid / 2,
        dof_model / 2,
    )


def normality_p_value(statistic: Column) -> Column:
    """Return the upper tail probability of the chi-squared distribution with two degrees of freedom."""
    return _flush_to_zero(F.exp(statistic / -2))


def t_critical_value(spark: SparkSession, confidence: float, dof: float) -> float:
    """Return the critical t value: the half-width, in standard errors, of a two-sided `confidence` interval."""
    accuracy = 1e-14
    distribution = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
        float(dof), accuracy
    )
    return distribution.inverseCumulativeProbability((1 + confidence) / 2)


def _regularized_incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    probability = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        a,
        b,
    )
    return F.when(x.isNotNull(), _flush_to_zero(probability.cast("double")))


def _flush_to_zero(probability: Column) -> Column:
    return F.when(probability < MIN_P_VALUE, 0.0).otherwise(probability)
