"""Statistical queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.inference import comparisons, diagnostics, regression
from lodgelens.star.views import MarketViews


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether entire homes and private rooms differ in price, and report the effect size."""
    return comparisons.run_room_type_test(MarketViews(spark, data_dir).analysis_rows())


def cohens_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price premium of entire homes over private rooms in currency units and pooled standard deviations."""
    return welch_t_test(spark, data_dir).selectExpr(
        "mean_entire - mean_private AS mean_difference", "cohens_d"
    )


def room_premium_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the entire-home vs. private-room price test for each neighbourhood."""
    return comparisons.run_room_type_test_by_group(
        MarketViews(spark, data_dir).analysis_rows(), ["neighbourhood"]
    )


def superhost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare superhosts' listings with others on price, occupancy and revenue."""
    return comparisons.compare_superhosts(
        MarketViews(spark, data_dir).enriched("host_is_superhost")
    )


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log-price coefficients for guests, bedrooms and beds, with standard errors and confidence intervals."""
    return regression.coefficients(_fit_price_regression(spark, data_dir))


def ols_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goodness-of-fit statistics for the log-price regression."""
    return regression.fit_summary(_fit_price_regression(spark, data_dir))


def ols_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the regression's residuals for normality and autocorrelation, and its design matrix for conditioning."""
    return diagnostics.residual_diagnostics(_fit_price_regression(spark, data_dir))


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three capacity features for multicollinearity."""
    return diagnostics.variance_inflation(_fit_price_regression(spark, data_dir))


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the log-price regression's prediction error in currency units."""
    return regression.currency_error(_fit_price_regression(spark, data_dir))


def price_regression_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the log-price regression separately for each neighbourhood."""
    return regression.fit_regression_by_group(
        MarketViews(spark, data_dir).analysis_rows(), ["neighbourhood"]
    )


def _fit_price_regression(
    spark: SparkSession, data_dir: str
) -> regression.PriceRegression:
    return regression.PriceRegression.fit(MarketViews(spark, data_dir).analysis_rows())
