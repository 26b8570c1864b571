"""Price model queries over a folder of input tables. Each query fits the models it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.plans.learn import tune_price_model
from lodgelens.pricing import reports, requests, validation
from lodgelens.pricing.model import FEATURES, PriceModel
from lodgelens.sources.workspace import Workspace
from lodgelens.star.complete_rows import (
    CAPACITY_COLUMNS,
    GROUPING_COLUMNS,
    training_rows,
)
from lodgelens.star.views import MarketViews


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows into five shuffled, reproducible folds."""
    training_df = training_rows(
        MarketViews(spark, data_dir).enriched(*CAPACITY_COLUMNS)
    )
    return validation.with_fold(
        training_df.groupBy("listing_id").agg(F.count("*").alias("training_rows"))
    )


def price_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model on all training rows and return the fitted price for each."""
    training_df = MarketViews(spark, data_dir).training_rows()
    return PriceModel.fit(training_df).predict(
        training_df.select("listing_id", *FEATURES, "price"), "fitted_price"
    )


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training row after saving and reloading the model and its feature list."""
    training_df = MarketViews(spark, data_dir).training_rows()
    model = (
        PriceModel.fit(training_df)
        if training_df.isEmpty()
        else _fit_and_reload_model(training_df)
    )
    return model.predict(training_df).select("listing_id", "price", "predicted_price")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's feature importances."""
    return PriceModel.fit(MarketViews(spark, data_dir).training_rows()).importances(
        spark
    )


def price_model_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's cross-validation error for each fold."""
    return validation.fold_errors(_held_out_predictions(spark, data_dir))


def mispriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price with its out-of-fold prediction. A ratio above 1 means priced above similar listings."""
    return _held_out_predictions(spark, data_dir).selectExpr(
        "listing_id",
        "price",
        "fold",
        "predicted_price",
        "price / predicted_price AS price_ratio",
    )


def price_model_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's out-of-fold error by neighbourhood and room type."""
    return validation.errors_by_group(
        _held_out_predictions(spark, data_dir), GROUPING_COLUMNS
    )


def price_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate, then refit the best model on all rows and save it."""
    return tune_price_model(
        Workspace.scratch(spark), MarketViews(spark, data_dir).training_rows()
    )


def validate_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate price requests against the form's limits and report the invalid fields."""
    validated_df = requests.validate_requests(
        MarketViews(spark, data_dir).raw("price_requests")
    )
    return validated_df.select("request_id", "valid", "reasons")


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a nightly price for every valid request, using the saved price model."""
    market = MarketViews(spark, data_dir)
    recommendations_df = requests.recommend_prices(
        _fit_and_reload_model(market.training_rows()), market.raw("price_requests")
    )
    return recommendations_df.select("request_id", "valid", "recommended_price")


def price_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved price model's weekly drift on later scrapes to determine when to retrain."""
    market = MarketViews(spark, data_dir)
    return reports.weekly_drift(
        _fit_and_reload_model(market.training_rows()), market.raw("listing_updates")
    )


def price_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the recommended price of a reference listing to isolate the effect of location."""
    training_df = MarketViews(spark, data_dir).training_rows()
    return reports.price_surface(PriceModel.fit(training_df), training_df)


def _held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.held_out_predictions(MarketViews(spark, data_dir).training_rows())


def _fit_and_reload_model(rows: DataFrame) -> PriceModel:
    """Fit the model, save it to a scratch workspace and return the reloaded model."""
    spark = rows.sparkSession
    path = Workspace.scratch(spark).price_model
    PriceModel.fit(rows).save(spark, path)
    return PriceModel.load(spark, path)
