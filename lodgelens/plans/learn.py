"""Learn stage: train the price and segmentation models on the enriched listing dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.errors import MissingInputError
from lodgelens.operators.clustering import KMeansSettings
from lodgelens.pricing import validation
from lodgelens.pricing.model import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    PriceModel,
    TrainingSet,
)
from lodgelens.segments import reports
from lodgelens.segments.model import DEFAULT_KMEANS, SegmentModel
from lodgelens.session import run_concurrently
from lodgelens.sources import files
from lodgelens.sources.schemas import to_ddl
from lodgelens.sources.tables import create_small_df
from lodgelens.sources.workspace import Workspace
from lodgelens.star.complete_rows import GROUPING_COLUMNS, training_rows

logger = logging.getLogger(__name__)

_METRICS_SCHEMA = {
    "training_rows": "bigint",
    "features": "string",
    "folds": "int",
    "cv_mae": "double",
    "cv_rmse": "double",
    "train_mae": "double",
    "baseline_mae": "double",
}


def learn(
    workspace: Workspace,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
    kmeans: KMeansSettings = DEFAULT_KMEANS,
) -> DataFrame:
    """Write the training data, train both models concurrently, and return the price model's metrics."""
    training_df = write_training_rows(workspace)
    metrics, _ = run_concurrently(
        workspace.spark,
        lambda: train_price_model(workspace, training_df, boosting),
        lambda: segment_listings(workspace, training_df, kmeans),
    )
    return metrics


def write_training_rows(workspace: Workspace) -> DataFrame:
    """Write the complete cases from the published listing dimension as a snapshot of the training data."""
    return workspace.models.write(
        "complete_cases",
        training_rows(workspace.star.read("dim_listings")).drop(*GROUPING_COLUMNS),
    )


def train_price_model(
    workspace: Workspace,
    training_df: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Cross-validate the model, fit it on all of `training_df`, and save it with its feature importances and metrics.

    Returns the metrics as one row, with errors in currency units. `baseline_mae` is the MAE of predicting the mean.
    """
    training_set = TrainingSet.of(validation.with_fold(training_df))

    def cross_validate() -> dict[str, float]:
        errors_df = validation.fold_errors(
            validation.held_out_predictions(
                training_df, settings, training=training_set
            )
        )
        return (
            errors_df.selectExpr("avg(mae) AS cv_mae", "avg(rmse) AS cv_rmse")
            .first()
            .asDict()
        )

    cv_metrics, train_metrics = run_concurrently(
        workspace.spark,
        cross_validate,
        lambda: _publish_model(
            workspace, PriceModel.fit(training_set, settings), training_df
        ),
    )
    files.write_json(
        workspace.spark,
        workspace.price_metrics,
        train_metrics | cv_metrics | {"folds": validation.FOLDS},
    )
    return load_price_metrics(workspace)


def tune_price_model(
    workspace: Workspace,
    training_df: DataFrame,
    base_settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Tune tree depth and learning rate, refit the best model on all of `training_df`, and publish it for serving.

    Writes and returns the scores of all candidates. The saved metrics are replaced with those of the new model,
    which do not include cross-validation results.
    """
    (best_settings, scores_df), training_set = run_concurrently(
        workspace.spark,
        lambda: validation.tune(training_df, base_settings),
        lambda: TrainingSet.of(training_df).binned(base_settings),
    )
    metrics = _publish_model(
        workspace, PriceModel.fit(training_set, best_settings), training_df
    )
    files.write_json(workspace.spark, workspace.price_metrics, metrics)
    return workspace.models.write("tuning_scores", scores_df)


def load_price_metrics(workspace: Workspace) -> DataFrame:
    """Load the metrics saved by `train_price_model` as a single-row DataFrame."""
    metrics = files.read_json(workspace.spark, workspace.price_metrics)
    if metrics is None:
        raise MissingInputError(
            f"No price model metrics at {workspace.price_metrics}; run the learn stage first."
        )
    return create_small_df(
        workspace.spark,
        [[metrics[name] for name in _METRICS_SCHEMA]],
        to_ddl(_METRICS_SCHEMA),
    )


def segment_listings(
    workspace: Workspace,
    training_df: DataFrame,
    settings: KMeansSettings = DEFAULT_KMEANS,
) -> DataFrame:
    """Cluster listings into three tiers, save the model and chart points, and return the saved segment profiles."""
    model = SegmentModel.fit(training_df, settings=settings)
    model.save(workspace.spark, workspace.segment_model)
    assignments_df = model.assign(training_df)
    workspace.models.write("segment_points", reports.chart_points(assignments_df))
    reports.save_profiles(
        reports.build_profiles(assignments_df), workspace.segment_profiles
    )
    return reports.load_profiles(workspace.spark, workspace.segment_profiles)


def _publish_model(
    workspace: Workspace, model: PriceModel, training_df: DataFrame
) -> dict[str, object]:
    """Save a model fitted on `training_df` with its feature importances, and return its training metrics."""
    spark = workspace.spark
    row_count, mean_price = training_df.agg(F.count("*"), F.avg("price")).first()
    metrics = dict.fromkeys(_METRICS_SCHEMA) | {
        "training_rows": row_count,
        "features": ",".join(model.features),
    }
    if not row_count:
        logger.warning("There are no training rows, so no new price model is saved")
        return metrics

    model.save(spark, workspace.price_model)
    logger.info("Saved the price model to %s", workspace.price_model)
    # Evaluate the saved model, since that is the one that will serve requests.
    saved_model = PriceModel.load(spark, workspace.price_model)
    workspace.models.write("feature_importance", saved_model.importances(spark))
    errors_df = saved_model.predict(training_df).agg(
        F.expr("avg(abs(predicted_price - price)) AS train_mae"),
        F.avg(F.abs(F.col("price") - mean_price)).alias("baseline_mae"),
    )
    return metrics | errors_df.first().asDict()
