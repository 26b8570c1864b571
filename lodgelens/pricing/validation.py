"""Cross-validation and hyperparameter tuning for the price model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lodgelens.functions.statistics import prediction_errors
from lodgelens.operators.combining import union_all
from lodgelens.pricing.model import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    PriceModel,
    TrainingSet,
)
from lodgelens.session import map_concurrently
from lodgelens.sources.tables import create_small_df

FOLDS = 5
FOLD_SEED = 42
TUNING_DEPTHS = (3, 6)
TUNING_RATES = (0.1, 0.3)


def with_fold(rows: DataFrame, folds: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Add a `fold` column by hashing the listing id.

    Hashing prevents duplicates of a listing from leaking across the train/test split, and makes the
    assignment independent of row order and partitioning.
    """
    return rows.withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), "listing_id"), folds).cast("int")
    )


def held_out_predictions(
    rows: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    folds: int = FOLDS,
    training: TrainingSet | None = None,
) -> DataFrame:
    """Add each row's `fold` and two out-of-fold predictions, fitting the per-fold models concurrently.

    `predicted_price` comes from a model trained on the other folds, and `baseline_price` is their mean price.
    Both are null if the other folds are empty.
    Pass `training` to reuse a training set already built from the output of `with_fold`.
    """
    folds_df = with_fold(rows, folds)
    fold_totals = (
        folds_df.groupBy("fold")
        .agg(F.count("*").alias("n"), F.sum("price").alias("price"))
        .collect()
    )
    if len(fold_totals) < 2:
        return folds_df.selectExpr(
            "*", "double(NULL) AS predicted_price", "double(NULL) AS baseline_price"
        )
    training = training or TrainingSet.of(folds_df)

    def predict_fold(fold: int) -> DataFrame:
        training_totals = [total for total in fold_totals if total.fold != fold]
        mean_price = sum(total.price for total in training_totals) / sum(
            total.n for total in training_totals
        )
        model = PriceModel.fit(training.without(fold), settings)
        return model.predict(folds_df.filter(F.col("fold") == fold)).withColumn(
            "baseline_price", F.lit(mean_price)
        )

    return union_all(
        map_concurrently(
            rows.sparkSession, predict_fold, sorted(total.fold for total in fold_totals)
        )
    )


def fold_errors(predictions_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Compute per-fold errors of `held_out_predictions` in currency units, plus the unweighted `mean_mae` over folds."""
    errors_df = predictions_df.groupBy("fold").agg(
        F.count("*").alias("test_rows"),
        *prediction_errors(F.col("predicted_price"), F.col("price")),
        F.expr("avg(abs(baseline_price - price)) AS baseline_mae"),
    )
    fold_ids_df = create_small_df(
        predictions_df.sparkSession, [(fold,) for fold in range(folds)], "fold int"
    )
    global_window = Window.partitionBy()
    return (
        fold_ids_df.join(errors_df, "fold", "left")
        .fillna(0, ["test_rows"])
        .select(
            "fold",
            (F.sum("test_rows").over(global_window) - F.col("test_rows")).alias(
                "train_rows"
            ),
            "test_rows",
            "mae",
            "rmse",
            "baseline_mae",
            F.avg("mae").over(global_window).alias("mean_mae"),
        )
        .orderBy("fold")
    )


def errors_by_group(
    predictions_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute errors of `held_out_predictions` per value of each group column. `grain` holds the column name."""
    return (
        predictions_df.unpivot(
            ["price", "predicted_price"], list(group_columns), "grain", "group_value"
        )
        .groupBy("grain", "group_value")
        .agg(
            F.count("*").alias("n"),
            F.avg("price").alias("mean_price"),
            *prediction_errors(F.col("predicted_price"), F.col("price")),
        )
    )


def tune(
    rows: DataFrame,
    base: BoostingSettings = DEFAULT_BOOSTING,
    depths: Sequence[int] = TUNING_DEPTHS,
    rates: Sequence[float] = TUNING_RATES,
) -> tuple[BoostingSettings, DataFrame]:
    """Grid search tree depth and learning rate, holding out fold 0. Return the best settings and all scores.

    Ties go to the smaller depth, then the smaller learning rate.
    """
    folds_df = with_fold(rows)
    training = TrainingSet.of(folds_df).without(0).binned(base)
    candidates = [
        replace(base, max_depth=depth, learning_rate=rate)
        for depth, rate in sorted(product(depths, rates))
    ]

    def evaluate_candidate(settings: BoostingSettings) -> Row:
        predictions_df = PriceModel.fit(training, settings).predict(folds_df)
        return predictions_df.selectExpr(
            "count(*) AS training_rows",
            "avg(abs(predicted_price - price)) FILTER (WHERE fold != 0) AS fit_mae",
            "avg(abs(predicted_price - price)) FILTER (WHERE fold = 0) AS holdout_mae",
        ).first()

    scores = dict(
        zip(
            candidates,
            map_concurrently(rows.sparkSession, evaluate_candidate, candidates),
            strict=True,
        )
    )
    # With an empty holdout, all candidates tie.
    best_settings = min(
        candidates, key=lambda settings: scores[settings].holdout_mae or 0.0
    )
    return best_settings, create_small_df(
        rows.sparkSession,
        [
            (
                settings.max_depth,
                settings.learning_rate,
                *scores[settings],
                settings == best_settings,
            )
            for settings in candidates
        ],
        "max_depth int, learning_rate double, training_rows bigint, fit_mae double, holdout_mae double, chosen boolean",
    )
