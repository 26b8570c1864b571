"""Gradient-boosted regression trees that predict nightly price from location and capacity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.errors import MissingInputError
from lodgelens.operators.binning import (
    get_bin_column_names,
    split_thresholds,
    with_bins,
)
from lodgelens.operators.learning import (
    FEATURES_COL,
    prepare_training_data,
    with_feature_vector,
)
from lodgelens.sources import files
from lodgelens.sources.scratch import checkpointed
from lodgelens.sources.tables import create_small_df

FEATURES = ("latitude", "longitude", "accommodates", "bedrooms", "beds")
# Below this size, too few rows share the same bins to justify the extra passes needed to aggregate them.
MIN_ROWS_TO_BIN = 500_000

_TREES_DIR = "trees"
_FEATURES_PATH = f"{_TREES_DIR}/features.json"
_THRESHOLDS_PATH = f"{_TREES_DIR}/thresholds.json"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    `learning_rate` is the fraction of the remaining residual corrected by each tree after the first.
    MLlib does not regularise the values of small leaves, so `min_leaf_rows` prevents a single outlier from
    determining the predictions for similar listings.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    min_leaf_rows: int = 10
    max_bins: int = 256
    seed: int = 42


DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class TrainingSet:
    """Training data, materialised once in the estimator's input format for reuse across fits.

    Under squared loss, rows with identical features are equivalent to a single row in `points` with their
    mean label, weighted by their count. If there is a `fold` column, rows are aggregated only within each fold.
    A `binned` set has `thresholds`, and its points hold bin indices instead of raw feature values.
    """

    points: DataFrame
    features: list[str]
    rows_per_fold: dict[int, int]
    thresholds: dict[str, list[float]] | None = None

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> TrainingSet:
        """Build a training set from the raw values of `features`, with `log_price` as the label."""
        df = df if "fold" in df.columns else df.withColumn("fold", F.lit(0))
        key_cols = [*features, "fold"]
        fold_sizes = dict(df.groupBy("fold").count().collect())
        points = df.groupBy(*key_cols).agg(
            F.avg("log_price").alias("label"), F.count("*").alias("copies")
        )
        return cls(
            prepare_training_data(points, sum(fold_sizes.values()), features, key_cols),
            list(features),
            fold_sizes,
        )

    def without(self, fold: int) -> TrainingSet:
        """Return the training set with `fold` held out."""
        return TrainingSet(
            self.points.filter(F.col("fold") != fold),
            self.features,
            self.rows_per_fold | {fold: 0},
        )

    def binned(self, settings: BoostingSettings) -> TrainingSet:
        """Aggregate a large training set by feature bin, using the bin count and seed from `settings`.

        Trees split only on bins, so the fitted trees are unchanged, but training cost scales with the number of
        distinct bin combinations rather than rows. This also aggregates across folds, so hold out a fold first.
        """
        if self.thresholds or sum(self.rows_per_fold.values()) < MIN_ROWS_TO_BIN:
            return self
        thresholds = split_thresholds(
            self.points, self.features, settings.max_bins, settings.seed
        )
        bin_cols = get_bin_column_names(self.features)
        binned_df = checkpointed(
            with_bins(self.points, thresholds)
            .groupBy(*bin_cols)
            .agg(
                F.expr("sum(label * copies) / sum(copies) AS label"),
                F.sum("copies").alias("copies"),
            )
        )
        return replace(
            self,
            points=prepare_training_data(
                binned_df, binned_df.count(), bin_cols, bin_cols
            ),
            thresholds=thresholds,
        )


@dataclass(frozen=True)
class PriceModel:
    """A tree ensemble that predicts log price, with its ordered list of input features.

    A model fitted on empty data has no `trees`. It predicts null, has zero feature importances and cannot be saved.
    If `thresholds` is set, the trees take bin indices instead of raw feature values.
    """

    trees: GBTRegressionModel | None
    features: list[str]
    thresholds: dict[str, list[float]] | None = None

    @classmethod
    def fit(
        cls,
        dataset: DataFrame | TrainingSet,
        settings: BoostingSettings = DEFAULT_BOOSTING,
    ) -> PriceModel:
        """Fit a model that predicts `log_price` on `dataset`."""
        training_set = (
            dataset if isinstance(dataset, TrainingSet) else TrainingSet.of(dataset)
        )
        total_rows = sum(training_set.rows_per_fold.values())
        if not total_rows:
            return cls(None, training_set.features)
        training_set = training_set.binned(settings)
        # MLlib takes the minimum leaf weight as a fraction of all rows, and it must be below 0.5.
        can_split = total_rows >= 2 * settings.min_leaf_rows
        estimator = GBTRegressor(
            featuresCol=FEATURES_COL,
            weightCol="copies",
            predictionCol="_log_prediction",
            maxIter=settings.trees,
            maxDepth=settings.max_depth if can_split else 0,
            # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=settings.learning_rate / 2,
            minWeightFractionPerNode=(
                (settings.min_leaf_rows - 0.5) / total_rows if can_split else 0.0
            ),
            # MLlib samples maxBins^2 points to find splits. It must see every binned point or it may miss a rare bin.
            maxBins=(
                max(settings.max_bins, math.isqrt(total_rows) + 1)
                if training_set.thresholds
                else settings.max_bins
            ),
            seed=settings.seed,
            # All trees built since the last checkpoint are serialised with every task.
            checkpointInterval=4,
        )
        return cls(
            estimator.fit(training_set.points),
            training_set.features,
            training_set.thresholds,
        )

    def predict(self, df: DataFrame, output_col: str = "predicted_price") -> DataFrame:
        """Add the exponentiated prediction as `output_col`, without bias correction. Features must be non-null."""
        if self.trees is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        input_cols = (
            get_bin_column_names(self.features) if self.thresholds else self.features
        )
        scored_df = self.trees.transform(
            with_feature_vector(with_bins(df, self.thresholds or {}), input_cols)
        )
        return scored_df.select(*df.columns, F.exp("_log_prediction").alias(output_col))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total split gain, ranked with `place` 1 as the least important."""
        gains = (
            [0.0] * len(self.features)
            if self.trees is None
            else self.trees.featureImportances.toArray().tolist()
        )
        ranked_features = sorted(zip(gains, self.features, strict=True))
        rows = [
            (feature, importance, rank)
            for rank, (importance, feature) in enumerate(ranked_features, start=1)
        ]
        return create_small_df(
            spark, rows, "feature string, importance double, place int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one. The feature list is written last as a completion marker."""
        if self.trees is None:
            raise ValueError(
                "There are no training rows: no listing has all three capacities and a calendar."
            )
        self.trees.write().overwrite().save(f"{path}/{_TREES_DIR}")
        if self.thresholds:
            files.write_json(spark, f"{path}/{_THRESHOLDS_PATH}", self.thresholds)
        files.write_json(spark, f"{path}/{_FEATURES_PATH}", self.features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load a model written by `save`."""
        features = files.read_json(spark, f"{path}/{_FEATURES_PATH}")
        if features is None:
            raise MissingInputError(
                f"No saved price model at {path}; run the learn stage first."
            )
        thresholds = files.read_json(spark, f"{path}/{_THRESHOLDS_PATH}")
        return cls(
            GBTRegressionModel.load(f"{path}/{_TREES_DIR}"), features, thresholds
        )
