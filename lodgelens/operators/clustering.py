"""Z-score standardisation and k-means with multiple initialisations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.statistics import zero_if_constant
from lodgelens.operators.learning import FEATURES_COL, prepare_training_data
from lodgelens.session import map_concurrently
from lodgelens.sources.scratch import checkpointed

Centres = list[list[float]]

SHARES_PER_POINT = 100


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises features using their means and population standard deviations."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute the mean and standard deviation of each feature in one pass."""
        means, stddevs = df.agg(
            F.array(*(F.avg(name) for name in features)),
            F.array(*(zero_if_constant(name, F.stddev_pop(name)) for name in features)),
        ).first()
        for name, stddev in zip(features, stddevs, strict=True):
            if stddev is not None and not math.isfinite(stddev):
                raise ValueError(f"{name} has values too large to standardise.")
        return cls(list(features), means, stddevs)

    @property
    def scores(self) -> list[str]:
        """The names of the z-score columns that `apply` adds."""
        return [f"z_{name}" for name in self.features]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a z-score column for each feature. Constant features score 0."""
        feature_stats = zip(
            self.scores, self.features, self.means, self.deviations, strict=True
        )
        return df.withColumns(
            {
                score_col: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
                for score_col, name, mean, stddev in feature_stats
            }
        )


@dataclass(frozen=True)
class KMeansSettings:
    """K-means parameters. A run converges when no centre moves more than `tolerance` standard deviations."""

    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-3
    seed: int = 42


@dataclass(frozen=True)
class WeightedPointSet:
    """Standardised points weighted by the `copies` column. `size` is the number of distinct points."""

    points: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, scaler: FeatureScaler) -> WeightedPointSet:
        """Checkpoint every distinct point of `df`, without approximation, for reuse over hundreds of k-means passes.

        MLlib ignores weights when it samples initial centres. Each point is therefore split into equally weighted
        replicas in proportion to its frequency, averaging at most `SHARES_PER_POINT` per point.
        """
        points = checkpointed(
            df.groupBy(*scaler.features).agg(F.count("*").alias("copies"))
        )
        distinct_count, row_count = points.agg(
            F.count("*"), F.zeroifnull(F.sum("copies"))
        ).first()
        replica_count = min(row_count, SHARES_PER_POINT * distinct_count)
        # Explode in two stages to keep the arrays small for very frequent points.
        replicated = (
            points.withColumn(
                "_shares",
                F.expr(
                    f"ceil(try_divide(double(copies) * {replica_count}, {row_count}))"
                ),
            )
            .withColumn("_step", F.ceil(F.sqrt("_shares")))
            .withColumn("_first", F.explode(F.sequence(F.lit(1), "_step")))
            .withColumn("_share", F.explode(F.sequence("_first", "_shares", "_step")))
            .select(*scaler.features, "_share", F.expr("copies / _shares AS copies"))
        )
        return cls(
            prepare_training_data(
                scaler.apply(replicated),
                replica_count,
                scaler.scores,
                [*scaler.features, "_share"],
            ),
            distinct_count,
        )

    def best_centres(self, k: int, settings: KMeansSettings) -> Centres:
        """Return the centres of the lowest-cost fit with `k` non-empty clusters, or [] if `size` is less than `k`."""
        if self.size < k:
            return []

        def fit_model(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=k, seed=seed, maxIter=settings.max_iterations, tol=settings.tolerance
            )
            model = (
                kmeans.setFeaturesCol(FEATURES_COL)
                .setWeightCol("copies")
                .fit(self.points)
            )
            # Extreme outliers can exhaust the default two initialisation steps before k initial centres are found.
            return (
                model
                if _count_nonempty_clusters(model) == k
                else kmeans.setInitSteps(2 * k).fit(self.points)
            )

        seeds = range(settings.seed, settings.seed + settings.starts)
        models = map_concurrently(self.points.sparkSession, fit_model, seeds)
        best_model = min(
            models,
            key=lambda model: (
                -_count_nonempty_clusters(model),
                model.summary.trainingCost,
            ),
        )
        return [centre.tolist() for centre in best_model.clusterCenters()]


def nearest_centre(coordinate_cols: Sequence[str], centres: Centres) -> Column:
    """Return a struct of the nearest centre's index (`cluster`) and squared distance (`square`), or null if none."""
    squared_distances = (
        " + ".join(
            f"pow(`{name}` - ({coordinate!r}D), 2)"
            for name, coordinate in zip(coordinate_cols, centre, strict=True)
        )
        for centre in centres
    )
    candidates_sql = ", ".join(
        f"struct({squared_distance}, {cluster})"
        for cluster, squared_distance in enumerate(squared_distances)
    )
    return F.expr(
        f"array_min(CAST(array({candidates_sql}) AS array<struct<square: double, cluster: int>>))"
    )


def with_nearest_centre(
    df: DataFrame, coordinate_cols: Sequence[str], centres: Centres
) -> DataFrame:
    """Add `cluster`, the index of the nearest centre, and the Euclidean `distance` to it."""
    return df.withColumn(
        "_nearest", nearest_centre(coordinate_cols, centres)
    ).selectExpr(
        "* EXCEPT (_nearest)", "_nearest.cluster", "sqrt(_nearest.square) AS distance"
    )


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
