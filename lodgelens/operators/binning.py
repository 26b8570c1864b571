"""Reproduce the feature binning that MLlib decision trees apply before searching for splits."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.learning import FEATURES_COL, with_feature_vector

_MAX_TREE_DEPTH = 30


def split_thresholds(
    points: DataFrame, features: Sequence[str], max_bins: int, seed: int
) -> dict[str, list[float]]:
    """Return each feature's sorted candidate split thresholds for trees fitted to `points` with these settings.

    Rows are weighted by `copies`. MLlib chooses thresholds independently of the label, but exposes only those
    that a tree uses. A fully grown tree that predicts the feature from itself uses all of them.
    """
    medians = points.agg(
        *(F.percentile_approx(name, 0.5, 100).cast("double") for name in features)
    ).first()
    regressor = DecisionTreeRegressor(
        featuresCol=FEATURES_COL,
        weightCol="copies",
        maxDepth=_MAX_TREE_DEPTH,
        maxBins=max_bins,
        seed=seed,
    )

    def fit_thresholds(name: str, median: float) -> list[float]:
        # Centre the label so that rounding error does not mask the variance between adjacent bins.
        tree = regressor.fit(
            with_feature_vector(
                points.select(name, "copies", (F.col(name) - median).alias("label")),
                [name],
            )
        )
        return sorted(map(float, re.findall(r"<= (\S+)\)", tree.toDebugString)))

    return {
        name: fit_thresholds(name, median)
        for name, median in zip(features, medians, strict=True)
    }


def get_bin_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the columns added by `with_bins`."""
    return [f"_bin_{name}" for name in features]


def with_bins(df: DataFrame, thresholds: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add a bin index column per feature. As in a decision tree, a value equal to a threshold goes in the lower bin."""
    for (name, bin_edges), bin_col in zip(
        thresholds.items(), get_bin_column_names(list(thresholds)), strict=True
    ):
        if bin_edges:
            splits = [
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in bin_edges),
                math.inf,
            ]
            # Clear Bucketizer's categorical metadata, which would make trees treat the bins as unordered.
            df = (
                Bucketizer(splits=splits, inputCol=name, outputCol=bin_col)
                .transform(df)
                .withMetadata(bin_col, {})
            )
        else:
            df = df.withColumn(bin_col, F.lit(0.0))
    return df
