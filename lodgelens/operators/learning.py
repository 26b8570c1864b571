"""Training data preparation for MLlib's iterative estimators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from lodgelens.sources.scratch import checkpointed

FEATURES_COL = "_features"
# Estimators run hundreds of short jobs; with fewer rows than this, task startup overhead exceeds the compute time.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 500_000


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector that MLlib expects."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL).transform(
        df
    )


def get_training_partition_count(row_count: int) -> int:
    """Return the number of partitions for a training set of `row_count` rows.

    More partitions speed up each pass, but their task overhead is paid hundreds of times per fit, and several fits
    usually run concurrently. The square root balances the two costs until per-task memory becomes the limit.
    """
    return max(
        2,
        math.ceil(math.sqrt(row_count / MIN_ROWS_PER_TASK)),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )


def prepare_training_data(
    df: DataFrame, row_count: int, features: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Checkpoint the `row_count` rows of `df` with their feature vector, evenly partitioned in a deterministic order.

    `key_cols` must uniquely identify a row. A seeded fit is reproducible only for a given input partitioning
    and row order, so both are derived from the data alone, independent of cluster size.
    """
    partitioned = df.repartition(
        get_training_partition_count(row_count), *key_cols
    ).sortWithinPartitions(*key_cols)
    return checkpointed(with_feature_vector(partitioned, features))
