"""Top-N selection and fixed-size sampling per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import join_group_summary


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`.

    For `n` up to 1000, Spark applies the limit in every task before the shuffle, so a large group
    shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def sample_per_group(
    df: DataFrame, by: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows per group, uniformly and without replacement.

    `weight` is the number of input rows that each sampled row represents. The sample depends only on the
    row values and `seed`, not on row order or partitioning.

    Each row is assigned an exponential arrival time and the earliest rows are selected. Duplicate rows share
    a hash, so their first few order statistics are generated directly: each interarrival time is
    exponential, with a rate equal to the number of remaining duplicates (Renyi, 1953).
    """
    columns = df.columns

    def add_interarrival_time(arrival_time: Column, draw_number: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_hash", draw_number), 11) + 1
        ) / 2**53
        return arrival_time - F.log(uniform) / (F.col("_copies") - draw_number + 1)

    candidates = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_hash", F.xxhash64(F.lit(seed), *columns))
        .withColumn(
            "_turn",
            F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(sample_size)))),
        )
        .withColumn(
            "_time",
            F.aggregate(
                F.sequence(F.lit(1), "_turn"), F.lit(0.0), add_interarrival_time
            ),
        )
    )
    weights = df.groupBy(*by).agg(
        F.expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    return join_group_summary(
        top_n_per_group(candidates, by, ["_time", *columns], sample_size).select(
            *columns
        ),
        weights,
        by,
    )
