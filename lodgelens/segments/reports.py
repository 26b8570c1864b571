"""Segment reports. `segmented_df` arguments are the output of `SegmentModel.assign`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.errors import MissingInputError
from lodgelens.market.prices import CHART_PRICE_CAP
from lodgelens.operators.clustering import (
    KMeansSettings,
    WeightedPointSet,
    FeatureScaler,
    nearest_centre,
)
from lodgelens.segments.model import DEFAULT_KMEANS, FEATURES
from lodgelens.sources import files
from lodgelens.sources.schemas import to_ddl
from lodgelens.sources.tables import create_small_df

SWEEP_K_VALUES = range(2, 7)
_PROFILE_FIELDS = {
    "listing_count": "bigint",
    **{f"mean_{name}": "double" for name in FEATURES},
    "cost": "double",
}


def build_profiles(segmented_df: DataFrame) -> DataFrame:
    """Compute each segment's size, unscaled feature means and within-cluster sum of squares, ordered by mean price."""
    feature_means = [F.avg(name).alias(f"mean_{name}") for name in FEATURES]
    profiles_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("listing_count"),
        *feature_means,
        _within_cluster_sse().alias("cost"),
    )
    return profiles_df.orderBy("mean_price")


def save_profiles(profiles_df: DataFrame, path: str) -> None:
    """Save the output of `build_profiles` as a JSON object keyed by segment, overwriting any existing file."""
    document = {
        row.segment: {name: row[name] for name in _PROFILE_FIELDS}
        for row in profiles_df.collect()
    }
    files.write_json(profiles_df.sparkSession, path, document)


def load_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Load the segment profiles written by `save_profiles`."""
    document = files.read_json(spark, path)
    if document is None:
        raise MissingInputError(
            f"No segment profiles at {path}; run the learn stage first."
        )
    rows = [
        (segment, *(profile[name] for name in _PROFILE_FIELDS))
        for segment, profile in document.items()
    ]
    return create_small_df(
        spark, rows, to_ddl({"segment": "string", **_PROFILE_FIELDS})
    )


def chart_points(
    segmented_df: DataFrame, price_cap: float = CHART_PRICE_CAP
) -> DataFrame:
    """Return the scatter chart points. Listings at or above `price_cap` are used in clustering but not plotted."""
    return segmented_df.filter(F.col("price") < price_cap).select(
        "price", "occupancy_rate", "segment"
    )


def neighbourhood_mix(
    segmented_df: DataFrame, segment_names: Sequence[str]
) -> DataFrame:
    """Compute the distribution of each neighbourhood's listings across `segment_names`, including empty segments."""
    segment_stats = F.expr("struct(count(*) AS n, avg(price) AS price) AS part")
    segment_stats_df = segmented_df.groupBy("neighbourhood", "segment").agg(
        segment_stats
    )
    neighbourhoods_df = segment_stats_df.groupBy("neighbourhood").agg(
        F.expr("sum(part.n) AS neighbourhood_rows"),
        F.expr("map_from_entries(collect_list(struct(segment, part))) AS parts"),
    )
    return neighbourhoods_df.withColumn(
        "segment", F.explode(F.lit(list(segment_names)).cast("array<string>"))
    ).selectExpr(
        "neighbourhood",
        "segment",
        "neighbourhood_rows",
        "coalesce(parts[segment].n, 0) AS listing_count",
        "coalesce(parts[segment].n, 0) / neighbourhood_rows AS listing_share",
        "parts[segment].price AS mean_price",
    )


def sweep_cluster_counts(
    training_df: DataFrame,
    k_values: Sequence[int] = SWEEP_K_VALUES,
    settings: KMeansSettings = DEFAULT_KMEANS,
) -> DataFrame:
    """Compute the explained variance and the range of cluster sizes for each `k` that has enough data points."""
    scaler = FeatureScaler.fit(training_df, FEATURES)
    point_set = WeightedPointSet.of(training_df, scaler)
    cluster_by_k = {
        k: nearest_centre(scaler.scores, point_set.best_centres(k, settings))["cluster"]
        for k in k_values
    }
    assignments = (
        F.struct(F.lit(k).alias("k"), cluster.alias("cluster"))
        for k, cluster in cluster_by_k.items()
    )
    cluster_stats_df = (
        scaler.apply(training_df)
        .select(*scaler.scores, F.inline(F.array(*assignments)))
        .groupBy("k", "cluster")
        .agg(F.count("*").alias("members"), _within_cluster_sse().alias("group_cost"))
    )
    # After standardization, every non-constant feature has a variance of 1.
    total_cost = F.sum("members") * float(sum(map(bool, scaler.deviations)))
    return (
        cluster_stats_df.filter(F.col("k") <= point_set.size)
        .groupBy("k")
        .agg(
            F.sum("members").alias("n"),
            total_cost.alias("total_cost"),
            F.sum("group_cost").alias("cost"),
            (1 - F.sum("group_cost") / total_cost).alias("explained"),
            F.min("members").alias("smallest_group"),
            F.max("members").alias("largest_group"),
        )
        .orderBy("k")
    )


def _within_cluster_sse() -> Column:
    return F.expr(
        f"count(*) * ({' + '.join(f'var_pop(z_{name})' for name in FEATURES)})"
    )
