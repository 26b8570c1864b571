"""Segmentation queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import clean_calendar, clean_listings
from lodgelens.ingest.landing import build_landed_workspace
from lodgelens.ingest.raw_folder import read_raw
from lodgelens.operators.clustering import FeatureScaler
from lodgelens.segments import reports
from lodgelens.segments.model import FEATURES, SEGMENT_NAMES, SegmentModel
from lodgelens.sources.scratch import new_scratch_path
from lodgelens.sources.tables import read_table
from lodgelens.star.complete_rows import training_rows
from lodgelens.star.measures import enrich_listings
from lodgelens.star.schema import build_listing_dimension
from lodgelens.star.views import MarketViews


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize price, capacity, occupancy and revenue to z-scores."""
    training_df = MarketViews(spark, data_dir).training_rows()
    scaler = FeatureScaler.fit(training_df, FEATURES)
    return scaler.apply(training_df).select("listing_id", *scaler.scores)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's commercial segment and its distance from that segment's centre."""
    return _fit_and_assign_segments(spark, data_dir).select(
        "listing_id", *FEATURES, "segment", "distance"
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and its mean price, capacity, occupancy and revenue."""
    return reports.build_profiles(_fit_and_assign_segments(spark, data_dir))


def stored_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment profiles as JSON and read them back as a dashboard would."""
    path = f"{new_scratch_path(spark)}/segment_profiles.json"
    reports.save_profiles(segment_profiles(spark, data_dir), path)
    return reports.load_profiles(spark, path)


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's tier and its minimum, mean and maximum price."""
    tier = (
        F.array_position(F.lit(list(SEGMENT_NAMES)), F.col("segment"))
        .cast("int")
        .alias("tier")
    )
    price_stats = [
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    ]
    return (
        _fit_and_assign_segments(spark, data_dir)
        .groupBy(tier, "segment")
        .agg(*price_stats)
        .orderBy("tier")
    )


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter chart points (price, occupancy and segment) for listings priced below 800."""
    return reports.chart_points(_fit_and_assign_segments(spark, data_dir))


def segment_mix_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each neighbourhood's listings across the three segments."""
    return reports.neighbourhood_mix(
        _fit_and_assign_segments(spark, data_dir), SEGMENT_NAMES
    )


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segmentations with two to six clusters to check whether three tiers suit the market."""
    return reports.sweep_cluster_counts(MarketViews(spark, data_dir).training_rows())


def segment_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feed's newly landed listings to segments using a saved model, without refitting on them."""
    workspace = build_landed_workspace(read_table(spark, data_dir, "feed_files"))
    SegmentModel.fit(MarketViews(spark, data_dir).training_rows()).save(
        spark, workspace.segment_model
    )

    listings_df = build_listing_dimension(
        clean_listings(read_raw(spark, workspace.raw, "listings"))
    )
    new_listings_df = training_rows(
        enrich_listings(
            listings_df, clean_calendar(read_raw(spark, workspace.raw, "calendar"))
        )
    )
    model = SegmentModel.load(spark, workspace.segment_model)
    return model.assign(new_listings_df).select(
        "listing_id", *model.scaling.scores, "segment", "distance"
    )


def _fit_and_assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    training_df = MarketViews(spark, data_dir).training_rows()
    return SegmentModel.fit(training_df).assign(training_df)
