"""K-means segmentation model with named segments that can be saved and applied to new listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.errors import MissingInputError
from lodgelens.operators.clustering import (
    Centres,
    KMeansSettings,
    WeightedPointSet,
    FeatureScaler,
    with_nearest_centre,
)
from lodgelens.sources import files

FEATURES = ("price", "accommodates", "occupancy_rate", "estimated_revenue")
# Ordered by ascending mean price. Despite the names, room type is not a clustering feature.
SEGMENT_NAMES = (
    "Budget Segment",
    "Mid-Tier Entire Homes",
    "Premium / Commercial Listings",
)
DEFAULT_KMEANS = KMeansSettings()


@dataclass(frozen=True)
class SegmentModel:
    """A feature scaler and one cluster centre per segment name.

    The model has no segments if it was fitted on too few distinct listings.
    """

    scaling: FeatureScaler
    centres: Centres
    names: list[str]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        segment_names: Sequence[str] = SEGMENT_NAMES,
        settings: KMeansSettings = DEFAULT_KMEANS,
    ) -> SegmentModel:
        """Fit one cluster per segment name and label the clusters in ascending order of mean price."""
        scaler = FeatureScaler.fit(training_df, FEATURES)
        centres = WeightedPointSet.of(training_df, scaler).best_centres(
            len(segment_names), settings
        )
        if not centres:
            return cls(scaler, [], [])
        clustered_df = with_nearest_centre(
            scaler.apply(training_df), scaler.scores, centres
        )
        mean_prices = dict(clustered_df.groupBy("cluster").avg("price").collect())
        sorted_clusters = sorted(
            mean_prices, key=lambda cluster: (mean_prices[cluster], centres[cluster])
        )
        return cls(
            scaler,
            [centres[cluster] for cluster in sorted_clusters],
            list(segment_names[: len(sorted_clusters)]),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the feature z-scores, the nearest `segment` and the `distance` to its centre."""
        clustered_df = with_nearest_centre(
            self.scaling.apply(df), self.scaling.scores, self.centres
        )
        segment = F.get(F.lit(self.names).cast("array<string>"), "cluster").alias(
            "segment"
        )
        return clustered_df.filter(F.lit(bool(self.names))).select(
            *df.columns, *self.scaling.scores, segment, "distance"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, overwriting any existing file."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """Load a model written by `save`."""
        document = files.read_json(spark, path)
        if document is None:
            raise MissingInputError(
                f"No saved segments at {path}; run the learn stage first."
            )
        return cls(
            FeatureScaler(**document["scaling"]), document["centres"], document["names"]
        )
