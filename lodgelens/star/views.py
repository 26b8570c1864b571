"""The star schema as views over the raw input tables, for queries that need no materialised tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodgelens.cleaning.rules import clean_calendar, clean_listings
from lodgelens.sources.scratch import checkpointed
from lodgelens.sources.tables import read_table
from lodgelens.star.complete_rows import CAPACITY_COLUMNS, analysis_rows, training_rows
from lodgelens.star.measures import enrich_listings
from lodgelens.star.schema import LISTING_COLUMNS, build_listing_dimension

_CORE_COLUMNS = (
    "id",
    "host_id",
    "neighbourhood_cleansed",
    "room_type",
    "price",
    "latitude",
    "longitude",
)


@dataclass(frozen=True)
class MarketViews:
    """Views over the input tables in `data_dir`."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def cleaned_listings(self) -> DataFrame:
        """Return the cleaned listings, with all columns under their source names."""
        return clean_listings(self.raw("listings"))

    def calendar(self) -> DataFrame:
        """Return the cleaned calendar."""
        return clean_calendar(self.raw("calendar_days"))

    def listings(self, *extra_cols: str) -> DataFrame:
        """Return the listing dimension's keys, grouping columns, price and coordinates, plus the raw `extra_cols`.

        Bedrooms and beds are opt-in, because imputing their medians requires an extra table scan.
        """
        cleaned = clean_listings(
            self.raw("listings").select(*_CORE_COLUMNS, *extra_cols)
        )
        return build_listing_dimension(
            cleaned, [name for name in extra_cols if name not in LISTING_COLUMNS]
        )

    def enriched(self, *extra_cols: str) -> DataFrame:
        """Return `listings` enriched with occupancy and revenue."""
        return enrich_listings(self.listings(*extra_cols), self.calendar())

    def analysis_rows(self) -> DataFrame:
        """Return the complete cases used for statistical analysis."""
        return analysis_rows(self.listings(*CAPACITY_COLUMNS))

    def training_rows(self) -> DataFrame:
        """Return the training set, checkpointed because model fitting reads it many times."""
        return checkpointed(training_rows(self.enriched(*CAPACITY_COLUMNS)))
