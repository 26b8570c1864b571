"""Incremental listing updates from new scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import clean_listings, filter_valid_prices, parse_listings
from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.operators.sequences import with_lag
from lodgelens.operators.versions import latest_per_key
from lodgelens.sources.schemas import SCRAPE_ORDER, with_null_scrape_columns
from lodgelens.sources.upsert_table import UpsertTable
from lodgelens.sources.workspace import TableFolder
from lodgelens.star.schema import build_listing_dimension


class ListingStore:
    """Stores the latest raw scrape of each listing and the derived listing dimension in `folder`.

    Scrapes that fail the cleaning rules stay in the raw table. They count towards the medians, and they prevent
    an older, late-arriving valid scrape from restoring the listing.
    """

    def __init__(self, folder: TableFolder, box: BoundingBox = MARKET_BOX) -> None:
        self._folder = folder
        self._box = box
        self._scrapes = UpsertTable(
            folder.spark, folder.location("listing_scrapes"), ["id"], SCRAPE_ORDER
        )

    def load(self, raw_listings: DataFrame) -> None:
        """Overwrite the raw table from a full export."""
        export = with_null_scrape_columns(raw_listings).withColumn(
            "outcome", F.lit("untouched")
        )
        self._scrapes.replace_unversioned(export)

    def merge(self, raw_updates: DataFrame) -> DataFrame:
        """Upsert scrapes, then write and return the listing dimension. Merges are idempotent and order-independent.

        `outcome` gives each row's status relative to the initial export: `untouched`, `updated` or `inserted`.
        """
        self.upsert(raw_updates)
        return self._folder.write(
            "dim_listings",
            build_listing_dimension(self.cleaned(), also=["update_id", "outcome"]),
        )

    def upsert(self, raw_updates: DataFrame) -> None:
        """Upsert scrapes into the raw table without rebuilding the dimension."""
        exported_ids = (
            self._scrapes.read()
            .filter("outcome != 'inserted'")
            .selectExpr("id", "'updated' AS outcome")
        )
        latest_scrapes = latest_per_key(raw_updates, ["id"], SCRAPE_ORDER)
        self._scrapes.upsert(
            latest_scrapes.join(exported_ids.distinct(), "id", "left").fillna(
                {"outcome": "inserted"}
            )
        )

    def cleaned(self) -> DataFrame:
        """Return the current cleaned listings with all columns, for republishing the star schema."""
        return clean_listings(self._scrapes.read(), self._box)


def price_changes(raw_updates: DataFrame) -> DataFrame:
    """Return one row per scrape whose price differs from the listing's previous valid price."""
    scrapes = filter_valid_prices(
        parse_listings(raw_updates.select("id", *SCRAPE_ORDER, "price"))
    ).distinct()
    return (
        with_lag(scrapes, "price", "old_price", order=SCRAPE_ORDER, by=["id"])
        .filter("price != old_price")
        .selectExpr(
            "update_id",
            "id AS listing_id",
            "date(scraped_at) AS change_date",
            "old_price",
            "price AS new_price",
            "price / old_price AS price_ratio",
        )
    )
