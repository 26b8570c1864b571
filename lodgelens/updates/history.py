"""Listing version history with validity periods (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.functions.parsing import parse_price
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.sequences import with_lag
from lodgelens.operators.versions import latest_per_key
from lodgelens.sources.schemas import with_null_scrape_columns
from lodgelens.sources.scratch import checkpointed
from lodgelens.sources.upsert_table import Partitioning, SnapshotTable, UpsertTable
from lodgelens.sources.workspace import TableFolder

BUCKETS = 4
# Each lookup row holds a full version struct, several times larger than a key plus a few numeric columns.
MAX_BROADCAST_VERSIONS = 500_000

_VERSION_KEY = ["listing_id", "scraped_at"]
_PERIOD_COLUMNS = [
    "listing_id",
    "version.*",
    "scraped_at AS valid_from",
    "valid_to",
    "update_id",
]


def initial_versions(
    raw_listings: DataFrame, box: BoundingBox = MARKET_BOX
) -> DataFrame:
    """Return each distinct `version` per listing in a full export, with null `scraped_at` and `update_id`."""
    return (
        _observed(with_null_scrape_columns(raw_listings), box)
        .filter("version IS NOT NULL")
        .distinct()
    )


def scraped_versions(
    raw_updates: DataFrame, box: BoundingBox = MARKET_BOX
) -> DataFrame:
    """Return the latest `version` per listing and scrape timestamp, null if that scrape fails the cleaning rules."""
    return latest_per_key(_observed(raw_updates, box), _VERSION_KEY, ["update_id"])


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Return one row per listing, version and contiguous validity period.

    `versions` is the union of `initial_versions` and `scraped_versions`. `valid_from` is inclusive, and null for
    versions from the initial export. `valid_to` is exclusive, and null for current versions.
    """
    scrapes = versions.filter("scraped_at IS NOT NULL").withColumn(
        "seen", F.struct("version")
    )
    changes = (
        with_lag(scrapes, "seen", "before", order=["scraped_at"], by=["listing_id"])
        .filter("before IS NULL OR NOT before.version <=> version")
        .selectExpr(
            "* EXCEPT (seen, before)",
            "before IS NULL AS is_first",
            "TIMESTAMP_NTZ '2000' - scraped_at AS age",
        )
    )
    changes = checkpointed(
        with_lag(changes, "scraped_at", "valid_to", order=["age"], by=["listing_id"])
    )

    first_scrape_col = F.struct("version", "scraped_at", "valid_to", "update_id").alias(
        "first"
    )
    first_scrapes = changes.filter("is_first").select("listing_id", first_scrape_col)
    initial = versions.filter("scraped_at IS NULL")
    initial = lookup_join(
        initial,
        first_scrapes,
        ["listing_id"],
        "left",
        broadcast_rows=MAX_BROADCAST_VERSIONS,
    )
    # If the first scrape matches an exported version, extend that period instead of opening a new one.
    is_unchanged = F.expr("first.version = version")
    new_periods = changes.join(
        initial.filter(is_unchanged).select("first.update_id"), "update_id", "left_anti"
    )
    valid_to = F.when(is_unchanged, F.col("first.valid_to")).otherwise(
        F.col("first.scraped_at")
    )
    initial_periods = initial.withColumn("valid_to", valid_to).selectExpr(
        *_PERIOD_COLUMNS
    )
    return initial_periods.union(
        new_periods.filter("version IS NOT NULL").selectExpr(*_PERIOD_COLUMNS)
    )


class ListingHistory:
    """Stores all observed listing versions and their validity periods in `folder`. See `build_validity_periods`."""

    def __init__(
        self, folder: TableFolder, box: BoundingBox = MARKET_BOX, buckets: int = BUCKETS
    ) -> None:
        spark = folder.spark
        partitioning = Partitioning.by_hash("bigint(listing_id)", buckets)
        self._box = box
        versions_path = folder.location("listing_versions")
        self._observed = UpsertTable(
            spark, versions_path, _VERSION_KEY, ["update_id"], partitioning=partitioning
        )
        self._periods = SnapshotTable(spark, folder.location("listing_history"))

    def load(self, raw_listings: DataFrame) -> None:
        """Overwrite the history from a full export."""
        self._observed.replace(initial_versions(raw_listings, self._box))
        open_periods = self._observed.read().withColumn(
            "valid_to", F.lit(None).cast("timestamp_ntz")
        )
        self._periods.replace(open_periods.selectExpr(*_PERIOD_COLUMNS))

    def merge(self, raw_updates: DataFrame) -> DataFrame:
        """Merge scrapes by event time, handling late and duplicate records, and return the full history.

        Validity periods are recomputed only for the affected listings.
        """
        self._observed.upsert(_observed(raw_updates, self._box))
        affected_ids = checkpointed(
            raw_updates.selectExpr("id AS listing_id").distinct()
        )
        unaffected = lookup_join(
            self._periods.read(), affected_ids, ["listing_id"], "left_anti"
        )
        self._periods.replace(
            unaffected.unionByName(
                build_validity_periods(self._observed.read_matching(affected_ids))
            )
        )
        return self._periods.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the versions valid at `timestamp`, a naive datetime in UTC."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
        return self._periods.read().filter(
            has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of_ts))
        )


def _observed(raw_df: DataFrame, box: BoundingBox) -> DataFrame:
    version = F.expr(
        "struct(host_id, neighbourhood_cleansed AS neighbourhood, room_type, accommodates, listing_price)"
    )
    is_valid = box.contains_point() & (F.col("listing_price") > 0)
    return raw_df.withColumn("listing_price", parse_price(F.col("price"))).select(
        F.col("id").alias("listing_id"),
        "scraped_at",
        "update_id",
        F.when(is_valid, version).alias("version"),
    )
