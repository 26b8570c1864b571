"""Incremental calendar updates from per-night bookings and cancellations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import clean_calendar_updates
from lodgelens.operators.joins import BROADCAST_ROWS, lookup_join
from lodgelens.sources.schemas import SCRAPE_ORDER, with_null_scrape_columns
from lodgelens.sources.scratch import checkpointed
from lodgelens.sources.upsert_table import Partitioning, UpsertTable
from lodgelens.sources.workspace import TableFolder
from lodgelens.star.measures import listing_measures

BUCKETS = 16


class CalendarStore:
    """Stores the availability calendar and per-listing occupancy and revenue in `folder`, keeping them in sync.

    Both tables are hash-partitioned by listing id into `buckets` directories, and a merge reads only affected buckets.
    Use about one bucket per gigabyte of calendar data. `listings` is the listing dimension that supplies prices.
    """

    def __init__(self, folder: TableFolder, buckets: int = BUCKETS) -> None:
        def make_table(
            name: str, keys: list[str], version_cols: tuple[str, ...], repartition: bool
        ) -> UpsertTable:
            partitioning = Partitioning.by_hash(
                "bigint(listing_id)", buckets, repartition
            )
            return UpsertTable(
                folder.spark,
                folder.location(name),
                keys,
                version_cols,
                partitioning=partitioning,
            )

        # Repartitioning the calendar into fewer files would shuffle several times its size on disk.
        self.calendar = make_table(
            "calendar", ["listing_id", "date"], SCRAPE_ORDER, repartition=False
        )
        self._measures = make_table(
            "listing_measures", ["listing_id"], ("revision",), repartition=True
        )
        self._buckets = buckets

    def load(self, calendar: DataFrame, listings: DataFrame) -> None:
        """Overwrite both tables from a full, cleaned calendar."""
        self.calendar.replace_unversioned(with_null_scrape_columns(calendar))
        self._measures.replace(
            listing_measures(listings, self.calendar.read()).withColumn(
                "revision", F.lit(0)
            )
        )

    def merge(self, raw_updates: DataFrame, listings: DataFrame) -> DataFrame:
        """Upsert calendar updates, recompute measures for the affected listings, and return all measures.

        An update replaces the entire row for its night, so missing columns, such as the asking price, become null.
        Measures are recomputed rather than adjusted by deltas, so an interrupted merge is safe to retry.
        """
        updates = clean_calendar_updates(raw_updates)
        self.calendar.upsert(updates)
        self.renew_measures(
            checkpointed(updates.select("listing_id").distinct()), listings
        )
        return self.measures()

    def spans_all_buckets(self, affected_ids: DataFrame) -> bool:
        """Return whether `affected_ids` covers every bucket, so that reading their nights requires a full scan."""
        return (
            affected_ids.selectExpr(self.calendar.partitioning.expression)
            .distinct()
            .count()
            == self._buckets
        )

    def renew_measures(
        self,
        affected_ids: DataFrame,
        listings: DataFrame,
        calendar: DataFrame | None = None,
    ) -> None:
        """Recompute and upsert the measures for `affected_ids`, which must be distinct.

        If the ids can be broadcast, only their nights are aggregated. Otherwise filtering would shuffle the
        calendar, so all nights are aggregated first and the results for unaffected listings are dropped.
        Pass the full `calendar` if it has already been read, so that its updates are resolved only once.
        """
        id_count = affected_ids.count()
        filter_affected = partial(
            lookup_join,
            lookup=affected_ids,
            keys=["listing_id"],
            how="left_semi",
            lookup_rows=id_count,
        )
        if id_count > BROADCAST_ROWS:
            nights = self.calendar.read() if calendar is None else calendar
        else:
            nights = (
                self.calendar.read_matching(affected_ids)
                if calendar is None
                else filter_affected(calendar)
            )
        recomputed = listing_measures(filter_affected(listings), nights)
        revision = (
            self._measures.read_matching(affected_ids)
            .agg(F.zeroifnull(F.max("revision")) + 1)
            .first()[0]
        )
        # Ids with no listing or no nights get null measures, which act as tombstones for any previous values.
        self._measures.upsert(
            affected_ids.join(recomputed, "listing_id", "left").withColumn(
                "revision", F.lit(revision)
            )
        )

    def measures(self) -> DataFrame:
        """Return the current occupancy and revenue for every listing that has calendar rows."""
        return self._measures.read().filter("total_days IS NOT NULL").drop("revision")
