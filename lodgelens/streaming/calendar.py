"""Streaming jobs that maintain tables from raw calendar rows or from bookings and cancellations.

`listings` is the listing dimension; its prices are checkpointed and counted once, when a stream starts. Individual
calendar rows are joined to them per micro-batch, because hot keys can only be detected for salting within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgelens.cleaning.rules import clean_calendar, clean_calendar_updates
from lodgelens.sources.schemas import SCRAPE_ORDER
from lodgelens.sources.scratch import checkpointed
from lodgelens.sources.upsert_table import SnapshotTable, UpsertTable
from lodgelens.star.measures import daily_measures, listing_measures, price_totals
from lodgelens.star.schema import make_fact_builder
from lodgelens.streaming.sinks import BATCH_COL, StreamConfig, TotalsTable, write_batch

# A micro-batch arrives with its scan already planned, so columns must be pruned on the stream itself.
_NIGHT_COLUMNS = ("listing_id", "date", "available")


def start_fact(
    raw_calendar: DataFrame, listings: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start appending cleaned calendar rows with listing prices to the Parquet fact table at `path`, exactly once."""
    build_fact = make_fact_builder(_checkpoint_prices(listings))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(build_fact(clean_calendar(batch_df)), path, batch_id)

    return run.for_each_batch(raw_calendar.select(*_NIGHT_COLUMNS), append_batch)


def measures_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the sink table for `start_measures`."""
    return TotalsTable(spark, path, ["listing_id"])


def start_measures(
    raw_calendar: DataFrame, listings: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start incrementally updating each listing's occupancy and revenue. The state is two counts per listing."""
    totals = listing_measures(
        _checkpoint_prices(listings), clean_calendar(raw_calendar)
    )
    return measures_table(listings.sparkSession, path).follow(totals, run)


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily trend written by `start_trend`."""
    return (
        SnapshotTable(spark, path)
        .read()
        .select("date", "nights", "avg_price", "occupancy_rate")
    )


def start_trend(
    raw_calendar: DataFrame, listings: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start incrementally updating each date's average price and occupancy rate.

    The table stores the running sums and the last applied batch id, so a replayed batch is detected and skipped.
    """
    prices = checkpointed(price_totals(listings))
    price_row_count = prices.count()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = SnapshotTable(batch_df.sparkSession, path)
        previous_totals = table.read() if table.exists() else None
        if (
            previous_totals is None
            or previous_totals.filter(F.col(BATCH_COL) == batch_id).isEmpty()
        ):
            daily_totals = daily_measures(
                prices, clean_calendar(batch_df), previous_totals, price_row_count
            )
            table.replace(daily_totals.withColumn(BATCH_COL, F.lit(batch_id)))

    return run.for_each_batch(raw_calendar.select(*_NIGHT_COLUMNS), merge_batch)


def availability_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for `start_availability`."""
    return UpsertTable(spark, path, ["listing_id", "date"], SCRAPE_ORDER)


def start_availability(
    raw_updates: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start upserting the latest scraped availability per listing and date, tolerating late and duplicate updates.

    The table stores each row's scrape time, so the stream itself is stateless.
    """
    table = availability_table(raw_updates.sparkSession, path)
    return run.for_each_batch(
        clean_calendar_updates(raw_updates), lambda updates, _: table.upsert(updates)
    )


def _checkpoint_prices(listings: DataFrame) -> DataFrame:
    return checkpointed(listings.select("listing_id", "listing_price"))
