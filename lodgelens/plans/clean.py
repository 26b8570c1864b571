"""Clean stage: convert raw CSV files to typed Parquet tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.cleaning.quality import get_rejected_listings
from lodgelens.cleaning.rules import clean_calendar, clean_listings
from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.ingest.raw_folder import read_raw
from lodgelens.operators.combining import union_all
from lodgelens.session import run_concurrently
from lodgelens.sources.csv_files import FILE_NAME
from lodgelens.sources.workspace import TableFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """A written table with its row and column counts."""

    table: DataFrame
    rows: int
    columns: int


def write_listings(
    raw_df: DataFrame, processed: TableFolder, box: BoundingBox = MARKET_BOX
) -> WriteResult:
    """Clean raw listings and write them to the `listings` table."""
    return _write_table(processed, "listings", clean_listings(raw_df, box))


def write_rejects(
    raw_df: DataFrame, processed: TableFolder, box: BoundingBox = MARKET_BOX
) -> WriteResult:
    """Quarantine raw listings rejected during cleaning in the `listing_rejects` table."""
    return _write_table(
        processed, "listing_rejects", get_rejected_listings(raw_df, box)
    )


def write_calendar(raw_df: DataFrame, processed: TableFolder) -> WriteResult:
    """Clean raw calendar records and write them to the `calendar` table."""
    return _write_table(processed, "calendar", clean_calendar(raw_df))


def clean_raw_files(
    spark: SparkSession, raw_dir: str, processed_dir: str, box: BoundingBox = MARKET_BOX
) -> DataFrame:
    """Clean all files in `raw_dir` and write the `listings`, `calendar` and `neighbourhoods` tables.

    Returns one row per table with counts of rows read, rows written, distinct keys and null dates.
    """
    processed = TableFolder(spark, processed_dir)

    def read_source(kind: str) -> DataFrame:
        return read_raw(spark, raw_dir, kind, keep_extra_columns=True).drop(FILE_NAME)

    def process_listings() -> DataFrame:
        # The count and the medians need separate passes, so persist to avoid reparsing the CSV.
        raw_df = read_source("listings").persist()
        try:
            return _summarise_table(
                "listings",
                raw_df.count(),
                write_listings(raw_df, processed, box),
                "id",
                "host_since",
            )
        finally:
            raw_df.unpersist()

    def process_calendar() -> DataFrame:
        result = write_calendar(read_source("calendar"), processed)
        return _summarise_table("calendar", result.rows, result, "listing_id", "date")

    def process_neighbourhoods() -> DataFrame:
        result = _write_table(
            processed, "neighbourhoods", read_source("neighbourhoods")
        )
        return _summarise_table("neighbourhoods", result.rows, result, "neighbourhood")

    return union_all(
        run_concurrently(
            spark, process_listings, process_calendar, process_neighbourhoods
        )
    )


def _write_table(folder: TableFolder, name: str, df: DataFrame) -> WriteResult:
    table = folder.write(name, df)
    result = WriteResult(table, table.count(), len(table.columns))
    logger.info(
        "Wrote %d rows and %d columns to %s",
        result.rows,
        result.columns,
        folder.location(name),
    )
    return result


def _summarise_table(
    name: str,
    rows_read: int,
    result: WriteResult,
    key_col: str,
    date_col: str | None = None,
) -> DataFrame:
    return result.table.select(
        F.lit(name).alias("table_name"),
        F.lit(rows_read).cast("bigint").alias("rows_read"),
        F.count("*").alias("rows_written"),
        F.count_distinct(key_col).alias("distinct_keys"),
        F.count_if(F.isnull(date_col) if date_col else F.lit(False)).alias(
            "null_dates"
        ),
    )
