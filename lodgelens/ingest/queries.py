"""Queries that land the feed's CSV files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.ingest.landing import build_landed_workspace
from lodgelens.ingest.raw_folder import read_raw
from lodgelens.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings CSV files, handling quoted line breaks, varying column order and missing-value markers."""
    workspace = build_landed_workspace(read_table(spark, data_dir, "feed_files"))
    return read_raw(spark, workspace.raw, "listings")


def csv_partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all calendar CSV files into a single DataFrame, keeping every record."""
    workspace = build_landed_workspace(read_table(spark, data_dir, "feed_files"))
    return read_raw(spark, workspace.raw, "calendar")


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the calendar files to Parquet without cleaning, so the CSV is parsed only once."""
    workspace = build_landed_workspace(read_table(spark, data_dir, "feed_files"))
    return workspace.processed.write(
        "raw_calendar", read_raw(spark, workspace.raw, "calendar")
    )
