"""Queries that run a streaming job over an entire input table and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.ingest.landing import summarise_attempts
from lodgelens.pricing.model import PriceModel
from lodgelens.sources.scratch import new_scratch_path
from lodgelens.sources.tables import stream_table
from lodgelens.sources.workspace import Workspace
from lodgelens.star.views import MarketViews
from lodgelens.streaming import calendar, feed, requests
from lodgelens.streaming.sinks import BATCH_COL, StreamConfig

BYTES_PER_CORE_AND_BATCH = 512 << 20


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each fetched file once, skipping failed fetches, and return a per-file summary."""
    workspace = Workspace.scratch(spark)
    feed.start_ingest(
        stream_table(spark, data_dir, "feed_files"), workspace
    ).awaitTermination()
    return summarise_attempts(feed.attempt_log(workspace))


def stream_fact_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streaming calendar rows, join listing prices, and append the result to the calendar fact."""
    path, config = _scratch_sink(spark)
    calendar_stream = _stream_in_batches(spark, data_dir, "calendar_days")
    calendar.start_fact(
        calendar_stream, MarketViews(spark, data_dir).listings(), path, config
    ).awaitTermination()
    return spark.read.parquet(path).drop(BATCH_COL)


def stream_listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each listing's occupancy and revenue from the calendar stream."""
    path, config = _scratch_sink(spark)
    calendar_stream = _stream_in_batches(spark, data_dir, "calendar_days")
    calendar.start_measures(
        calendar_stream, MarketViews(spark, data_dir).listings(), path, config
    ).awaitTermination()
    return calendar.measures_table(spark, path).read()


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily price and occupancy trend from the calendar stream."""
    path, config = _scratch_sink(spark)
    calendar_stream = _stream_in_batches(spark, data_dir, "calendar_days")
    calendar.start_trend(
        calendar_stream, MarketViews(spark, data_dir).listings(), path, config
    ).awaitTermination()
    return calendar.read_trend(spark, path)


def stream_latest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each night's latest availability from bookings and cancellations, which may be late or duplicated."""
    path, config = _scratch_sink(spark)
    calendar.start_availability(
        _stream_in_batches(spark, data_dir, "calendar_updates"), path, config
    ).awaitTermination()
    return (
        calendar.availability_table(spark, path)
        .read()
        .select("listing_id", "date", "available", "update_id")
    )


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly price request volume and validation failures."""
    path, config = _scratch_sink(spark)
    requests.start_monitor(
        _stream_in_batches(spark, data_dir, "price_requests"), path, config
    ).awaitTermination()
    return requests.traffic_table(spark, path).read()


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the price model, then score price requests with it as they arrive."""
    model_path = Workspace.scratch(spark).price_model
    PriceModel.fit(MarketViews(spark, data_dir).training_rows()).save(spark, model_path)
    path, config = _scratch_sink(spark)
    request_stream = _stream_in_batches(spark, data_dir, "price_requests")
    requests.start_scoring(
        request_stream, model_path, path, f"{path}_rejects", config
    ).awaitTermination()
    return spark.read.parquet(path).drop(BATCH_COL)


def _stream_in_batches(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    cores = spark.sparkContext.defaultParallelism
    return stream_table(
        spark, data_dir, name, bytes_per_batch=cores * BYTES_PER_CORE_AND_BATCH
    )


def _scratch_sink(spark: SparkSession) -> tuple[str, StreamConfig]:
    scratch_dir = new_scratch_path(spark)
    return f"{scratch_dir}/table", StreamConfig(f"{scratch_dir}/checkpoint")
