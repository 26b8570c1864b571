"""Exactly-once file ingestion from a stream of fetch attempts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodgelens.ingest.landing import classify_attempts, land_files
from lodgelens.sources import files
from lodgelens.sources.workspace import Workspace
from lodgelens.streaming.sinks import BATCH_COL, StreamConfig, write_batch

logger = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "delivery_id bigint, fetched_at timestamp_ntz, file_name string, kind string,"
    f" content_bytes bigint, records bigint, outcome string, {BATCH_COL} bigint"
)


def start_ingest(
    deliveries: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start landing fetched files in the raw directory, processing each file's attempts in `delivery_id` order.

    The attempt log records which files are already loaded. Each batch reads only earlier batches' entries and
    overwrites its own outputs, so replays are idempotent.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        already_loaded = (
            attempt_log(workspace).filter(
                f"{BATCH_COL} < {batch_id} AND outcome = 'loaded'"
            )
            if batch_id > 0
            else None
        )
        attempts = write_batch(
            classify_attempts(batch_df, already_loaded), workspace.attempt_log, batch_id
        )
        land_files(batch_df, attempts, workspace.raw, batch_id)
        if failed_count := attempts.filter("outcome = 'failed'").count():
            logger.warning(
                "Failed fetch attempts in batch %d: %d; see %s",
                batch_id,
                failed_count,
                workspace.attempt_log,
            )

    return StreamConfig(workspace.ingest_checkpoint, trigger_interval).for_each_batch(
        deliveries, ingest_batch
    )


def attempt_log(workspace: Workspace) -> DataFrame:
    """Read all logged fetch attempts and their outcomes."""
    return files.read_parquet_or_empty(
        workspace.spark, workspace.attempt_log, _LOG_SCHEMA
    )
