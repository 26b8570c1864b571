"""Ingest stage: land fetched files in the raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgelens.ingest.landing import summarise_attempts
from lodgelens.ingest.raw_folder import store_neighbourhoods
from lodgelens.sources.workspace import Workspace
from lodgelens.streaming.feed import attempt_log, start_ingest


def ingest_feed(
    workspace: Workspace, deliveries: DataFrame, neighbourhoods: DataFrame | None = None
) -> DataFrame:
    """Ingest new files from the `deliveries` stream, write the neighbourhood lookup and summarise all files so far."""
    start_ingest(deliveries, workspace).awaitTermination()
    if neighbourhoods is not None:
        store_neighbourhoods(neighbourhoods, workspace.raw)
    return summarise_attempts(attempt_log(workspace))
