"""Idempotent streaming sinks: a micro-batch replayed after a restart does not create duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgelens.sources.upsert_table import UpsertTable

BATCH_COL = "batch"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    By default the query processes all available data and stops. Set `every` to a trigger interval,
    such as `"1 minute"`, to keep it running.
    """

    checkpoint: str
    every: str | None = None

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `batch_fn` with each micro-batch and its id. A restart may replay the last batch."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(batch_fn).start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch to its own Parquet partition under `path` and read it back. A replay overwrites the partition."""
    partition_path = f"{path}/{BATCH_COL}={batch_id}"
    df.write.parquet(partition_path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(partition_path)


class TotalsTable:
    """Sink table for a streaming aggregation. Each micro-batch writes only the groups it changed."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._table = UpsertTable(spark, path, keys, version=[BATCH_COL])

    def follow(self, totals: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start upserting the changed rows of `totals`."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.upsert(
                batch_df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
            )

        return config.for_each_batch(totals, upsert_batch, output_mode="update")

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop(BATCH_COL)
