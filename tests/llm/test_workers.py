"""Tests that text is sent to Python workers in Arrow batches of a few megabytes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from lodgelens.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
    apply_text_udf,
)

TEXT_BYTES = 1 << 18


def test_partition_of_long_texts_is_split_into_bounded_batches(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(0, 100, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    total_rows, max_batch_rows = batch_sizes_df.agg(
        F.sum("rows"), F.max("rows")
    ).first()
    assert total_rows == 100 and max_batch_rows * TEXT_BYTES <= BATCH_BYTES + TEXT_BYTES


def test_explicit_session_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"


def test_text_exceeding_batch_size_is_not_truncated(spark):
    texts_df = spark.range(0, 3, numPartitions=1).select(
        F.expr(f"repeat('x', int(id * {BATCH_BYTES})) AS text")
    )
    lengths = texts_df.select(
        apply_text_udf(F.col("text"), "bigint", lambda: len)
    ).collect()
    assert [length for (length,) in lengths] == [0, BATCH_BYTES, 2 * BATCH_BYTES]
