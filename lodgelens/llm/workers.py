"""Apply Python functions to text columns in Spark tasks with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lodgelens.llm.expressions import null_to_empty

SUB_BATCH_BYTES = 2 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to `BATCH_BYTES` unless it is already configured.

    Each task holds several copies of a batch outside the JVM heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def utf8_bytes(text: Column) -> Column:
    """Cast text to binary, treating null as empty. Spark strings may contain malformed UTF-8, which Arrow rejects."""
    return null_to_empty(text).cast("binary")


def iter_sub_batches(
    batches: Iterable[Iterable[pa.Scalar]], target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Split Arrow text batches into lists of about `target_bytes` to limit the Python objects held in memory."""
    for batch in batches:
        sub_batch, buffered_bytes = [], 0
        for text in batch:
            sub_batch.append(text.as_py())
            buffered_bytes += len(sub_batch[-1])
            if buffered_bytes >= target_bytes:
                yield sub_batch
                sub_batch, buffered_bytes = [], 0
        if sub_batch:
            yield sub_batch


def apply_text_udf(
    text: Column,
    result_type: DataType | str,
    func_factory: Callable[[], Callable[[bytes], Any]],
) -> Column:
    """Apply a function to the UTF-8 bytes of each text. `func_factory` creates the function once per task."""
    configure_arrow_batch_size(SparkSession.active())
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in iter_sub_batches(batches):
            yield pa.array([func(value) for value in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)(utf8_bytes(text))
