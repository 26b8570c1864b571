"""Read raw input tables from a directory containing one `<name>.parquet` file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgelens.errors import MissingInputError
from lodgelens.sources import files
from lodgelens.sources.schemas import TABLES, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        _require_table_path(spark, data_dir, name)
    )


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, for jobs that pass extra columns through."""
    return spark.read.parquet(_require_table_path(spark, data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that processes each file once, oldest first.

    Either limit splits a backlog into several micro-batches, so that a restart reprocesses only one of them.
    """
    _require_table_path(spark, data_dir, name)
    trigger_limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.schema(to_ddl(TABLES[name])).options(
        **{key: limit for key, limit in trigger_limits.items() if limit}
    )
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(f"No input table at {path}.")
    return path
