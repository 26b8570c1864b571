"""Helpers for packing, materializing and joining the DataFrames used by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lodgelens.functions.columns import quoted_col, row_hash
from lodgelens.operators.joins import salted_join
from lodgelens.sources.scratch import new_scratch_path

BROADCAST_BYTES = 64 << 20
# Keep row groups small, since a Parquet reader holds an entire row group of wide rows in memory.
ROW_GROUP_BYTES = 16 << 20
DOCUMENT_KEY = ["id", "stamp"]

_LONG_MAX = 2**63 - 1
_HASH_ENTRY_BYTES = 32


def pack(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_columns`, so their names cannot collide."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unpack(packed_df: DataFrame, **output_columns: Column) -> DataFrame:
    """Restore the input columns from the `row` struct and add `output_columns`, replacing any with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in output_columns.items()
    }
    return packed_df.select(*columns.values())


def pack_documents(docs_df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """`pack` documents with a non-null `DOCUMENT_KEY` that sorts by id, null ids last.

    The `stamp` hash distinguishes different texts that share a duplicate or null id.
    """
    return pack(
        docs_df,
        id=F.coalesce(quoted_col(doc_id).cast("long"), F.lit(_LONG_MAX)),
        stamp=F.xxhash64(quoted_col(doc_id), quoted_col(text)),
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared checkpoint directory and read them back, so they are computed only once.

    Unlike a checkpoint, the output is compressed and supports column pruning in downstream steps.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_sample(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Materialize the `size` rows with the smallest seeded hashes, independent of row order and partitioning."""
    sample_hash = row_hash(rows, seed)
    # Filter out large hashes first to keep the final merge small, regardless of the number of tasks.
    fraction = (2 * size + 100) / max(rows.count(), 1)
    candidates_df = (
        rows
        if fraction >= 1
        else rows.filter(sample_hash < int((2 * fraction - 1) * _LONG_MAX))
    )
    return materialize(candidates_df.orderBy(sample_hash).limit(size))


@dataclass(frozen=True)
class LookupTable:
    """The smaller side of a join, with its estimated hash table `size` in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> LookupTable:
        """Materialize `rows` as a lookup table and estimate its size."""
        return cls.measure(materialize(rows))

    @classmethod
    def measure(cls, rows: DataFrame) -> LookupTable:
        """Wrap already materialized `rows` in a lookup table and estimate its size."""
        row_bytes = _estimate_bytes(F.struct("*"), rows.schema) + _HASH_ENTRY_BYTES
        return cls(rows, rows.agg(F.sum(row_bytes)).first()[0] or 0)

    def reshaped(self, rows: DataFrame) -> LookupTable:
        """Reuse this size estimate for `rows`, which must not exceed the original row count or width."""
        return LookupTable(rows, self.size)

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to this table, broadcasting it if it fits in `BROADCAST_BYTES` and salting skewed keys otherwise."""
        if self.size <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(rows, self.rows, keys, how)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_bytes,
                lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
            ),
            slot_bytes,
        )
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes
