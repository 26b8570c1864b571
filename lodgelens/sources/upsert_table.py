"""Plain Parquet tables that support safe overwrites and upserts from a single writer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgelens.errors import MissingInputError
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.versions import upsert_changes, latest_per_key
from lodgelens.sources import files

_GENERATION_DIRS = ("generation_a", "generation_b")
_MANIFEST = "_table.json"
_UNVERSIONED = "_unversioned.json"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 64


@dataclass(frozen=True)
class Partitioning:
    """Directory partitioning by a SQL `expression`, exposed to readers as the partition column `name`.

    `gather` rebalances a snapshot by partition value before writing, so that tasks do not each write a file to every
    partition. Changes are small and frequent, so they are always rebalanced.
    """

    name: str
    expression: str
    gather: bool = False

    @classmethod
    def by_hash(cls, key: str, num_buckets: int, gather: bool = True) -> Partitioning:
        """Hash-partition on `key` into evenly sized buckets. Each key maps to exactly one bucket."""
        return cls("bucket", f"pmod(xxhash64({key}), {num_buckets})", gather)


@dataclass(frozen=True)
class Generation:
    """One complete version of a table. `schema` includes the partition column."""

    number: int
    folder: str
    schema: StructType
    partitioning: Partitioning | None

    @property
    def snapshot(self) -> str:
        """The path of the generation's base snapshot."""
        return f"{self.folder}/layer=snapshot"

    @property
    def changes(self) -> str:
        """The path of the rows upserted since the snapshot."""
        return f"{self.folder}/layer=changes"

    @property
    def partition_columns(self) -> list[str]:
        """The derived partition columns, which are not part of the table's logical schema."""
        return [self.partitioning.name] if self.partitioning else []


@dataclass(frozen=True)
class SnapshotTable:
    """A table that can be overwritten with data derived from itself.

    Snapshots alternate between two directories and are committed by writing a manifest, so the active snapshot
    is never overwritten and an interrupted write leaves the table readable. A DataFrame from `read` stays valid
    after one overwrite, but not after two. `partitioning` takes effect on the next overwrite.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = field(default=None, kw_only=True)

    def exists(self) -> bool:
        """Return whether the table has a committed generation."""
        return self.current() is not None

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on the partition column."""
        return self._rows_of(self._required(), partition_filter)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the current rows that match a row in `keys`, pruning partitions that cannot contain a match."""
        partitioning = self._required().partitioning
        partition_filter = None
        if partitioning:
            partition_values = [
                value
                for (value,) in keys.selectExpr(partitioning.expression)
                .distinct()
                .collect()
            ]
            partition_filter = F.col(partitioning.name).isin(partition_values)
        return lookup_join(self.read(partition_filter), keys, keys.columns, "left_semi")

    def replace(self, df: DataFrame) -> Generation:
        """Overwrite the table with `df`, which may be derived from `read()`."""
        current = self.current()
        partitioning = self.partitioning
        number = current.number + 1 if current else 0
        df = _with_partition(df, partitioning)
        generation = Generation(
            number,
            f"{self.path}/{_GENERATION_DIRS[number % len(_GENERATION_DIRS)]}",
            df.schema,
            partitioning,
        )
        # A static overwrite also clears the changes and the manifest of the generation before last.
        writer = df.withColumn("layer", F.lit("snapshot")).write.option(
            "partitionOverwriteMode", "static"
        )
        if partitioning:
            _enable_concurrent_writers(df.sparkSession)
        writer.parquet(
            generation.folder,
            mode="overwrite",
            partitionBy=["layer", *generation.partition_columns],
        )
        partition_spec = partitioning and asdict(partitioning)
        manifest = {
            "number": number,
            "schema": df.schema.jsonValue(),
            "partitioning": partition_spec,
        }
        files.write_json(self.spark, f"{generation.folder}/{_MANIFEST}", manifest)
        return generation

    def current(self) -> Generation | None:
        """Return the latest committed generation, or None if there is none."""
        generations = []
        for folder in (f"{self.path}/{dir_name}" for dir_name in _GENERATION_DIRS):
            if manifest := files.read_json(self.spark, f"{folder}/{_MANIFEST}"):
                schema = StructType.fromJson(manifest["schema"])
                partition_spec = manifest.get("partitioning")
                generations.append(
                    Generation(
                        manifest["number"],
                        folder,
                        schema,
                        partition_spec and Partitioning(**partition_spec),
                    )
                )
        return max(generations, key=lambda generation: generation.number, default=None)

    def _required(self) -> Generation:
        if current := self.current():
            return current
        raise MissingInputError(f"Nothing has been stored in {self.path} yet.")

    def _rows_of(
        self, generation: Generation, partition_filter: Column | None
    ) -> DataFrame:
        return self._scan(generation, generation.snapshot, partition_filter)

    def _scan(
        self, generation: Generation, layer_path: str, partition_filter: Column | None
    ) -> DataFrame:
        df = files.read_parquet_or_empty(self.spark, layer_path, generation.schema)
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            *generation.partition_columns
        )


@dataclass(frozen=True)
class UpsertTable(SnapshotTable):
    """A merge-on-read table in which the row with the highest `version` replaces all rows with the same `keys`.

    An upsert appends only the changed rows, and readers merge the latest version of each key into the
    snapshot. Duplicate, out-of-order and partial appends are therefore safe. The table is compacted when
    the changes grow larger than the snapshot. `partitioning` must depend only on the key columns.
    """

    keys: Sequence[str]
    version: Sequence[str]

    def replace_unversioned(self, df: DataFrame) -> None:
        """Overwrite the table with rows whose versions are all null, and write a marker so changes take precedence.

        Spark does not push TIMESTAMP_NTZ filters down to Parquet, so without the marker readers would need a scan.
        """
        generation = self.replace(df)
        files.write_json(self.spark, f"{generation.folder}/{_UNVERSIONED}", {})

    def upsert(self, updates: DataFrame) -> None:
        """Upsert `updates`, creating the table if it does not exist."""
        latest = latest_per_key(updates, self.keys, self.version)
        current = self.current()
        if current is None:
            self.replace(latest)
            return
        changes = _with_partition(latest, current.partitioning, gather=True).to(
            current.schema.toNullable()
        )
        changes.write.parquet(
            current.changes,
            mode="append",
            partitionBy=current.partition_columns or None,
        )
        if files.size_in_bytes(self.spark, current.changes) > files.size_in_bytes(
            self.spark, current.snapshot
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the changes into a new snapshot, so that reads are plain scans again."""
        self.replace(self.read())

    def _rows_of(
        self, generation: Generation, partition_filter: Column | None
    ) -> DataFrame:
        snapshot = super()._rows_of(generation, partition_filter)
        if not files.exists(self.spark, generation.changes):
            return snapshot
        changes = self._scan(generation, generation.changes, partition_filter)
        is_unversioned = files.exists(self.spark, f"{generation.folder}/{_UNVERSIONED}")
        return upsert_changes(
            snapshot, changes, self.keys, self.version, is_unversioned
        )


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per output partition, which avoids a sort and its spill.

    An existing session value is preserved. The setting is never reset, because that would fail any write that
    another thread has already planned without a sort.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)


def _with_partition(
    df: DataFrame, partitioning: Partitioning | None, gather: bool = False
) -> DataFrame:
    if partitioning is None:
        return df
    df = df.withColumn(partitioning.name, F.expr(partitioning.expression))
    # Unlike repartition, rebalance splits a skewed partition across several tasks.
    return (
        df.hint("rebalance", partitioning.name) if gather or partitioning.gather else df
    )
