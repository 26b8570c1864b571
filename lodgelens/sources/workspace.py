"""Storage layout for one market's pipeline outputs. Stages share data only through these directories."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.errors import MissingInputError
from lodgelens.session import map_concurrently
from lodgelens.sources import files
from lodgelens.sources.scratch import new_scratch_path
from lodgelens.sources.upsert_table import Generation, Partitioning, SnapshotTable

DEFAULT_DATABASE = "rental_market"
STAR_PARTITIONING = {"fact_calendar": Partitioning("month", "trunc(date, 'month')")}

# Tables are written concurrently, and only one writer should create the database.
_DATABASE_LOCK = Lock()
_SCRATCH_WAREHOUSES: list[Warehouse] = []


@dataclass(frozen=True)
class TableFolder:
    """A directory of Parquet tables, each overwritten in full. `producer` names the upstream job in error messages."""

    spark: SparkSession
    path: str
    producer: str = "the job that writes it"

    def location(self, name: str) -> str:
        """Return the path of a table or file in this directory."""
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.location(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.location(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        written_tables = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_tables, strict=True))

    def read(self, name: str) -> DataFrame:
        """Read a table, raising `MissingInputError` if it has no `_SUCCESS` marker."""
        if not files.exists(self.spark, f"{self.location(name)}/_SUCCESS"):
            raise self._missing(name)
        return self.spark.read.parquet(self.location(name))

    def _missing(self, name: str) -> MissingInputError:
        return MissingInputError(
            f"No complete table {name} in {self.path}; run {self.producer} first."
        )


@dataclass(frozen=True)
class Warehouse(TableFolder):
    """A directory of published tables, registered in the catalog as `<database>.<name>` if `database` is set.

    Each write creates a new generation that becomes active only once complete. The new data may therefore
    be derived from the current version, and a failed write leaves that version intact.
    """

    database: str | None = DEFAULT_DATABASE

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        generation = self._table(name).replace(df)
        if self.database:
            self._register(name, generation)
        return self.read(name)

    def read(self, name: str, partition_column: bool = False) -> DataFrame:
        """Read the latest committed version of a table, optionally including its partition column."""
        generation = self._table(name).current()
        if generation is None:
            raise self._missing(name)
        df = files.read_parquet_or_empty(
            self.spark, generation.snapshot, generation.schema
        )
        return df if partition_column else df.drop(*generation.partition_columns)

    def nights_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the calendar fact for an inclusive date range, pruning the partitions of other months."""
        fact = self.read("fact_calendar", partition_column=True)
        pruned_fact = fact.filter(
            F.col("month").between(start_date.replace(day=1), end_date)
        ).drop("month")
        return pruned_fact.filter(F.col("date").between(start_date, end_date))

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{name}`"

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.location(name), partitioning=STAR_PARTITIONING.get(name)
        )

    def _register(self, name: str, generation: Generation) -> None:
        """Register a generation as an external table. Dropping an external table does not delete its files."""
        spark = self.spark
        table = self.sql_name(name)
        partitioning = generation.partitioning
        # Qualify the paths, because the catalog resolves relative paths against its own directory.
        db_path, table_path = (
            files.qualify_path(spark, path)
            for path in (self.location("_database"), generation.snapshot)
        )
        with _DATABASE_LOCK:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :home",
                {"home": db_path},
            )
        files.make_folder(spark, table_path)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        columns = generation.schema.toDDL()
        partition_clause = (
            f"PARTITIONED BY ({partitioning.name})" if partitioning else ""
        )
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet {partition_clause} LOCATION :folder",
            {"folder": table_path},
        )
        if partitioning:
            spark.catalog.recoverPartitions(table)


class Workspace:
    """The directory layout for one market under `root`, which must be accessible to every executor."""

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        self.root = root
        self.raw = f"{root}/raw"
        self.attempt_log = f"{root}/ingest/attempts"
        self.ingest_checkpoint = f"{root}/ingest/checkpoint"
        self.processed = TableFolder(spark, f"{root}/processed", "the clean stage")
        self.star = Warehouse(spark, f"{root}/star", "the star stage", database)
        self.charts = TableFolder(spark, f"{root}/charts", "the explore stage")
        self.statistics = TableFolder(spark, f"{root}/statistics", "the infer stage")
        self.models = TableFolder(spark, f"{root}/models", "the learn stage")
        self.dashboard = TableFolder(spark, f"{root}/dashboard", "the serve stage")
        self.current = TableFolder(spark, f"{root}/current", "a merge of updates")
        self.price_model = self.models.location("price_model")
        self.price_metrics = self.models.location("price_metrics.json")
        self.segment_model = self.models.location("segment_model.json")
        self.segment_profiles = self.models.location("segment_profiles.json")

    @classmethod
    def scratch(cls, spark: SparkSession, open_to_sql: bool = False) -> Workspace:
        """Create an empty workspace in the shared checkpoint directory for a one-off run.

        It gets a catalog database only if `open_to_sql` is set. Call `drop_scratch_databases` to remove the database.
        """
        root = new_scratch_path(spark)
        workspace = cls(
            spark, root, database=root.rpartition("/")[2] if open_to_sql else None
        )
        if open_to_sql:
            _SCRATCH_WAREHOUSES.append(workspace.star)
        return workspace


def drop_scratch_databases() -> None:
    """Drop the databases that this process created for scratch workspaces. Table files are not deleted."""
    while _SCRATCH_WAREHOUSES:
        warehouse = _SCRATCH_WAREHOUSES.pop()
        warehouse.spark.sql(f"DROP DATABASE IF EXISTS `{warehouse.database}` CASCADE")
