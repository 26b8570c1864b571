"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lodgelens.definitions import load_sql_definition
from lodgelens.sources.schemas import TABLES, to_ddl
from lodgelens.sources.tables import create_small_df, stream_table
from tests.odd_tables import Rows, write_rows

# A synthetic listing that passes every cleaning rule.
VALID_LISTING = {
    "host_id": 1,
    "neighbourhood_cleansed": "Centre",
    "room_type": "Private room",
    "accommodates": 2,
    "bedrooms": 1.0,
    "beds": 1.0,
    "price": "$100.00",
    "latitude": 52.37,
    "longitude": 4.89,
}


def make_input_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build an input DataFrame. Omitted columns are null, except that listings default to `VALID_LISTING`."""
    defaults = VALID_LISTING if name in ("listings", "listing_updates") else {}
    records = ({**defaults, **row} for row in rows)
    return create_small_df(
        spark,
        ([row.get(column) for column in TABLES[name]] for row in records),
        to_ddl(TABLES[name]),
    )


def nights(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a raw calendar from (listing id, date string, availability string, optional price string) tuples."""
    return make_input_table(
        spark,
        "calendar_days",
        (dict(zip(TABLES["calendar_days"], row, strict=False)) for row in rows),
    )


def run_reference_sql(data_dir: str, name: str) -> duckdb.DuckDBPyConnection:
    """Run a reference SQL query in DuckDB over the tables in `data_dir` and return the connection to fetch from."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.execute(load_sql_definition(name))


def fetch_reference_records(data_dir: str, name: str) -> Rows:
    """Return the rows of a reference SQL query as dictionaries."""
    result = run_reference_sql(data_dir, name)
    columns = [column for column, *_ in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
    slack: float = 0,
) -> None:
    """Assert that rows match in any order, comparing floats within a relative `tolerance` or an absolute `slack`."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance, slack)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


class FileStreamSource:
    """A streaming input table that tests can append files to while it is read, one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, name: str) -> None:
        self._spark = spark
        self._folder = folder
        self._name = name
        self._files = 0
        (folder / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, *batches: Rows) -> None:
        """Write one file per batch of rows, with increasing modification times."""
        for rows in batches:
            self._files += 1
            path = self._folder / f"{self._name}.parquet" / f"{self._files}.parquet"
            # Spark ignores hidden files, so write to one and rename it to keep streams from reading a partial file.
            temp_path = path.with_name(f".{path.name}")
            write_rows(temp_path, self._name, rows)
            os.utime(temp_path, (self._files, self._files))
            temp_path.rename(path)

    def stream(self) -> DataFrame:
        """Return a new streaming DataFrame over the table."""
        return stream_table(
            self._spark, str(self._folder), self._name, files_per_batch=1
        )


def delete_last_commit(checkpoint: str) -> None:
    """Delete a checkpoint's latest commit to simulate a crash just after the last batch was written."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def corrupt_parquet_files(folder: str, spare: Sequence[str] = ()) -> int:
    """Zero out the Parquet files under `folder` so that reads fail, skipping the directories listed in `spare`."""
    paths = [
        path
        for path in Path(folder).rglob("*.parquet")
        if path.is_file() and not set(spare) & set(path.parts)
    ]
    for path in paths:
        path.write_bytes(bytes(path.stat().st_size))
    return len(paths)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffle_rows(df: DataFrame) -> float:
    """Execute `df` and return the row count of its largest shuffle, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^),]+)", plan.getvalue()))
    )


def _is_close(a: object, b: object, tolerance: float, slack: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(
            a, b, rel_tol=tolerance, abs_tol=slack or (1e-12 if b == 0 else 0)
        )
    return a == b


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
