"""Helpers for building small test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two Words",
    "\n\nÀ la carte\u00a0naïve 😀😀 \u2003 日本語、テキスト。\r\nnext\x1cline\x85\n",
    "\x00 zero  byte   and <|endoftext|> it's",
    "same same same same same",
]
# Column names that the operators use internally for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "stamp",
    "line",
    "words",
    "label",
    "new",
    "slice",
    "copy",
    "_salt",
    "odd.name",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` pairs."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each of `INTERNAL_COLUMN_NAMES` and `extra_names`, with the column name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_clashing_columns_preserved(result: DataFrame) -> None:
    """Assert that the `INTERNAL_COLUMN_NAMES` columns are unchanged and all column names are unique, ignoring case."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert {
        tuple(row[name] for name in INTERNAL_COLUMN_NAMES) for row in result.collect()
    } == {INTERNAL_COLUMN_NAMES}


def generate_text(seed: int, words: int = 80, line_words: int = 12) -> str:
    """Generate synthetic text of pronounceable words, distinct for each seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + line_words])
        for start in range(0, words, line_words)
    )


def words_in(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
