"""Helpers for combining multiple DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the query plan shallow when there are many inputs.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, including empty tables."""
    return union_all(
        [
            df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        ]
    )
