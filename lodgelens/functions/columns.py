"""Column helpers for DataFrames with arbitrary, caller-defined schemas."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b")


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a seeded 64-bit hash of each row, excluding map and variant columns, which Spark cannot hash."""
    return F.xxhash64(
        F.lit(seed),
        *(
            quoted_col(name)
            for name, dtype in df.dtypes
            if not _UNHASHABLE_TYPE.search(dtype)
        ),
    )
