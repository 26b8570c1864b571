"""Exact quantiles and ranks, computed without loading a whole group into one task.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module first
aggregates to value counts, then computes cumulative counts across range partitions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.sequences import RANGE_ID_COL, partition_by_range

MAX_COLLECTED_COUNTS = 10_000


def value_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Return the row count (`copies`) and the extra aggregates in `also` for each group and non-null value."""
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("copies"), *also)
    )


@dataclass(frozen=True)
class SortedCounts:
    """Materialised `value_counts`, range-partitioned by group and value."""

    counts: DataFrame
    value: str
    by: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value_col: str,
        by: Sequence[str] = (),
        also: Sequence[Column] = (),
    ) -> SortedCounts:
        """Count and sort the values in one pass over `df`."""
        return cls(
            partition_by_range(value_counts(df, value_col, by, also), [*by, value_col]),
            value_col,
            by,
        )

    def quantiles(
        self, probabilities: Mapping[str, float], also: Sequence[Column] = ()
    ) -> DataFrame:
        """Return one row per group with `n`, a quantile per named probability, and the `also` aggregates of the counts.

        Quantiles interpolate linearly at the zero-based rank p(n - 1).
        """
        quantile_cols = []
        for name, probability in probabilities.items():
            rank = f"({float(probability)}D * (_total - 1))"
            low = f"max(IF(_before <= floor({rank}), `{self.value}`, NULL))"
            high = f"max(IF(_before <= ceil({rank}), `{self.value}`, NULL))"
            quantile_cols.append(
                F.expr(
                    f"{low} + ({high} - {low}) * max({rank} - floor({rank})) AS `{name}`"
                )
            )
        return (
            self._with_positions()
            .groupBy(*self.by)
            .agg(F.sum("copies").alias("n"), *quantile_cols, *also)
        )

    def descending_ranks(self, output_col: str) -> DataFrame:
        """Return each value's rank within its group as `output_col`: 1 plus the number of rows with a greater value."""
        return self._with_positions().select(
            *self.by,
            self.value,
            F.expr("_total - _before - copies + 1").alias(output_col),
        )

    def _with_positions(self) -> DataFrame:
        """Add `_before`, the number of rows in the group with a smaller value, and `_total`, the group's row count."""
        partition_cols = [*self.by, RANGE_ID_COL]
        # This window has only one row per range partition that the group spans.
        group_window = Window.partitionBy(*self.by)
        offsets = (
            self.counts.groupBy(*partition_cols)
            .agg(F.sum("copies").alias("copies"))
            .select(
                *partition_cols,
                (
                    F.sum("copies").over(group_window.orderBy(RANGE_ID_COL))
                    - F.col("copies")
                ).alias("_offset"),
                F.sum("copies").over(group_window).alias("_total"),
            )
        )
        local_offset = F.sum("copies").over(
            Window.partitionBy(*partition_cols).orderBy(self.value)
        ) - F.col("copies")
        with_offsets = join_group_summary(
            self.counts.withColumn("_within", local_offset), offsets, partition_cols
        )
        return with_offsets.withColumn("_before", F.expr("_offset + _within"))


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the rank `output_col`: 1 plus the number of rows with a greater `value_col`. Reads `df` twice."""
    return join_group_summary(
        df,
        SortedCounts.of(df, value_col).descending_ranks(output_col),
        [value_col],
        "left",
    )


def column_medians(
    df: DataFrame,
    columns: Sequence[str],
    max_collected_rows: int = MAX_COLLECTED_COUNTS,
) -> dict[str, float]:
    """Return the exact median of each column that has at least one non-null value.

    For low-cardinality columns such as bed counts, all medians are computed on the driver from one small frequency
    table. If that table exceeds `max_collected_rows`, they are computed on the cluster instead.
    """
    counts = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .take(max_collected_rows + 1)
    )
    if len(counts) > max_collected_rows:
        sorted_counts = SortedCounts.of(
            df.unpivot([], list(columns), "name", "value"), "value", ["name"]
        )
        return dict(
            sorted_counts.quantiles({"median": 0.5}).select("name", "median").collect()
        )
    frequencies_by_column = {
        name: [(row[name], row.copies) for row in counts if row[name] is not None]
        for name in columns
    }
    return {
        name: _median_from_counts(frequencies)
        for name, frequencies in frequencies_by_column.items()
        if frequencies
    }


def _median_from_counts(frequencies: list[tuple[float, int]]) -> float:
    values, counts = zip(*sorted(frequencies), strict=True)
    cumulative_counts = list(accumulate(counts))
    low, high = (
        values[bisect_right(cumulative_counts, rank)]
        for rank in ((cumulative_counts[-1] - 1) // 2, cumulative_counts[-1] // 2)
    )
    return low / 2 + high / 2
