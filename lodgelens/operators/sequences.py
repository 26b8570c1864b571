"""Lag and as-of join operators that scale to groups of any size, including the whole table.

A window function sorts an entire group in one task. These operators range-partition rows evenly regardless
of group, sort each partition independently, and share only one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgelens.sources.scratch import checkpointed

RANGE_ID_COL = "_range"


def partition_by_range(df: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Range-partition and checkpoint `df`, adding a `RANGE_ID_COL` that increases with the unique `sort_key`."""
    # Range boundaries are sampled, so checkpoint to keep them consistent across downstream branches.
    return checkpointed(
        df.repartitionByRange(*sort_key).withColumn(
            RANGE_ID_COL, F.spark_partition_id()
        )
    )


def with_lag(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    skip_nulls: bool = False,
) -> DataFrame:
    """Add `output_col` with the previous row's `value_col` within each group. `order` must have no ties.

    With `skip_nulls`, use the nearest preceding non-null value.
    """
    sort_key = [*by, *order]
    partitioned_df = partition_by_range(df, sort_key)
    row_struct = F.struct(*dict.fromkeys([*sort_key, value_col]))
    row_struct = (
        F.when(F.isnotnull(value_col), row_struct) if skip_nulls else row_struct
    )

    def previous_non_null(values: Column, window: WindowSpec) -> Column:
        return F.last(values, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # One row per partition, holding the last row of the preceding partitions.
    boundary_df = (
        partitioned_df.groupBy(RANGE_ID_COL)
        .agg(F.max(row_struct).alias("_last"))
        .select(
            RANGE_ID_COL,
            previous_non_null(F.col("_last"), Window.orderBy(RANGE_ID_COL)).alias(
                "_handed_on"
            ),
        )
    )
    previous_row = F.coalesce(
        previous_non_null(
            row_struct, Window.partitionBy(RANGE_ID_COL).orderBy(*sort_key)
        ),
        "_handed_on",
    )
    same_group = " AND ".join(["true", *(f"_before.`{key}` <=> `{key}`" for key in by)])
    return (
        partitioned_df.join(F.broadcast(boundary_df), RANGE_ID_COL)
        .withColumn("_before", previous_row)
        .select(
            *df.columns,
            F.expr(f"IF({same_group}, _before.`{value_col}`, NULL)").alias(output_col),
        )
    )


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    time_col: str,
    by: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Join each row to its group's latest state at or before its `time_col`. Unmatched rows get nulls.

    Each group must have at most one state per timestamp; a state with a null timestamp applies from the start.
    `row_key` uniquely identifies rows within a group and timestamp. The inputs are unioned and sorted together,
    which avoids a many-to-many join.
    """
    payload = F.struct(
        *(name for name in states_df.columns if name not in (*by, time_col))
    ).alias("_state")
    combined_df = df.unionByName(
        states_df.select(*by, time_col, payload), allowMissingColumns=True
    )
    combined_df = combined_df.withColumn("_is_row", F.isnull("_state"))
    matched_df = with_lag(
        combined_df,
        "_state",
        "_held",
        [time_col, "_is_row", *row_key],
        by,
        skip_nulls=True,
    )
    return matched_df.filter("_is_row").select(*df.columns, "_held.*")
