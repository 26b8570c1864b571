"""Two-sample comparisons of entire homes vs. private rooms and superhosts vs. other hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.two_sample import compare_means
from lodgelens.sources.tables import create_small_df
from lodgelens.star.measures import MEASURES

# Exports differ in how they capitalise these room types, so they are matched in lower case.
ROOM_TYPES = {"entire": "entire home/apt", "private": "private room"}
SIGNIFICANCE_LEVEL = 0.05


def run_room_type_test(
    df: DataFrame, significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare entire-home and private-room prices with Welch's t-test and Cohen's d. Empty if either is absent."""
    result_df = _compare_room_types(df).filter("n_entire > 0 AND n_private > 0")
    reject_null = (F.col("p_value") < significance).alias("reject_null")
    return result_df.select(
        *result_df.drop("cohens_d").columns, reject_null, "cohens_d"
    )


def run_room_type_test_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run the room type test per group with at least two rows of each type, without multiple-testing correction."""
    return _compare_room_types(df, group_cols).filter(
        "n_entire >= 2 AND n_private >= 2"
    )


def compare_superhosts(listings: DataFrame) -> DataFrame:
    """Compare enriched listings of superhosts and other hosts on price, occupancy and revenue."""
    measures = ["price", *MEASURES]
    unpivoted_df = listings.withColumnRenamed("listing_price", "price").unpivot(
        "host_is_superhost", measures, "measure", "value"
    )
    # Placeholder rows belong to neither sample and keep every measure in the result when the input is empty.
    placeholders = create_small_df(
        listings.sparkSession, [(name,) for name in measures], "measure string"
    )
    sample_filters = {
        "super": F.expr("host_is_superhost = 't'"),
        "other": F.expr("host_is_superhost = 'f'"),
    }
    result_df = compare_means(
        unpivoted_df.unionByName(placeholders, allowMissingColumns=True),
        "value",
        sample_filters,
        ["measure"],
    )
    return result_df.drop("df", "p_value", "cohens_d")


def _compare_room_types(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    sample_filters = {
        label: F.lower("room_type") == room_type
        for label, room_type in ROOM_TYPES.items()
    }
    return compare_means(df, "price", sample_filters, group_cols)
