"""Data quality checks for rows that cleaning would silently drop and values it would null, impute or default."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import IMPUTED_COLUMNS, LISTING_PARSERS
from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.functions.parsing import pushdown_barrier, parse_date, parse_price


def get_rejected_listings(
    raw_df: DataFrame, bbox: BoundingBox = MARKET_BOX
) -> DataFrame:
    """Return the full raw rows that `clean_listings` drops, with a comma-separated `reasons` column."""
    location_reason = F.when(
        F.expr("latitude IS NULL OR longitude IS NULL"), "coordinates_missing"
    ).when(~bbox.contains_point(), "outside_box")
    price_reason = (
        F.when(F.isnull("price"), "price_missing")
        .when(F.isnull("_amount"), "price_unreadable")
        .when(F.col("_amount") <= 0, "price_not_positive")
    )
    return (
        raw_df.withColumn("_amount", parse_price(F.col("price")))
        .withColumn("_amount", pushdown_barrier("_amount"))
        .withColumn("reasons", F.concat_ws(",", location_reason, price_reason))
        .filter("reasons != ''")
        .drop("_amount")
    )


def profile_field_quality(
    raw_listings: DataFrame, raw_calendar: DataFrame
) -> DataFrame:
    """Count the missing, unparseable and valid values of every parsed or imputed field, in one pass per table."""
    listing_rules = {
        name: parse(F.col(name)).isNotNull() for name, parse in LISTING_PARSERS.items()
    }
    listing_rules |= {name: F.isnotnull(name) for name in IMPUTED_COLUMNS}
    calendar_rules = {
        "date": parse_date(F.col("date")).isNotNull(),
        "available": F.expr("available IN ('t', 'f')"),
    }
    # A calendar has only a few hundred distinct values, so pre-aggregate to parse each one once.
    calendar_counts = raw_calendar.groupBy(*calendar_rules).agg(
        F.count("*").alias("copies")
    )
    return _count_field_quality(
        "listings", raw_listings.withColumn("copies", F.lit(1)), listing_rules
    ).unionByName(
        _count_field_quality("calendar_days", calendar_counts, calendar_rules)
    )


def _count_field_quality(
    table_name: str, df: DataFrame, validation_rules: Mapping[str, Column]
) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("copies"))))

    field_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            count_where(F.isnull(name)).alias("missing"),
            count_where(is_valid).alias("usable"),
        )
        for name, is_valid in validation_rules.items()
    ]
    return (
        df.agg(
            count_where(F.lit(True)).alias("total_rows"),
            F.array(*field_counts).alias("fields"),
        )
        .select(F.lit(table_name).alias("table_name"), "total_rows", F.inline("fields"))
        .selectExpr(
            "table_name",
            "column_name",
            "total_rows",
            "missing",
            "total_rows - missing - usable AS unreadable",
            "usable",
        )
    )
