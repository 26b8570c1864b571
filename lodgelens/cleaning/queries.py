"""Cleaning queries over a directory of input tables. The later queries each demonstrate a single rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.cleaning import quality, rules
from lodgelens.functions import parsing
from lodgelens.plans import clean
from lodgelens.sources.tables import read_table, read_table_as_stored
from lodgelens.sources.workspace import Workspace


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed, imputed and filtered listings used by all downstream stages."""
    raw_df = read_table_as_stored(spark, data_dir, "listings")
    return clean.write_listings(raw_df, Workspace.scratch(spark).processed).table


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed availability calendar, preserving all rows."""
    raw_df = read_table_as_stored(spark, data_dir, "calendar_days")
    return clean.write_calendar(raw_df, Workspace.scratch(spark).processed).table


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the listings that cleaning drops and return each with its rejection reasons."""
    raw_df = read_table_as_stored(spark, data_dir, "listings")
    rejected_df = clean.write_rejects(raw_df, Workspace.scratch(spark).processed).table
    return rejected_df.selectExpr(
        "id", "price AS raw_price", "latitude", "longitude", "reasons"
    )


def raw_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, the raw values that cleaning would null, impute or default."""
    return quality.profile_field_quality(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "calendar_days"),
    )


def parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw price string and parsed amount."""
    price = parsing.parse_price(F.col("price"))
    return read_table(spark, data_dir, "listings").select(
        "id", F.col("price").alias("raw_price"), price.alias("price")
    )


def parsed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's host rates as raw strings and parsed fractions."""
    rate_cols = ["host_response_rate", "host_acceptance_rate"]
    raw_df = read_table(spark, data_dir, "listings").selectExpr(
        "id", *(f"{name} AS raw_{name}" for name in rate_cols), *rate_cols
    )
    return rules.parse_listings(raw_df)


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct calendar date string with its row count and parsed date."""
    return _count_calendar_values(spark, data_dir, "date").withColumn(
        "date", parsing.parse_date(F.col("raw_date"))
    )


def parsed_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct calendar availability string with its row count and parsed flag."""
    flag = parsing.parse_availability(F.col("raw_available"))
    return _count_calendar_values(spark, data_dir, "available").withColumn(
        "available", flag
    )


def occupied_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar rows by listing and occupancy flag."""
    calendar = rules.clean_calendar(read_table(spark, data_dir, "calendar_days"))
    occupied = parsing.occupied_flag(F.col("available")).alias("occupied")
    return calendar.groupBy("listing_id", occupied).agg(
        F.count("*").alias("calendar_rows")
    )


def whole_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each listing's bedrooms and beds to the integers the models expect."""
    capacity_cols = [
        parsing.truncate_to_int(F.col(name)).alias(name)
        for name in rules.IMPUTED_COLUMNS
    ]
    return read_table(spark, data_dir, "listings").select(
        "id", "accommodates", *capacity_cols
    )


def imputed_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bedrooms and beds with the column medians, and flag the imputed values."""
    imputed_flags = [
        f"{name} IS NULL AS {name}_imputed" for name in rules.IMPUTED_COLUMNS
    ]
    raw_df = read_table(spark, data_dir, "listings").selectExpr(
        "id", *rules.IMPUTED_COLUMNS, *imputed_flags
    )
    return rules.impute_capacities(raw_df)


def listings_inside_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings inside the market's bounding box, regardless of price."""
    return rules.filter_within_bounds(read_table(spark, data_dir, "listings")).select(
        "id", "latitude", "longitude"
    )


def listings_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a valid price, regardless of location."""
    return rules.filter_valid_prices(
        rules.parse_listings(
            read_table(spark, data_dir, "listings").select("id", "price")
        )
    )


def _count_calendar_values(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    raw_col = F.col(column).alias(f"raw_{column}")
    return (
        read_table(spark, data_dir, "calendar_days")
        .groupBy(raw_col)
        .agg(F.count("*").alias("calendar_rows"))
    )
