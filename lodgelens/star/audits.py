"""Data quality checks for constraints the star schema does not enforce: keys, references and calendar coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import IMPUTED_COLUMNS, clean_listings
from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.functions.parsing import parse_date
from lodgelens.operators.combining import union_all
from lodgelens.operators.day_sets import build_day_bitmaps
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.polygons import locate_points
from lodgelens.sources.scratch import checkpointed
from lodgelens.star.schema import build_host_dimension


def audit_calendar_coverage(raw_calendar: DataFrame) -> DataFrame:
    """Count the missing dates, duplicates and invalid values that distort each listing's occupancy and revenue.

    Day bitmaps are sufficient for most listings. Only those with more dated rows than distinct dates are
    aggregated by date.
    """
    calendar = raw_calendar.select(
        "listing_id", parse_date(F.col("date")).alias("date"), "available"
    )
    agg_exprs = [
        F.expr("count(*) AS rows"),
        F.expr("count_if(available IN ('t', 'f')) AS known_flags"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    ]
    coverage = checkpointed(
        build_day_bitmaps(calendar, "date", ["listing_id"], also=agg_exprs)
        .groupBy("listing_id")
        .agg(
            F.expr("sum(rows) AS calendar_rows"),
            F.expr("sum(IF(bits IS NULL, rows, 0)) AS null_dates"),
            F.expr("sum(rows - known_flags) AS unknown_flags"),
            F.expr("coalesce(sum(bit_count(bits)), 0) AS distinct_dates"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
        .withColumn(
            "missing_dates",
            F.expr("coalesce(datediff(last_date, first_date) + 1 - distinct_dates, 0)"),
        )
    )
    ids_with_duplicates = coverage.filter(
        "calendar_rows - null_dates > distinct_dates"
    ).select("listing_id")
    duplicate_counts = _count_duplicate_dates(
        lookup_join(calendar, ids_with_duplicates, ["listing_id"], "left_semi")
    )
    return coverage.join(duplicate_counts, "listing_id", "left").fillna(
        0, ["repeated_dates", "conflicting_dates"]
    )


def audit_star_integrity(
    raw_listings: DataFrame,
    raw_calendar: DataFrame,
    neighbourhoods: DataFrame,
    box: BoundingBox = MARKET_BOX,
) -> DataFrame:
    """Return one row of `check_name` and `violations` for each key or referential integrity check."""
    cleaned = clean_listings(raw_listings.drop(*IMPUTED_COLUMNS), box)
    listing_counts = _count_rows_per_key(
        {
            "listed": raw_listings.select("id"),
            "kept": cleaned.select("id"),
            "days": raw_calendar.select("listing_id"),
        }
    )
    host_counts = _count_rows_per_key(
        {
            "kept": cleaned.select("host_id"),
            "versions": build_host_dimension(cleaned).select("host_id"),
        }
    )
    neighbourhood_counts = _count_rows_per_key(
        {
            "kept": cleaned.select("neighbourhood_cleansed"),
            "known": neighbourhoods.select("neighbourhood"),
        }
    )
    return union_all(
        [
            _count_violations(
                listing_counts,
                repeated_listing_id="count_if(kept > 1)",
                listing_without_calendar="sum(kept) FILTER (WHERE days = 0)",
                calendar_of_unknown_listing="sum(days) FILTER (WHERE listed = 0)",
                calendar_of_dropped_listing="sum(days) FILTER (WHERE listed > 0 AND kept = 0)",
            ),
            _count_violations(
                host_counts,
                listing_without_host="sum(kept) FILTER (WHERE key IS NULL)",
                host_with_versions="count_if(versions > 1)",
            ),
            _count_violations(
                neighbourhood_counts,
                unknown_neighbourhood="sum(kept) FILTER (WHERE known = 0)",
                empty_neighbourhood="sum(known) FILTER (WHERE kept = 0)",
            ),
        ]
    )


def audit_boundaries(listings: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compare each listing's stated neighbourhood with the one whose polygon contains its coordinates."""
    points = listings.selectExpr(
        "listing_id", "latitude", "longitude", "neighbourhood AS stated"
    )
    verdict_sql = "CASE WHEN located IS NULL THEN 'outside' WHEN located = stated THEN 'match' ELSE 'mismatch' END"
    return locate_points(points, shapes, "neighbourhood", "located").withColumn(
        "verdict", F.expr(verdict_sql)
    )


def _count_duplicate_dates(calendar: DataFrame) -> DataFrame:
    date_counts = calendar.groupBy("listing_id", "date").agg(
        F.expr("count(*) AS copies"), F.expr("count_if(available = 't') AS free")
    )
    return date_counts.groupBy("listing_id").agg(
        F.expr("count_if(date IS NOT NULL AND copies > 1) AS repeated_dates"),
        F.expr(
            "count_if(date IS NOT NULL AND free BETWEEN 1 AND copies - 1) AS conflicting_dates"
        ),
    )


def _count_rows_per_key(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `key` in each single-column source, like a full outer join but in one pre-aggregated shuffle."""
    tagged = union_all(
        [keys.toDF("key").withColumn(name, F.lit(1)) for name, keys in sources.items()]
    )
    return tagged.groupBy("key").agg(*(F.count(name).alias(name) for name in sources))


def _count_violations(counts: DataFrame, **checks: str) -> DataFrame:
    totals = counts.selectExpr(
        *(f"coalesce({agg_sql}, 0) AS {name}" for name, agg_sql in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "violations")
