"""Tests for cleaning, the star schema and market metrics, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lodgelens.cleaning.quality import get_rejected_listings
from lodgelens.cleaning.rules import clean_calendar, clean_listings
from lodgelens.functions.geo import BoundingBox
from lodgelens.market import overview, prices
from lodgelens.plans.clean import write_listings, write_rejects
from lodgelens.plans.publish import refresh_measures
from lodgelens.sources.workspace import Workspace, drop_scratch_databases
from lodgelens.star.measures import enrich_listings, listing_measures
from lodgelens.star.schema import (
    calendar_fact,
    build_host_dimension,
    build_listing_dimension,
)
from tests.support import assert_rows, corrupt_parquet_files, make_input_table, nights


@pytest.fixture(scope="module")
def raw_listings(spark):
    columns = ("id", "host_id", "price", "bedrooms", "beds", "latitude", "longitude")
    rows = [
        (1, 10, "$1,200.00", 3, 6, 52.0, 4.5),
        (2, 10, "$80.00", None, None, 53.0, 5.5),
        (3, None, "$800.00", 1, 1, 52.37, 4.89),
        (4, 11, "$0.00", 1, 1, 52.37, None),
        (5, 12, "nan", 1, 2, 52.37, 4.89),
        (6, 13, "$100.00", 2, 3, 51.99, 4.89),
        (7, 14, None, 4, 4, 52.37, 4.89),
    ]
    return make_input_table(
        spark, "listings", (dict(zip(columns, row, strict=True)) for row in rows)
    )


@pytest.fixture(scope="module")
def listings(raw_listings):
    return build_listing_dimension(clean_listings(raw_listings))


@pytest.fixture(scope="module")
def calendar(spark):
    return clean_calendar(
        nights(
            spark,
            (1, "2026-06-15", "f"),
            (1, "2026-06-16", "t"),
            (1, "2026-06-17", None),
            (2, "2026-06-15", "t"),
            (2, "2026-06-16", "t"),
            (2, "2026-02-30", "T"),
            (6, "2026-06-15", "f"),
        )
    )


def make_listing_dimension(spark, *rows):
    return build_listing_dimension(
        clean_listings(make_input_table(spark, "listings", rows))
    )


def test_imputation_medians_are_computed_before_filtering(listings):
    assert_rows(
        listings.select("listing_id", "bedrooms", "beds"),
        [(1, 3, 6), (2, 1.5, 2.5), (3, 1, 1)],
    )


def test_all_null_bedrooms_default_to_one_and_beds_stay_null(spark):
    listings = make_listing_dimension(spark, {"id": 1, "bedrooms": None, "beds": None})
    assert_rows(listings.select("bedrooms", "beds"), [(1.0, None)])


def test_dropped_rows_have_rejection_reasons(raw_listings):
    assert dict(
        get_rejected_listings(raw_listings).select("id", "reasons").collect()
    ) == {
        4: "coordinates_missing,price_not_positive",
        5: "price_unreadable",
        6: "outside_box",
        7: "price_missing",
    }


def test_cleaning_accepts_custom_bounding_box(raw_listings):
    assert_rows(
        clean_listings(raw_listings, BoundingBox(51, 51.99, 4, 5)).select("id"), [(6,)]
    )


def test_rates_are_optional_and_extra_columns_pass_through(raw_listings):
    extra_columns = {
        "licence": F.lit("A1"),
        "neighbourhood": F.lit("free text"),
        "host_total_listings_count": F.lit("9"),
    }
    raw_df = raw_listings.drop(
        "host_response_rate", "host_acceptance_rate"
    ).withColumns(extra_columns)
    cleaned_df = clean_listings(raw_df)
    assert cleaned_df.columns == raw_df.columns
    assert_rows(
        build_listing_dimension(cleaned_df).select("neighbourhood").distinct(),
        [("Centre",)],
    )
    hosts = build_host_dimension(cleaned_df).select(
        "host_id", "host_response_rate", "host_total_listings_count"
    )
    assert_rows(hosts, [(10, None, None)])


def test_write_overwrites_table_and_reports_shape(raw_listings, workspace):
    write_listings(raw_listings, workspace.processed)
    write_result = write_listings(raw_listings.filter("id > 1"), workspace.processed)
    assert (write_result.rows, write_result.columns) == (2, 22)
    assert_rows(workspace.processed.read("listings").select("id"), [(2,), (3,)])
    assert write_rejects(raw_listings, workspace.processed).table.columns == [
        *raw_listings.columns,
        "reasons",
    ]


def test_calendar_row_with_null_listing_id_raises(spark):
    with pytest.raises(PySparkException, match="no whole listing_id"):
        clean_calendar(nights(spark, (None, "2026-06-15", "t"))).collect()


def test_listing_without_calendar_rows_has_null_measures(listings, calendar):
    enriched_df = enrich_listings(listings, calendar)
    expected = [(1, 0.6667, 2400.0), (2, 0.3333, 80.0), (3, None, None)]
    assert_rows(
        enriched_df.select("listing_id", "occupancy_rate", "estimated_revenue"),
        expected,
    )
    assert_rows(enrich_listings(enriched_df, calendar), enriched_df.collect())
    assert_rows(overview.market_kpis(enriched_df), [(3, 1, 693.33, 50.0, 1240.0)])


def test_refresh_measures_is_idempotent(listings, calendar, workspace):
    workspace.star.write("dim_listings", listings)
    for _ in range(2):
        assert_rows(
            refresh_measures(workspace.star, calendar),
            enrich_listings(listings, calendar).collect(),
        )


def test_failed_refresh_preserves_published_table_and_retry_succeeds(
    spark, listings, calendar, workspace
):
    star = workspace.star
    star.write("dim_listings", listings)
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        refresh_measures(
            star,
            calendar.withColumn("available", F.raise_error("stopped").cast("tinyint")),
        )
    for published_df in (
        star.read("dim_listings"),
        spark.table(star.sql_name("dim_listings")),
    ):
        assert_rows(published_df, listings.collect())

    refresh_measures(star, calendar)
    for published_df in (
        star.read("dim_listings"),
        spark.table(star.sql_name("dim_listings")),
    ):
        assert_rows(published_df, enrich_listings(listings, calendar).collect())


def test_date_range_prunes_fact_table_month_partitions(spark, listings, workspace):
    days = [
        "2026-05-31",
        "2026-06-01",
        "2026-06-15",
        "2026-07-01",
        "2026-07-02",
        "2026-08-01",
        "unreadable",
    ]
    fact_df = calendar_fact(
        listings, clean_calendar(nights(spark, *((2, day, "t") for day in days)))
    )
    assert_rows(workspace.star.write("fact_calendar", fact_df), fact_df.collect())

    assert corrupt_parquet_files(
        workspace.star.path, spare=["month=2026-06-01", "month=2026-07-01"]
    )
    filtered_df = workspace.star.nights_between(date(2026, 6, 2), date(2026, 7, 1))
    assert_rows(
        filtered_df,
        [(2, date(2026, 6, 15), 1, 80.0, 0), (2, date(2026, 7, 1), 1, 80.0, 0)],
    )
    assert (
        spark.table(workspace.star.sql_name("fact_calendar"))
        .filter("month = '2026-07-01'")
        .count()
        == 2
    )


def test_scratch_databases_are_opt_in_and_can_be_dropped(spark, listings):
    drop_scratch_databases()
    initial_databases = spark.catalog.listDatabases()
    Workspace.scratch(spark).star.write("dim_listings", listings)
    assert spark.catalog.listDatabases() == initial_databases

    star = Workspace.scratch(spark, open_to_sql=True).star
    star.write("dim_listings", listings)
    assert spark.catalog.tableExists(star.sql_name("dim_listings"))
    drop_scratch_databases()
    assert spark.catalog.listDatabases() == initial_databases
    assert_rows(star.read("dim_listings"), listings.collect())


def test_price_trend_is_sorted_by_date_with_nulls_last(listings, calendar):
    trend = prices.compute_daily_price_trend(
        calendar_fact(listings, calendar)
    ).collect()
    assert trend == [
        (date(2026, 6, 15), 640),
        (date(2026, 6, 16), 640),
        (date(2026, 6, 17), 1200),
        (None, 80),
    ]


def test_duplicate_listing_id_fans_out_calendar_rows(spark, calendar):
    duplicate_listings = make_listing_dimension(
        spark, {"id": 1, "price": "100"}, {"id": 1, "price": "50"}
    )
    assert calendar_fact(duplicate_listings, calendar).count() == 6
    assert_rows(
        listing_measures(duplicate_listings, calendar), [(1, 6, 4, 0.6667, 300.0)]
    )


def test_occupancy_rate_rounds_half_up(spark):
    days = 800
    listings = spark.range(1, days, 2).selectExpr(
        "id AS listing_id", "1D AS listing_price"
    )
    calendar = listings.selectExpr(
        "listing_id", f"explode(sequence(1, {days})) AS day"
    ).selectExpr("listing_id", "tinyint(day > listing_id) AS available")
    rates = dict(
        listing_measures(listings, calendar)
        .select("listing_id", "occupancy_rate")
        .collect()
    )
    assert rates == {
        occupied: (occupied * 10_000 // days + 1) / 10_000
        for occupied in range(1, days, 2)
    }


def test_ranking_is_sorted_and_ties_share_rank(spark, calendar):
    neighbourhood_prices = [
        ("Mill", "50"),
        ("Quay", "90"),
        (None, "90"),
        ("Dock", "120"),
    ]
    rows = [
        {"id": 9, "neighbourhood_cleansed": name, "price": price}
        for name, price in neighbourhood_prices
    ]
    listings = make_listing_dimension(spark, *rows)
    ranking = overview.neighbourhood_ranking(
        enrich_listings(listings, calendar)
    ).collect()
    ranks = [(row.neighbourhood, row.price_rank) for row in ranking]
    assert ranks == [("Dock", 1), ("Quay", 2), (None, 2), ("Mill", 4)]
