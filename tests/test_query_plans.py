"""Tests for the physical plan properties that queries need in order to scale to 1000x the data."""

from __future__ import annotations

import re

import pytest

from lodgelens.cleaning import queries as cleaning
from lodgelens.inference import queries as inference
from lodgelens.market import queries as market
from lodgelens.star import queries as star
from lodgelens.star.measures import enrich_listings
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")

QUERIES = [
    cleaning.raw_field_quality,
    star.complete_cases,
    star.star_integrity_audit,
    star.neighbourhood_boundary_check,
    market.market_kpis_by_area_and_room,
    market.host_portfolios,
    market.price_histogram,
    market.price_density,
    market.price_box_outliers,
    market.asking_price_seasonality,
    market.amenity_price_premium,
    market.geo_density_grid,
    market.map_point_sample,
    market.occupied_stretches,
    market.listing_review_activity,
    inference.room_premium_by_neighbourhood,
    inference.price_regression_by_neighbourhood,
]


@pytest.fixture(scope="module", autouse=True)
def untruncated_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_python_udf_or_exact_percentile(
    spark, small_data, query
):
    plan = physical_plan(query(spark, small_data))
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|\b(percentile|median)\(",
        plan,
    )


def test_ranking_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = physical_plan(market.neighbourhood_ranking(spark, small_data))
    columns_read = {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert columns_read == {
        "id",
        "neighbourhood_cleansed",
        "price",
        "latitude",
        "longitude",
        "listing_id",
        "available",
    }
    assert "GreaterThanOrEqual(latitude,52.0)" in plan


def test_prices_are_parsed_once_despite_downstream_filters(spark, small_data):
    assert (
        physical_plan(market.geo_price_band(spark, small_data)).count("regexp_extract")
        == 1
    )


def test_fact_table_is_built_without_shuffle(spark, small_data):
    assert "Exchange hashpartitioning" not in physical_plan(
        star.fact_calendar(spark, small_data)
    )


@pytest.mark.parametrize(
    "query", [market.top_earners_by_neighbourhood, market.map_point_sample]
)
def test_per_group_limits_apply_before_the_shuffle(spark, small_data, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(query(spark, small_data))
    )


def test_enrich_listings_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    listings = session.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 1)) AS listing_id", "sqrt(id) AS listing_price"
    )
    calendar = session.range(30_000).selectExpr("id AS listing_id", "0Y AS available")
    enriched_df = enrich_listings(listings, calendar)
    assert len(enriched_df.collect()) == 30_000
    assert "skew=true" in physical_plan(enriched_df)
