"""Tests that every query expressible in plain SQL matches the rows and schema of its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgelens.cleaning import queries as cleaning
from lodgelens.inference import queries as inference
from lodgelens.ingest import queries as ingest
from lodgelens.market import queries as market
from lodgelens.plans import queries as plans
from lodgelens.pricing import queries as pricing
from lodgelens.segments import queries as segments
from lodgelens.star import queries as star
from lodgelens.streaming import queries as streaming
from lodgelens.updates import queries as updates
from tests.support import assert_rows, run_reference_sql

QUERIES_WITH_OWN_SQL = [
    ingest.csv_scan,
    ingest.csv_partitioned_scan,
    cleaning.clean_listings,
    cleaning.clean_calendar,
    cleaning.listing_rejects,
    cleaning.raw_field_quality,
    cleaning.parsed_prices,
    cleaning.parsed_rates,
    cleaning.parsed_dates,
    cleaning.parsed_availability,
    cleaning.occupied_nights,
    cleaning.whole_capacities,
    cleaning.imputed_capacities,
    cleaning.listings_inside_box,
    cleaning.listings_with_price,
    star.dim_hosts,
    star.dim_listings,
    star.fact_calendar,
    star.listing_occupancy_revenue,
    star.enrich_listings,
    star.table_row_counts,
    star.log_prices,
    star.complete_cases,
    star.calendar_coverage_audit,
    star.star_integrity_audit,
    star.neighbourhood_boundary_check,
    market.market_kpis,
    market.distinct_hosts,
    market.market_kpis_by_area_and_room,
    market.neighbourhood_ranking,
    market.top_earners_by_neighbourhood,
    market.host_portfolios,
    market.capped_prices,
    market.price_histogram,
    market.price_density,
    market.price_box_stats,
    market.price_box_outliers,
    market.daily_price_trend,
    market.asking_price_seasonality,
    market.amenity_price_premium,
    market.comparable_listings,
    market.geo_price_band,
    market.geo_density_grid,
    market.monthly_neighbourhood_occupancy,
    market.occupied_stretches,
    market.listing_review_activity,
    inference.welch_t_test,
    inference.cohens_d,
    inference.room_premium_by_neighbourhood,
    inference.superhost_comparison,
    inference.ols_coefficients,
    inference.ols_fit_summary,
    inference.variance_inflation,
    inference.regression_error,
    inference.price_regression_by_neighbourhood,
    pricing.validate_scoring_inputs,
    segments.standardize_features,
    updates.upsert_listings,
    updates.merge_calendar_updates,
    updates.listing_price_changes,
    updates.listing_history,
    updates.booking_ledger,
    updates.refresh_star_schema,
    streaming.incremental_ingest,
    streaming.stream_daily_trend,
    streaming.stream_latest_availability,
    streaming.stream_request_monitor,
    plans.clean_raw_files,
    plans.raw_files_to_ranking,
    plans.exploration_report,
    plans.dashboard_refresh,
]
REFERENCE_SQL_NAMES = {query: query.__name__ for query in QUERIES_WITH_OWN_SQL} | {
    ingest.csv_to_parquet: "csv_partitioned_scan",
    streaming.stream_fact_calendar: "fact_calendar",
    streaming.stream_listing_occupancy: "listing_occupancy_revenue",
    plans.build_star_schema: "table_row_counts",
    plans.stored_listings: "clean_listings",
    plans.published_hosts: "dim_hosts",
}
# These queries round means to cents, and an exact half cent may round either way.
ROUNDED_MEAN_QUERIES = {
    "market_kpis",
    "neighbourhood_ranking",
    "raw_files_to_ranking",
    "dashboard_refresh",
}
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def assert_matches_definition(spark, data_dir, query):
    name = REFERENCE_SQL_NAMES[query]
    result = query(spark, data_dir)
    expected = run_reference_sql(data_dir, name)
    columns = [
        (column, str(dtype).lower()) for column, dtype, *_ in expected.description
    ]
    assert result.dtypes == [
        (column, SPARK_TYPE_NAMES.get(dtype, dtype)) for column, dtype in columns
    ]
    assert_rows(
        result,
        expected.fetchall(),
        tolerance=1e-8,
        slack=0.0101 if name in ROUNDED_MEAN_QUERIES else 0,
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run all selected comparisons concurrently, since a single one on tables this small leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["data"], case["query"]): pool.submit(
                assert_matches_definition,
                spark,
                request.getfixturevalue(case["data"]),
                case["query"],
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL_NAMES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_query_matches_reference_sql(comparisons, data, query):
    comparisons[data, query].result()
