"""Tests that streaming results match batch results across micro-batches, late data and replay after a restart."""

from __future__ import annotations

from functools import partial

import pytest

from lodgelens.operators import joins
from lodgelens.pricing.model import BoostingSettings, PriceModel
from lodgelens.pricing.requests import recommend_prices
from lodgelens.sources.tables import read_table
from lodgelens.star.views import MarketViews
from lodgelens.streaming import calendar, requests
from lodgelens.streaming.sinks import BATCH_COL, StreamConfig
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    FileStreamSource,
    assert_rows,
    run_reference_sql,
    corrupt_parquet_files,
    delete_last_commit,
)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def listings(spark, odd_data):
    return MarketViews(spark, odd_data).listings()


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    def run_job(table_name, start):
        rows = generate_edge_case_tables()[table_name]
        config = StreamConfig(str(tmp_path / "checkpoint"))
        source = FileStreamSource(spark, tmp_path, table_name)
        source.deliver(rows[0::3], rows[1::3])
        start(source.stream(), run=config).awaitTermination()
        delete_last_commit(config.checkpoint)
        source.deliver(rows[2::3])
        restarted_query = start(source.stream(), run=config)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run_job


def test_fact_calendar(spark, odd_data, listings, path, run_with_a_stop):
    run_with_a_stop(
        "calendar_days", partial(calendar.start_fact, listings=listings, path=path)
    )
    assert_rows(
        spark.read.parquet(path).drop(BATCH_COL),
        run_reference_sql(odd_data, "fact_calendar").fetchall(),
    )


def test_listing_measures(spark, odd_data, listings, path, run_with_a_stop):
    run_with_a_stop(
        "calendar_days", partial(calendar.start_measures, listings=listings, path=path)
    )
    expected = run_reference_sql(odd_data, "listing_occupancy_revenue").fetchall()
    assert_rows(calendar.measures_table(spark, path).read(), expected)


def test_daily_trend(spark, odd_data, listings, path, run_with_a_stop):
    run_with_a_stop(
        "calendar_days", partial(calendar.start_trend, listings=listings, path=path)
    )
    assert_rows(
        calendar.read_trend(spark, path),
        run_reference_sql(odd_data, "stream_daily_trend").fetchall(),
    )


def test_latest_availability(spark, odd_data, path, run_with_a_stop):
    run_with_a_stop("calendar_updates", partial(calendar.start_availability, path=path))
    actual_df = (
        calendar.availability_table(spark, path)
        .read()
        .select("listing_id", "date", "available", "update_id")
    )
    assert_rows(
        actual_df, run_reference_sql(odd_data, "stream_latest_availability").fetchall()
    )


def test_request_monitor(spark, odd_data, path, run_with_a_stop):
    run_with_a_stop("price_requests", partial(requests.start_monitor, path=path))
    expected = run_reference_sql(odd_data, "stream_request_monitor").fetchall()
    assert_rows(requests.traffic_table(spark, path).read(), expected)


def test_running_stream_processes_new_files(spark, odd_data, tmp_path, path):
    rows = generate_edge_case_tables()["price_requests"]
    source = FileStreamSource(spark, tmp_path, "price_requests")
    query = requests.start_monitor(
        source.stream(),
        path,
        StreamConfig(str(tmp_path / "checkpoint"), every="1 second"),
    )
    try:
        for batch in (rows[:100], rows[100:]):
            source.deliver(batch)
            # Wait twice: the first call may return after a poll that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_reference_sql(odd_data, "stream_request_monitor").fetchall()
    assert_rows(requests.traffic_table(spark, path).read(), expected)


def test_scoring_matches_batch_and_quarantines_invalid_requests(
    spark, odd_data, tmp_path, path, run_with_a_stop
):
    model_path = str(tmp_path / "model")
    rejects_path = str(tmp_path / "rejects")
    model = PriceModel.fit(
        MarketViews(spark, odd_data).training_rows(), BoostingSettings(trees=2)
    )
    model.save(spark, model_path)
    start = partial(
        requests.start_scoring,
        model_path=model_path,
        recommendations_path=path,
        rejects_path=rejects_path,
    )
    run_with_a_stop("price_requests", start)

    batch_df = recommend_prices(model, read_table(spark, odd_data, "price_requests"))
    scored_cols = ["request_id", "accommodates", "recommended_price"]
    assert_rows(
        spark.read.parquet(path).select(scored_cols),
        batch_df.filter("valid").select(scored_cols).collect(),
    )
    reject_cols = ["request_id", "reasons"]
    assert_rows(
        spark.read.parquet(rejects_path).select(reject_cols),
        batch_df.filter("NOT valid").select(reject_cols).collect(),
    )


def test_stream_joins_listings_above_broadcast_threshold(
    spark, odd_data, listings, path, run_with_a_stop, monkeypatch
):
    monkeypatch.setattr(
        joins,
        "lookup_join",
        partial(joins.lookup_join, broadcast_rows=0, rows_per_task=100),
    )
    run_with_a_stop(
        "calendar_days", partial(calendar.start_fact, listings=listings, path=path)
    )
    assert_rows(
        spark.read.parquet(path).drop(BATCH_COL),
        run_reference_sql(odd_data, "fact_calendar").fetchall(),
    )


@pytest.mark.parametrize(
    "start", [calendar.start_fact, calendar.start_measures, calendar.start_trend]
)
def test_calendar_stream_reads_raw_listings_only_at_startup(
    spark, tmp_path_factory, tmp_path, path, start
):
    tables = generate_edge_case_tables()
    source = FileStreamSource(spark, tmp_path, "calendar_days")
    raw_dir = write_tables(
        tmp_path_factory.mktemp("raw"), {"listings": tables["listings"]}
    )
    config = StreamConfig(str(tmp_path / "checkpoint"), every="100 milliseconds")
    query = start(source.stream(), MarketViews(spark, raw_dir).listings(), path, config)
    try:
        assert corrupt_parquet_files(raw_dir)
        source.deliver(*(tables["calendar_days"][offset::3] for offset in range(3)))
        # Wait twice: the first call may return after a poll that started before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert (tmp_path / "checkpoint" / "commits" / "2").exists()
