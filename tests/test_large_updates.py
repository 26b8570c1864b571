"""Updates with too many keys to broadcast must not sort or shuffle the entire calendar."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from lodgelens.operators.joins import lookup_join
from lodgelens.operators.versions import upsert_changes
from lodgelens.star.measures import listing_measures
from lodgelens.star.schema import calendar_fact
from lodgelens.star.views import MarketViews
from lodgelens.updates.calendar import CalendarStore
from lodgelens.updates.star import LiveStar, neighbourhood_snapshot
from tests.support import (
    assert_rows,
    run_reference_sql,
    max_shuffle_rows,
    physical_plan,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(autouse=True)
def no_lookup_is_small(monkeypatch):
    monkeypatch.setitem(lookup_join.__kwdefaults__, "broadcast_rows", 0)


@pytest.fixture
def listings(spark):
    return spark.range(100).selectExpr("id AS listing_id", "10D AS listing_price")


@pytest.fixture
def calendar(spark):
    date_expr = "date_add(DATE '2024-01-01', int(id % 200)) AS date"
    return spark.range(0, 20_000, numPartitions=3).selectExpr(
        "id div 200 AS listing_id", date_expr, "1Y AS available"
    )


def test_upsert_shuffles_few_unchanged_rows(calendar):
    target_df = calendar.selectExpr("*", "int(NULL) AS version")
    changes_df = calendar.filter("day(date) = 31").selectExpr(
        "listing_id", "date", "0Y AS available", "1 AS version"
    )
    merged_df = upsert_changes(
        target_df, changes_df, ["listing_id", "date"], ["version"]
    )
    assert max_shuffle_rows(merged_df) < 2_000
    assert_rows(
        merged_df, target_df.filter("day(date) != 31").union(changes_df).collect()
    )


def test_anti_join_matches_int_and_bigint_keys(spark):
    unmatched_df = lookup_join(
        spark.range(50),
        spark.range(48).selectExpr("int(id) AS id"),
        ["id"],
        "left_anti",
    )
    assert_rows(unmatched_df, [(48,), (49,)])


def test_calendar_fact_plan_has_no_sort(listings, calendar):
    assert "Sort" not in physical_plan(calendar_fact(listings, calendar))


def test_calendar_load_writes_without_shuffle_or_sort(
    spark, workspace, listings, calendar, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    CalendarStore(workspace.current, buckets=2).load(calendar, listings)
    assert (
        len(list(Path(workspace.current.location("calendar")).rglob("*.parquet")))
        == 3 * 2
    )
    assert min(writer_limits) >= 2
    # The config must stay set because writes planned concurrently by other threads rely on it.
    assert {int(spark.conf.get(conf_key))} == set(writer_limits)


def test_large_refresh_builds_calendar_fact_in_single_join(
    spark, odd_data, workspace, monkeypatch
):
    market = MarketViews(spark, odd_data)
    star = LiveStar(workspace)
    calendar_fact_spy = Mock(wraps=calendar_fact)
    monkeypatch.setattr("lodgelens.updates.star.BROADCAST_ROWS", 0)
    monkeypatch.setattr("lodgelens.updates.star.calendar_fact", calendar_fact_spy)
    star.load(market.raw("listings"), market.raw("calendar_days"))
    star.refresh(market.raw("listing_updates"), market.raw("calendar_updates"))

    assert "LeftSemi" not in physical_plan(calendar_fact_spy.call_args.args[1])
    snapshots = run_reference_sql(odd_data, "refresh_star_schema").fetchall()
    assert_rows(
        neighbourhood_snapshot(workspace.star),
        [row[1:] for row in snapshots if row[0] == "after"],
    )


def test_large_measure_refresh_aggregates_before_shuffle(
    workspace, listings, calendar, monkeypatch
):
    store = CalendarStore(workspace.current, buckets=2)
    measures_spy = Mock(wraps=listing_measures)
    store.load(calendar.replace(1, 0, "available"), listings)
    monkeypatch.setattr("lodgelens.updates.calendar.BROADCAST_ROWS", 0)
    monkeypatch.setattr("lodgelens.updates.calendar.listing_measures", measures_spy)
    repriced_df = listings.selectExpr("listing_id", "30D AS listing_price")
    store.renew_measures(
        listings.filter("listing_id < 60").select("listing_id"), repriced_df
    )

    assert max_shuffle_rows(listing_measures(*measures_spy.call_args.args)) < 200
    assert_rows(
        store.measures(),
        [(key, 200, 200, 1.0, 6000.0 if key < 60 else 2000.0) for key in range(100)],
    )
