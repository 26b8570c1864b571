"""Tests that upserts produce the same tables regardless of batching, ordering, replays or interruptions."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lodgelens import MissingInputError
from lodgelens.cleaning.rules import clean_calendar
from lodgelens.sources.tables import create_small_df
from lodgelens.sources.upsert_table import UpsertTable
from lodgelens.sources.workspace import Warehouse
from lodgelens.star.measures import MEASURES, listing_measures
from lodgelens.star.views import MarketViews
from lodgelens.updates.calendar import CalendarStore
from lodgelens.updates.history import ListingHistory, initial_versions, scraped_versions
from lodgelens.updates.ledger import booking_ledger
from lodgelens.updates.listings import ListingStore
from lodgelens.updates.star import LiveStar, neighbourhood_snapshot
from tests.support import (
    assert_rows,
    run_reference_sql,
    corrupt_parquet_files,
    make_input_table,
    nights,
    physical_plan,
)

SCHEMA = "key int, version int, value string"
NEWEST_FIRST_FILTERS = [
    "scraped_at >= '2023-12-29'",
    "scraped_at < '2023-12-29'",
    "true",
]


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(
        spark, str(tmp_path / "table"), keys=["key"], version=["version"]
    )


def test_upsert_replaces_all_rows_for_key_with_latest_version(spark, table):
    rng = random.Random(5)
    base = [(key % 300, None, f"base {rng.random()}") for key in range(600)]
    updates = [
        (rng.randrange(280, 320), version, rng.choice([None, "new"]))
        for version in range(80)
    ]
    table.replace(create_small_df(spark, base, SCHEMA))
    for batch in (updates[40:], updates[:50], updates[70:]):
        table.upsert(create_small_df(spark, batch, SCHEMA))

    latest_by_key = {row[0]: row for row in updates}
    expected = [row for row in base if row[0] not in latest_by_key] + list(
        latest_by_key.values()
    )
    assert_rows(table.read(), expected)

    table.compact()
    assert "Join" not in physical_plan(table.read())
    table.upsert(create_small_df(spark, updates[:10], SCHEMA))
    assert_rows(table.read(), expected)


def test_upsert_compacts_when_changes_exceed_snapshot_size(spark, table):
    table.upsert(create_small_df(spark, [], SCHEMA))
    table.upsert(create_small_df(spark, [(1, 1, "a")], SCHEMA))
    assert "Join" not in physical_plan(table.read())
    assert_rows(table.read(), [(1, 1, "a")])


def test_failed_replace_leaves_table_unchanged(spark, table):
    for value in ("older", "current"):
        table.replace(create_small_df(spark, [(1, 1, value)], SCHEMA))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            table.read().withColumn("value", F.raise_error("stopped").cast("string"))
        )
    assert_rows(table.read(), [(1, 1, "current")])


def test_replace_discards_old_changes_under_dynamic_partition_overwrite(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = UpsertTable(session, str(tmp_path), keys=["key"], version=["version"])
    base = [(key, None, f"base {key}") for key in range(500)]
    table.replace(create_small_df(session, base, SCHEMA))
    table.upsert(create_small_df(session, [(1, 1, "old change")], SCHEMA))
    for _ in range(2):
        table.replace(create_small_df(session, base, SCHEMA))
    assert_rows(table.read(), base)


def test_unversioned_snapshot_is_scanned_once_and_compaction_preserves_versions(
    spark, table
):
    unchanged = [(key // 2, None, f"base {key}") for key in range(6, 2000)]
    table.replace_unversioned(
        create_small_df(
            spark, [(key, None, "old") for key in (None, 1, 1, 2)] + unchanged, SCHEMA
        )
    )
    latest = [(None, 5, "new"), (1, 5, None), (2, None, "new")]
    for batch in ([], latest * 2, [(1, 4, "late")]):
        table.upsert(create_small_df(spark, batch, SCHEMA))
    assert physical_plan(table.read()).count("FileScan") == 1
    assert_rows(table.read(), latest + unchanged)

    # The second compaction writes to the directory that held the unversioned snapshot.
    for _ in range(2):
        table.compact()
        table.upsert(
            create_small_df(spark, [(None, 4, "late"), (1, 4, "late")], SCHEMA)
        )
        assert_rows(table.read(), latest + unchanged)


def test_read_before_first_write_raises_missing_input_error(table):
    with pytest.raises(MissingInputError):
        table.read()


def test_listing_merge_handles_late_and_duplicate_scrapes(spark, odd_data, workspace):
    market = MarketViews(spark, odd_data)
    store = ListingStore(workspace.current)
    store.load(market.raw("listings"))
    for predicate in NEWEST_FIRST_FILTERS:
        merged_df = store.merge(market.raw("listing_updates").filter(predicate))
    assert_rows(merged_df, run_reference_sql(odd_data, "upsert_listings").fetchall())


def test_calendar_merge_handles_late_and_duplicate_updates(spark, odd_data, workspace):
    market = MarketViews(spark, odd_data)
    store = CalendarStore(workspace.current)
    listings = market.listings()
    store.load(market.calendar(), listings)
    for predicate in NEWEST_FIRST_FILTERS:
        measures = store.merge(
            market.raw("calendar_updates").filter(predicate), listings
        )
    assert_rows(
        measures, run_reference_sql(odd_data, "merge_calendar_updates").fetchall()
    )


def test_rerun_completes_merge_interrupted_between_table_writes(
    spark, odd_data, workspace, monkeypatch
):
    market = MarketViews(spark, odd_data)
    listings = market.listings()
    updates = market.raw("calendar_updates")
    CalendarStore(workspace.current).load(market.calendar(), listings)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            "lodgelens.updates.calendar.listing_measures",
            Mock(side_effect=KeyboardInterrupt),
        )
        CalendarStore(workspace.current).merge(updates, listings)
    measures = CalendarStore(workspace.current).merge(updates, listings)
    assert_rows(
        measures, run_reference_sql(odd_data, "merge_calendar_updates").fetchall()
    )


def test_merge_prunes_partitions_and_updates_only_affected_listings(
    spark, odd_data, workspace, monkeypatch
):
    market = MarketViews(spark, odd_data)
    store = CalendarStore(workspace.current)
    store.load(market.calendar(), market.listings())
    before = store.measures().orderBy("listing_id").first()
    key_df = create_small_df(spark, [(before.listing_id,)], "listing_id long")
    bucket = key_df.selectExpr(store.calendar.partitioning.expression).first()[0]
    assert (
        corrupt_parquet_files(workspace.current.path, spare=[f"bucket={bucket}"]) > 20
    )

    measures_spy = Mock(wraps=listing_measures)
    monkeypatch.setattr("lodgelens.updates.calendar.listing_measures", measures_spy)
    booking = {
        "update_id": 1,
        "scraped_at": day(1),
        "listing_id": before.listing_id,
        "date": "2030-01-01",
    }
    store.merge(
        make_input_table(spark, "calendar_updates", [booking]), market.listings()
    )

    assert [
        {row.listing_id for row in df.collect()} for df in measures_spy.call_args.args
    ] == [{before.listing_id}] * 2
    plan = physical_plan(listing_measures(*measures_spy.call_args.args))
    aggregate_subplan = re.split(r"partial_sum\(.*available", plan)[1]
    assert re.search(
        rf"LeftSemi.*PartitionFilters: \[[^]]*bucket#\w+ = {bucket}\b",
        aggregate_subplan,
        re.DOTALL,
    )
    (changes_dir,) = Path(workspace.current.location("listing_measures")).glob(
        "*/layer=changes"
    )
    (after,) = spark.read.parquet(str(changes_dir)).collect()
    assert (
        after.occupied_days - before.occupied_days
        == after.total_days - before.total_days
        > 0
    )


def day(day_num):
    return datetime(2024, 1, day_num)


def make_scrapes(spark, *rows):
    """Build listing updates from (listing ID, day, price string) tuples, with sequential update IDs from 1."""
    records = (
        {"id": listing_id, "scraped_at": day(day_num), "price": price}
        for listing_id, day_num, price in rows
    )
    return make_input_table(
        spark,
        "listing_updates",
        (row | {"update_id": i} for i, row in enumerate(records, 1)),
    )


@pytest.fixture
def export(spark):
    prices = [(1, "100"), (1, "100"), (1, "150"), (2, "70"), (3, "free")]
    return make_input_table(
        spark,
        "listings",
        ({"id": listing_id, "price": price} for listing_id, price in prices),
    )


def test_history_extends_closes_and_reopens_validity_periods_with_late_scrapes(
    spark, workspace, export
):
    updates = make_scrapes(
        spark,
        (1, 2, "100"),
        (1, 8, "100"),
        (1, 9, "100"),
        (3, 3, "60"),
        (1, 5, "120"),
        (1, 5, "0"),
    )
    history = ListingHistory(workspace.current)
    history.load(export)
    for predicate in ("update_id <= 4", "update_id = 6", "true"):
        periods = history.merge(updates.filter(predicate))
    expected = [
        (1, 100, None, day(5), None),
        (1, 150, None, day(2), None),
        (1, 100, day(8), None, 2),
    ]
    expected += [(2, 70, None, None, None), (3, 60, day(3), None, 4)]
    assert_rows(
        periods.select(
            "listing_id", "listing_price", "valid_from", "valid_to", "update_id"
        ),
        expected,
    )
    for day_num, prices in {
        1: [70, 100, 150],
        2: [70, 100],
        5: [60, 70],
        8: [60, 70, 100],
    }.items():
        assert (
            sorted(row.listing_price for row in history.as_of(day(day_num)).collect())
            == prices
        )


def test_ledger_uses_price_as_of_booking_and_reverses_it_on_cancellation(spark, export):
    scrapes_df = make_scrapes(spark, (1, 3, "80"), (1, 5, "0"), (1, 7, "90"))
    versions = initial_versions(export).unionByName(scraped_versions(scrapes_df))
    calendar = clean_calendar(
        nights(
            spark, (1, "2024-01-06", "t"), (1, "2024-1-6", None), (2, "2024-01-06", "t")
        )
    )
    changes = [
        (1, 1, "f"),
        (1, 3, "t"),
        (1, 3, "f"),
        (1, 5, "t"),
        (1, 6, "T"),
        (1, 8, "t"),
    ]
    changes += [(2, 1, "t"), (2, 2, "f"), (9, 2, "f")]
    updates = [
        {
            "update_id": i,
            "listing_id": listing_id,
            "scraped_at": day(day_num),
            "date": "2024-01-06",
            "available": flag,
        }
        for i, (listing_id, day_num, flag) in enumerate(changes)
    ]
    ledger = booking_ledger(
        calendar, make_input_table(spark, "calendar_updates", updates * 2), versions
    )
    expected = [
        (1, 1, "cancelled", 3, -150),
        (2, 1, "booked", 3, 80),
        (3, 1, "cancelled", 1, -80),
    ]
    expected += [(4, 1, "booked", 0, None), (5, 1, "cancelled", -2, None)]
    expected += [(7, 2, "booked", 4, 70), (8, 9, "booked", 4, None)]
    assert_rows(ledger, [(*row[:2], date(2024, 1, 6), *row[2:]) for row in expected])


def test_star_refresh_handles_late_and_duplicate_updates_after_interruption(
    spark, odd_data, workspace, monkeypatch
):
    market = MarketViews(spark, odd_data)
    original_write = Warehouse.write

    def refresh(predicate):
        LiveStar(workspace).refresh(
            *(
                market.raw(name).filter(predicate)
                for name in ("listing_updates", "calendar_updates")
            )
        )

    def interrupt_on_dim_listings(warehouse, name, df):
        return (
            Mock(side_effect=KeyboardInterrupt)()
            if name == "dim_listings"
            else original_write(warehouse, name, df)
        )

    LiveStar(workspace).load(market.raw("listings"), market.raw("calendar_days"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "write", interrupt_on_dim_listings)
        refresh(NEWEST_FIRST_FILTERS[0])
    for predicate in NEWEST_FIRST_FILTERS[:2]:
        refresh(predicate)

    snapshots = run_reference_sql(odd_data, "refresh_star_schema").fetchall()
    assert_rows(
        neighbourhood_snapshot(workspace.star),
        [row[1:] for row in snapshots if row[0] == "after"],
    )
    listings = workspace.star.read("dim_listings").drop(*MEASURES)
    assert_rows(
        listings,
        [row[:-2] for row in run_reference_sql(odd_data, "upsert_listings").fetchall()],
    )


@pytest.mark.parametrize(
    ("booked", "reads_old_fact"),
    [(200, False), (2, True)],
    ids=["all over", "two listings"],
)
def test_refresh_reuses_fact_table_only_when_few_listings_change(
    spark, workspace, monkeypatch, booked, reads_old_fact
):
    star = LiveStar(workspace)
    ids = [0, *range(300)]
    dates = [day(day_num).date() for day_num in range(1, 4)]
    calendar = nights(
        spark,
        *(
            (key, night and str(night), "t")
            for key in range(310)
            for night in (*dates, None)
        ),
    )
    star.load(
        make_input_table(spark, "listings", ({"id": key} for key in ids)),
        calendar.repartition(3),
    )
    booking = {"scraped_at": day(1), "date": str(dates[0])}
    bookings = [
        booking | {"update_id": key, "listing_id": key} for key in range(booked)
    ]
    old_files = set(workspace.star.read("fact_calendar").inputFiles())
    write_spy = Mock(wraps=workspace.star.write_all)
    monkeypatch.setattr(Warehouse, "write_all", write_spy)
    star.refresh(
        make_scrapes(spark, (1, 1, "80")),
        make_input_table(spark, "calendar_updates", bookings * 2),
    )

    assert (
        bool(old_files & set(write_spy.call_args.args[0]["fact_calendar"].inputFiles()))
        == reads_old_fact
    )
    expected = [
        (key, night, 80 if key == 1 else 100, int(key < booked and night == dates[0]))
        for key in ids
        for night in (*dates, None)
    ]
    assert_rows(
        workspace.star.read("fact_calendar").select(
            "listing_id", "date", "price", "occupied"
        ),
        expected,
    )
