"""Tests for exactly-once ingestion of fetched files, using synthetic deliveries."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from lodgelens import MissingInputError
from lodgelens.ingest.landing import classify_attempts, land_files
from lodgelens.ingest.raw_folder import read_raw, store_neighbourhoods
from lodgelens.plans.ingest import ingest_feed
from lodgelens.sources.tables import read_table
from tests.support import (
    FileStreamSource,
    assert_rows,
    delete_last_commit,
    make_input_table,
)

HEADER = "listing_id,date,available\n"


def make_attempts(*files):
    return [
        {
            "delivery_id": delivery_id,
            "file_name": name,
            "kind": "calendar",
            "content": content,
        }
        for delivery_id, (name, content) in enumerate(files, start=1)
    ]


def land_test_files(spark, raw_dir, *files, **options):
    deliveries = make_input_table(spark, "feed_files", make_attempts(*files))
    land_files(deliveries, classify_attempts(deliveries), raw_dir, **options)


def test_files_load_exactly_once_across_batches_crashes_and_reruns(
    spark, tmp_path, workspace
):
    first_csv = HEADER + "1,x,t\n1,x,t\n"
    late_csv = 'available,date,listing_id\n"é\n",x,2'
    attempts = make_attempts(
        ("a.csv", first_csv),
        ("b.csv", None),
        ("a.csv", HEADER + "9,changed,t\n"),
        ("b.csv", ""),
        ("b.csv", late_csv),
        ("a.csv", None),
        ("c.csv", None),
    )
    source = FileStreamSource(spark, tmp_path, "feed_files")
    source.deliver(attempts[:2], attempts[2:5])
    ingest_feed(workspace, source.stream())
    delete_last_commit(workspace.ingest_checkpoint)
    source.deliver(attempts[5:])

    for _ in range(2):
        assert_rows(
            ingest_feed(workspace, source.stream()),
            [
                ("a.csv", "calendar", 1, 3, 0, 2, len(first_csv), 2),
                ("b.csv", "calendar", 5, 3, 2, 0, len(late_csv.encode()), 1),
                ("c.csv", "calendar", None, 1, 1, 0, 0, 0),
            ],
        )
        raw_df = read_raw(spark, workspace.raw, "calendar").select(
            "file_name", "listing_id", "available"
        )
        assert_rows(raw_df, [("a.csv", 1, "t"), ("a.csv", 1, "t"), ("b.csv", 2, "é\n")])


def test_small_files_are_compacted_into_standard_csv_files(spark, workspace):
    files = [
        (f"../{listing_id}.csv", f"{HEADER}{listing_id},x,t\n")
        for listing_id in range(100, 300)
    ]
    land_test_files(spark, workspace.raw, *files, pack_bytes=50 * len(files[0][1]))
    part_files = list(Path(workspace.raw).rglob("part-*"))
    assert len(part_files) == 4
    records = [
        record
        for path in part_files
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    assert sorted(int(record["listing_id"]) for record in records) == list(
        range(100, 300)
    )


def test_landing_handles_crlf_blank_lines_and_header_only_files(spark, workspace):
    windows_csv = '\N{BYTE ORDER MARK}listing_id,date,available\r\n1,5" nail,t\r\n\r\n2,"a\r\nb",f\r\n'
    long_field = 'a"' * 50_000
    long_csv = HEADER + '3,"' + long_field.replace('"', '""') + '",t'
    land_test_files(
        spark,
        workspace.raw,
        ("a", HEADER),
        ("blank", "\n\n"),
        ("long", long_csv),
        ("windows", windows_csv),
    )
    raw_df = read_raw(spark, workspace.raw, "calendar").select(
        "listing_id", "date", "available"
    )
    assert_rows(raw_df, [(1, '5" nail', "t"), (2, "a\r\nb", "f"), (3, long_field, "t")])


def test_landed_and_manually_added_files_are_read_together(spark, workspace):
    land_test_files(spark, workspace.raw, ("landed.csv", HEADER + "1,x,t\n"))
    Path(workspace.raw, "calendar.csv").write_text(HEADER + "2,x,t\n")
    raw_df = read_raw(spark, workspace.raw, "calendar").select(
        "file_name", "listing_id"
    )
    assert_rows(raw_df, [("landed.csv", 1), ("calendar.csv", 2)])


def test_neighbourhood_lookup_round_trips(spark, odd_data, workspace):
    lookup_df = read_table(spark, odd_data, "neighbourhoods")
    store_neighbourhoods(lookup_df.repartition(2), workspace.raw)
    assert_rows(
        read_raw(spark, workspace.raw, "neighbourhoods").drop("file_name"),
        lookup_df.collect(),
    )


def test_missing_raw_directory_raises(spark, workspace):
    with pytest.raises(MissingInputError, match="ingest stage"):
        read_raw(spark, workspace.raw, "listings")
