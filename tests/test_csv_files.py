"""Tests for reading CSV exports. All file contents are synthetic and include deliberate edge cases."""

from __future__ import annotations

import gzip
import random
from dataclasses import replace

import pytest

from lodgelens.ingest.raw_folder import read_raw
from lodgelens.sources.csv_files import MISSING_MARKERS, CsvFormat, read_csv_files
from tests.odd_tables import to_csv
from tests.support import assert_rows

FORMAT = CsvFormat(
    {"listing_id": "bigint", "note": "string", "beds": "double"}, optional=["beds"]
)


def read(spark, directory, **options):
    return read_csv_files(spark, [str(directory)], FORMAT, **options)


def test_columns_are_matched_by_name_in_plain_and_gzip_files(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "a.csv").write_text(
        "listing_id,note,beds\n9007199254740993, as is ,1.5\n"
    )
    (tmp_path / "nested" / "b.csv.gz").write_bytes(
        gzip.compress(b'beds,x,note,listing_id\nnan,0,"two\nlines",2\n')
    )
    (tmp_path / "c [1] 50%+.csv").write_bytes(
        b'\xef\xbb\xbf"note",listing_id\r\n"back\\",3\r\n\r\nlast,x'
    )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("listing_id,note\n")
    expected = [
        ("a.csv", 2**53 + 1, " as is ", 1.5),
        ("b.csv.gz", 2, "two\nlines", None),
        ("c [1] 50%+.csv", 3, "back\\", None),
        ("c [1] 50%+.csv", None, "last", None),
    ]
    assert_rows(read(spark, tmp_path), expected)


def test_quoted_and_unquoted_missing_markers_are_null(spark, tmp_path):
    records = [f'1,{marker}\n1,"{marker}"\n' for marker in MISSING_MARKERS]
    (tmp_path / "a.csv").write_text(
        "".join(["listing_id,note\n", *records, "2, NA\n2,none\n"])
    )
    expected = [(1, None)] * 2 * len(MISSING_MARKERS) + [(2, " NA"), (2, "none")]
    assert_rows(read(spark, tmp_path).select("listing_id", "note"), expected)


@pytest.mark.parametrize(
    "alphabet",
    ['",\\ a#\t🏠', ['"', ",", "\\", " ", "a", "\n", "\r\n"]],
    ids=["lines", "breaks"],
)
def test_random_text_round_trips(spark, tmp_path, alphabet):
    rng = random.Random(1)
    notes = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(5000)
    ] + ["long " * 20_000]
    rows = [
        {"note": note, "listing_id": listing_id}
        for listing_id, note in enumerate(notes)
    ]
    (tmp_path / "a.csv").write_bytes(to_csv(rows[::2], ["note", "listing_id"]).encode())
    (tmp_path / "b.csv").write_bytes(
        to_csv(rows[1::2], ["listing_id", "note"]).encode()
    )
    assert_rows(read(spark, tmp_path).select("listing_id", "note"), enumerate(notes))


def test_keeps_extra_columns_with_blank_conflicting_or_special_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",Note,listing_id,note,a.b`c,file_name,note\n0,upper,1,lower,dotted,own,again\n"
    )
    assert read(spark, tmp_path, keep_extra_columns=True).first().asDict() == {
        "file_name": "a.csv",
        "listing_id": 1,
        "note": "lower",
        "beds": None,
        "_0": "0",
        "Note_1": "upper",
        "a.b`c": "dotted",
        "file_name_5": "own",
        "note_6": "again",
    }


@pytest.mark.parametrize("text", ["listing_id,beds\n1,2\n", "1,x\nlisting_id,note\n"])
def test_missing_required_header_raises(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(ValueError, match="bad.csv must start with a header"):
        read(spark, tmp_path)


@pytest.mark.parametrize(
    "last_note, is_split", [("plain", True), ("line\nbreak", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, last_note, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    notes = ["a, b"] * 2000 + [last_note]
    rows = [
        {"listing_id": listing_id, "note": note}
        for listing_id, note in enumerate(notes)
    ]
    (tmp_path / "a.csv").write_text(to_csv(rows, ["listing_id", "note"]))
    df = read(session, tmp_path).select("listing_id", "note")
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert_rows(df, enumerate(notes))


def test_headers_are_read_from_first_lines_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "a [1] 50%+.csv").write_bytes(
        b'\xef\xbb\xbf"note",listing_id\r\none,1\r\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"\nlisting_id,note\n2,two\n"))
    (tmp_path / "empty.csv").write_text("")
    df = read_csv_files(spark, [str(tmp_path)], replace(FORMAT, line_breaks=False))
    assert_rows(df.select("listing_id", "note"), [(1, "one"), (2, "two")])


def test_calendar_export_is_scanned_once(spark, tmp_path):
    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    file_size = (tmp_path / "calendar.csv").write_text(
        "date,available,listing_id\n" + "2026-06-15,t,7\n" * 400_000
    )
    bytes_before = get_bytes_read()
    assert (
        read_raw(spark, str(tmp_path), "calendar").filter("listing_id = 7").count()
        == 400_000
    )
    assert file_size <= get_bytes_read() - bytes_before < 1.3 * file_size
