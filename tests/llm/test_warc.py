"""Tests for lossless WARC round trips and interoperability with other readers and writers."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import tracemalloc
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from lodgelens.llm import queries, warc, warc_files
from lodgelens.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows

SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)


def round_trip(pages_df, output_dir, **options):
    return warc.summarise_archived_pages(
        warc.read_archives(
            warc.write_archives(
                warc.build_page_records(pages_df, **options), str(output_dir)
            )
        )
    )


def expected_summary(html_by_id: dict[int, str | None]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in html_by_id.items()}
    max_id_by_payload = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    refers_to = {
        page_id: max_id_by_payload[payload]
        for page_id, payload in payloads.items()
        if max_id_by_payload[payload] != page_id
    }
    return [
        (
            page_id,
            len(payload),
            digest(payload),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, payload in payloads.items()
    ]


@pytest.mark.usefixtures("either_join", "tiny_batches")
def test_duplicate_payloads_become_revisit_records_referring_to_max_id(spark, tmp_path):
    html_by_id = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "\r\n\r\nWARC/1.1\r\n\r\n",
                generate_text(1),
                *["hot"] * 30,
                generate_text(1),
            ]
        )
    )
    pages_df = pages(
        spark,
        [
            (page_id, "https://example.org/", html)
            for page_id, html in html_by_id.items()
        ],
    )
    pages_df = with_clashing_columns(pages_df, "payload")
    result_df = round_trip(pages_df, tmp_path / "a folder", chunk_bytes=16)
    assert_rows(
        result_df.filter("intact").select(*SUMMARY_COLUMNS),
        expected_summary(html_by_id),
    )


def test_handles_null_ids_duplicate_ids_invalid_urls_and_small_payloads(
    spark, tmp_path
):
    rows = [
        (None, None, "abc"),
        (1, "u", "abc"),
        (1, "u", "abc"),
        (2, "a\r\nWARC-Type: x", "ab"),
        (3, "", "ab"),
    ]
    result_df = round_trip(
        pages(spark, [*rows, (4, "v", "tied"), (4, "w", "tied")]),
        tmp_path,
        min_revisit_bytes=3,
    )
    assert_rows(
        result_df.filter("page_id = 4").select("record_type", "refers_to"),
        [("response", None), ("revisit", 4)],
    )
    expected = [
        (None, "about:blank", 1),
        (1, "u", None),
        (1, "u", None),
        (3, "about:blank", None),
    ]
    expected += [(2, "a%0D%0AWARC-Type: x", None)]
    assert_rows(
        result_df.filter("NOT page_id <=> 4").select("page_id", "url", "refers_to"),
        expected,
    )


def test_chunks_contain_payload_and_running_digest(spark, tmp_path):
    html = "é" + generate_text(1, 30_000)
    archives_df = warc.write_archives(
        warc.build_page_records(pages(spark, [(1, "u", html)])), str(tmp_path)
    )
    chunks = (
        warc.read_archives(archives_df, chunk_bytes=10_000)
        .orderBy("chunk_no")
        .collect()
    )
    payload = html.encode()
    assert b"".join(chunk.data for chunk in chunks) == payload
    end_offsets = [*range(10_000, len(payload), 10_000), len(payload)]
    expected = [
        (chunk_no, end, digest(payload[:end]), end == len(payload))
        for chunk_no, end in enumerate(end_offsets)
    ]
    assert [
        (chunk.chunk_no, chunk.bytes_so_far, chunk.digest_so_far, chunk.is_last)
        for chunk in chunks
    ] == expected


def test_each_record_is_gzip_member_in_standard_warc_format(spark, tmp_path):
    pages_df = pages(
        spark,
        [(1, "https://example.org/a", "<p>é"), (2, "https://example.org/b", "<p>é")],
    )
    records_df = warc.build_page_records(
        pages_df, captured_at=datetime(2020, 1, 2, tzinfo=timezone.utc)
    )
    warc.write_archives(records_df.coalesce(1), str(tmp_path))
    (archive,) = tmp_path.iterdir()
    remaining = archive.read_bytes()
    records_by_type = {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
            fields["WARC-Record-ID"],
        )
        assert fields["WARC-Date"] == "2020-01-02T00:00:00Z"
        assert fields["WARC-Payload-Digest"] == "sha1:" + digest("<p>é".encode())
        records_by_type[fields["WARC-Type"]], remaining = (
            fields,
            block[:-4].partition(b"\r\n\r\n")[2],
        ), decompressor.unused_data
    assert (records_by_type["response"][1], records_by_type["revisit"][1]) == (
        "<p>é".encode(),
        b"",
    )
    assert (
        records_by_type["revisit"][0]["WARC-Refers-To"]
        == records_by_type["response"][0]["WARC-Record-ID"]
    )


def test_archives_roll_over_and_can_be_rewritten_after_shuffle(spark, tmp_path):
    html_by_id = {page_id: generate_text(page_id) for page_id in range(12)}
    records_df = warc.build_page_records(
        pages(spark, [(page_id, "u", html) for page_id, html in html_by_id.items()])
    )
    archives = warc.write_archives(
        records_df, str(tmp_path / "first copy"), file_bytes=1_000
    ).collect()
    assert len(archives) > 4 and sum(archive.records for archive in archives) == 12

    chunks_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path / "first copy")), chunk_bytes=100
    )
    shuffled_df = chunks_df.repartition(3, "chunk_no")
    with pytest.raises(PySparkException, match="out of order"):
        warc.write_archives(shuffled_df, str(tmp_path / "refused"))
    assert warc.list_archives(spark, str(tmp_path / "refused")).collect() == []
    rewritten_df = warc.write_archives(
        warc.restore_record_order(shuffled_df), str(tmp_path / "second")
    )
    assert_rows(
        warc.summarise_archived_pages(warc.read_archives(rewritten_df)).select(
            *SUMMARY_COLUMNS
        ),
        expected_summary(html_by_id),
    )


def test_reads_uncompressed_third_party_archive_with_other_record_types(tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\nX-Note: three\r\ncontent-length: 5\r\n\r\n"
        b"a\r\n\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: request\r\nContent-Type: application/http\r\nContent-Length: 9\r\n\r\n"
        b"GET /\r\n\r\n\r\n\r\n"
    )
    info, request = warc_files.read_file(f"file:{tmp_path}/a.warc", 100)
    assert info["fields"] == [
        ("WARC-Type", "warcinfo"),
        ("X-Note", "one two, three"),
        ("Content-Length", "5"),
    ]
    assert info["data"] == b"a\r\n\r\n"
    assert (request["http_head"], request["data"], request["is_last"]) == (
        b"GET /\r\n\r\n",
        b"",
        True,
    )


@pytest.mark.parametrize(
    "content",
    # Synthetic archives, intentionally corrupted for this test.
    [
        gzip.compress(b"<html>"),
        gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n"),
        gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort"),
        gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nok\r\n\r\n")[:-9],
    ],
    ids=["no archive", "no length", "short record", "cut gzip"],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(ValueError, match=r"bad\.warc\.gz"):
        list(warc_files.read_file(f"file:{tmp_path}/bad.warc.gz", 100))


def test_large_record_is_copied_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "huge.warc.gz", "wb", compresslevel=1) as archive:
        archive.write(
            b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % (64 << 20)
            + bytes(64 << 20)
            + b"\r\n\r\n"
        )
    tracemalloc.start()
    chunks = warc_files.read_file(f"file:{tmp_path}/huge.warc.gz", 1 << 16)
    (output_file,) = warc_files.write_files(
        chunks, f"file:{tmp_path}/copy", file_bytes=1
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 << 20
    for _ in range(2):
        warc_files.publish_file(output_file["draft"], output_file["path"])
    digests = [
        chunk["digest_so_far"]
        for chunk in warc_files.read_file(output_file["path"], 1 << 20)
    ]
    assert len(digests) == 64 and digests[-1] == digest(bytes(64 << 20))


def test_empty_input_writes_no_files(spark, tmp_path):
    assert round_trip(pages(spark, []), tmp_path).collect() == []
    assert not list(tmp_path.iterdir())


def test_warc_round_trip_query_returns_every_page(spark, medium_data):
    html_by_id = {
        row["page_id"]: row["html"] for row in read_sample_rows(medium_data, "pages")
    }
    assert_rows(
        queries.warc_round_trip(spark, medium_data).select(*SUMMARY_COLUMNS),
        expected_summary(html_by_id),
    )
