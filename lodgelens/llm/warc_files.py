"""Executor-side streaming I/O between WARC files (ISO 28500) and the rows of a chunked record table."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import Any, BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem, FileType

Chunk = dict[str, Any]

WARC_VERSION = "WARC/1.1"
MAX_HEADER_BYTES = 1 << 20
COMPRESSION_LEVEL = 4

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINES = (b"\r\n", b"\n")
# Abbreviations that are uppercase in standard field names.
_ABBREVIATIONS = re.compile(r"\b(Warc|Id|Ip|Uri)\b")


def write_files(
    chunks: Iterator[Chunk], path_prefix: str, file_bytes: int
) -> Iterator[dict[str, Any]]:
    """Write chunks to numbered files of about `file_bytes`, one gzip member per record, and yield file metadata.

    Until it is published, each file stays at a hidden staging path (`draft`) unique to the task attempt.
    """
    for file_index, first_file_chunk in enumerate(chunks):
        uri = f"{path_prefix}-{file_index:04d}.warc.gz"
        directory, _, filename = uri.rpartition("/")
        staging_uri = f"{directory}/.{filename}.{uuid.uuid4().hex}.open"
        record_count = 0
        file_system, path = _resolve_filesystem(staging_uri)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            for first_chunk in chain([first_file_chunk], chunks):
                _write_record(stream, first_chunk, chunks)
                record_count += 1
                if (bytes_written := stream.tell()) >= file_bytes:
                    break
        yield {
            "path": uri,
            "records": record_count,
            "bytes": bytes_written,
            "draft": staging_uri,
        }


def publish_file(staging_uri: str, uri: str) -> None:
    """Move a staged file to its final path, unless an earlier attempt already did."""
    (file_system, source), (_, target) = _resolve_filesystem(
        staging_uri
    ), _resolve_filesystem(uri)
    if file_system.get_file_info(target).type == FileType.NotFound:
        file_system.move(source, target)


def read_file(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of a plain or `.gz` archive. Raise `ValueError` with its URI if it is corrupt or truncated."""
    file_system, path = _resolve_filesystem(uri)
    with io.BufferedReader(file_system.open_input_stream(path), 1 << 16) as stream:
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line not in _BLANK_LINES:
                    raise ValueError("a record does not start with a version line")
        except (OSError, ValueError) as error:
            raise ValueError(f"{uri} is not a whole WARC file: {error}") from error


def _write_record(
    stream: BinaryIO, first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> None:
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    fields = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in first_chunk["fields"]
    )
    stream.write(
        compressor.compress(
            "\r\n".join([WARC_VERSION, *fields, "", ""]).encode()
            + first_chunk["http_head"]
        )
    )
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        stream.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise ValueError(
        f"The chunks of {first_chunk['record_id']} are incomplete or out of order."
    )


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    fields = _parse_fields(_read_header(stream, MAX_HEADER_BYTES))
    if not fields.get("Content-Length", "").isdigit():
        raise ValueError("a record has no Content-Length")
    length = int(fields["Content-Length"])
    http_head = b""
    if fields.get("Content-Type", "").startswith("application/http"):
        http_head = _read_header(stream, min(length, MAX_HEADER_BYTES))
        length -= len(http_head)

    record = {
        "record_id": fields.get("WARC-Record-ID"),
        "fields": list(fields.items()),
        "http_head": http_head,
    }
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in count():
        bytes_to_read = min(chunk_bytes, length - bytes_read)
        data = stream.read(bytes_to_read)
        if len(data) < bytes_to_read:
            raise ValueError("a record ends before its Content-Length")
        digest.update(data)
        bytes_read += bytes_to_read
        progress = {
            "bytes_so_far": bytes_read,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        yield record | progress | {
            "chunk_no": chunk_no,
            "is_last": bytes_read == length,
            "data": data,
        }
        if bytes_read == length:
            return


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, but no more than `max_bytes`."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in _BLANK_LINES:
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines, normalising name case and comma-joining repeated fields."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name = _ABBREVIATIONS.sub(lambda match: match[0].upper(), name.title())
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and path, mapping `s3a` and `s3n` to Arrow's `s3`."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))
