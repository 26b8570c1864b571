"""Read and write WARC archives as a chunked record table.

A record consists of the rows sharing a `record_id`, numbered by `chunk_no` from 0, with `is_last` marking the
final chunk. Each row holds up to one chunk of the payload in `data`, along with the record's WARC `fields` and
`http_head`. The writer and reader stream one chunk at a time, so a record may exceed executor memory. The reader
adds `bytes_so_far` and `digest_so_far`, the cumulative payload length and base32 SHA-1 at the end of each chunk.

Tasks open archives through Arrow, which supports local and mounted directories, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgelens.functions.columns import quoted_col
from lodgelens.llm.frames import LookupTable, materialize
from lodgelens.llm.warc_files import publish_file, read_file, write_files
from lodgelens.llm.workers import SUB_BATCH_BYTES, utf8_bytes
from lodgelens.sources import files

CHUNK_BYTES = 64 << 10
FILE_BYTES = 256 << 20
CHUNK_COLUMNS = ("record_id", "chunk_no", "is_last", "fields", "http_head", "data")
PAGE_ID_FIELD = "WARC-Page-ID"

# Values defined by the WARC standard for HTTP responses and identical-payload revisits.
RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_READ_SCHEMA = (
    "record_id string, chunk_no int, is_last boolean, fields map<string, string>, http_head binary, data binary, "
    "bytes_so_far long, digest_so_far string, path string"
)
_ARCHIVES_SCHEMA = "path string, records long, bytes long"
_BATCH_ROWS = 256


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build a chunked WARC record per page, with its UTF-8 HTML as the payload, dated `captured_at` (default: now).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID becomes a response,
    and its duplicates become revisit records that reference it and have no payload. All other pages are responses.

    Null HTML becomes an empty payload, and a null or empty URL becomes `about:blank`. Null IDs sort lowest.
    Ties on the highest ID are broken by a URL-dependent hash; rows identical in all three columns produce
    duplicate records. Empty input produces no records, and other columns are ignored.
    """
    captures = pages.select(
        quoted_col(page_id_col).cast("long").alias("page_id"),
        F.coalesce(
            F.nullif(quoted_col(url_col), F.lit("")), F.lit("about:blank")
        ).alias("url"),
        utf8_bytes(quoted_col(html_col)).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    captures = captures.withColumn(
        "record_id", _name_based_urn(F.to_json(F.struct("page_id", "url", "sha1")))
    )
    payload_bytes = F.octet_length("payload")
    originals = (
        captures.where(payload_bytes >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(F.struct("page_id", "record_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
    )
    captures = LookupTable.of(originals.where("pages > 1").drop("pages")).join_to(
        captures, ["sha1"], "left"
    )

    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(payload_bytes)
    records = captures.withColumn(
        "http_head",
        F.format_string(_HTTP_HEADER_TEMPLATE, payload_bytes).cast("binary"),
    ).withColumns(
        {
            "fields": _build_header_fields(
                is_revisit, stored_bytes, captured_at or datetime.now(timezone.utc)
            ),
            "last_chunk": F.greatest(
                F.ceil(stored_bytes / chunk_bytes).cast("int") - 1, F.lit(0)
            ),
        }
    )
    chunk_no = F.col("chunk_no")
    data = F.substr(
        "payload", chunk_no * chunk_bytes + 1, F.least(stored_bytes, F.lit(chunk_bytes))
    )
    return (
        records.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last_chunk")))
        .withColumns({"is_last": chunk_no == F.col("last_chunk"), "data": data})
        .select(*CHUNK_COLUMNS)
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Deduplicate, repartition and sort shuffled chunks by record, as `write_archives` requires."""
    chunk_keys = ["record_id", "chunk_no"]
    return (
        chunks.dropDuplicates(chunk_keys)
        .repartition("record_id")
        .sortWithinPartitions(*chunk_keys)
    )


def write_archives(
    chunks: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Eagerly write `chunks` to new gzip archives and return each file's `path`, `records` and `bytes`.

    `output_dir` must be on shared storage. A record's chunks must be contiguous and ordered within one partition,
    as produced by `build_page_records` and `read_archives`; otherwise the job fails. There is no shuffle, and
    empty input produces no files. Files are renamed to their final paths only after Spark has materialized the
    file list, so output from failed or duplicate task attempts is never visible.
    """
    path_prefix = (
        f"{files.qualify_path(chunks.sparkSession, output_dir)}/{uuid.uuid4().hex[:12]}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        rows = (row for sub_batch in slices for row in sub_batch.to_pylist())
        for archive in write_files(
            rows, f"{path_prefix}-{TaskContext.get().partitionId():06d}", file_bytes
        ):
            yield pa.RecordBatch.from_pylist([archive])

    def publish_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.to_pylist():
                publish_file(archive["draft"], archive["path"])
            yield batch.drop_columns("draft")

    staged_files = materialize(
        chunks.select(*CHUNK_COLUMNS).mapInArrow(
            write_partition, f"{_ARCHIVES_SCHEMA}, draft string"
        )
    )
    return materialize(staged_files.mapInArrow(publish_partition, _ARCHIVES_SCHEMA))


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` of each `.warc` and `.warc.gz` file without reading its contents."""
    archives = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return archives.select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the files listed in `path`, one per task, into a chunked record table that includes the source `path`.

    All record types are returned, and a record without a payload has a single empty chunk. HTTP transfer and
    content encodings are not decoded. A corrupt file fails the job with an error that names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(_READ_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in read_file(path, chunk_bytes):
                rows.append(chunk | {"path": path})
                buffered_bytes += len(chunk["data"])
                if buffered_bytes >= SUB_BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        archives.select("path")
        .repartitionByRange(max(1, archives.count()), "path")
        .mapInArrow(read_partition, _READ_SCHEMA)
    )


def summarise_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return the full payload size and digest of each response or revisit in the output of `read_archives`.

    Both are computed from the bytes read. A revisit uses the values of its original response, whose page ID is in
    `refers_to`. `intact` indicates whether the computed digest matches the declared one. If the original response
    is missing, all of these columns are null.
    """
    fields = F.col("fields")
    records = chunks.where(
        F.col("is_last") & fields["WARC-Type"].isin("response", "revisit")
    ).select(
        fields[PAGE_ID_FIELD].try_cast("long").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        fields["WARC-Type"].alias("record_type"),
        fields["WARC-Target-URI"].alias("url"),
        fields["WARC-Payload-Digest"].alias("declared"),
        fields["WARC-Refers-To"].alias("original"),
        "record_id",
    )
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    payload_cols = ("payload_bytes", "payload_digest")
    originals = responses.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    referenced_originals = originals.join(
        revisits.select("original").distinct(), "original", "left_semi"
    )
    resolved_revisits = LookupTable.of(referenced_originals.distinct()).join_to(
        revisits, ["original"], "left"
    )
    digest_matches = F.col("declared") == F.concat(F.lit("sha1:"), "payload_digest")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        "url",
        digest_matches.alias("intact"),
    )


def _build_header_fields(
    is_revisit: Column, stored_bytes: Column, captured_at: datetime
) -> Column:
    date = F.lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit(RESPONSE_CONTENT_TYPE),
        "Content-Length": F.octet_length("http_head").cast("long") + stored_bytes,
    }
    values = F.array(*(value.cast("string") for value in fields.values()))
    return F.map_filter(
        F.map_from_arrays(F.lit(list(fields)), values),
        lambda _, value: value.isNotNull(),
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, ten digits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _name_based_urn(name: Column) -> Column:
    """Build a deterministic version 3 UUID URN, so task retries write the same record IDs."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
