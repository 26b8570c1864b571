"""Land fetched files in the raw directory.

A feed delivers many small files. Writing them individually would overload the file system and slow down
directory listings, so files with the same kind and header are compacted into larger files called packs.
A pack is a regular CSV file with a header. Each record is preserved verbatim, prefixed with a field
that holds its source file name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.joins import join_group_summary, lookup_join
from lodgelens.sources.csv_files import ORIGIN_FIELD
from lodgelens.sources.scratch import checkpointed
from lodgelens.sources.workspace import Workspace

TARGET_PACK_BYTES = 128 * 2**20
# Each pack is read by a single task, so split smaller batches into up to this many packs for parallelism.
TARGET_PACK_COUNT = 64
MIN_PACK_BYTES = 4 * 2**20
_PARTITION_COLUMNS = ("kind", "layout", "pack")

# A record ends at the next unquoted line break. A quote only opens a quoted field at the start of that field.
_QUOTED_FIELD_PATTERN = r'(?<![^,\r\n])"(?:[^"]++|"")*+"'
_CSV_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN}|")++'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def classify_attempts(
    deliveries_df: DataFrame, existing_files_df: DataFrame | None = None
) -> DataFrame:
    """Add `content_bytes`, `records` and `outcome` to each fetch attempt, and drop its `content`.

    A file's first non-empty attempt is marked `loaded`, earlier attempts `failed` and later ones `skipped`.
    All attempts for a `file_name` already in `existing_files_df` are marked `skipped`.
    """
    size_columns = {
        "content_bytes": F.zeroifnull(F.octet_length("content")).cast("bigint"),
        "records": F.greatest(
            F.size(_split_records(F.col("content"))) - 1, F.lit(0)
        ).cast("bigint"),
    }
    # Checkpoint only the metadata needed below, so the file contents are scanned once.
    attempts_df = checkpointed(deliveries_df.withColumns(size_columns).drop("content"))
    candidates_df = attempts_df.filter("content_bytes > 0").selectExpr(
        "file_name", "delivery_id", "false AS held"
    )
    if existing_files_df is not None:
        redelivered_df = lookup_join(
            existing_files_df,
            attempts_df.select("file_name").distinct(),
            ["file_name"],
            "left_semi",
        )
        candidates_df = candidates_df.unionByName(
            redelivered_df.selectExpr("file_name", "true AS held"),
            allowMissingColumns=True,
        )
    first_delivery_df = candidates_df.groupBy("file_name").agg(
        F.min("delivery_id").alias("first_id"), F.bool_or("held").alias("held")
    )
    outcome_sql = """
        CASE WHEN held OR delivery_id > first_id THEN 'skipped'
             WHEN delivery_id = first_id THEN 'loaded'
             ELSE 'failed' END"""
    joined_df = join_group_summary(
        attempts_df, first_delivery_df, ["file_name"], "left"
    )
    return joined_df.select(*attempts_df.columns, F.expr(outcome_sql).alias("outcome"))


def land_files(
    deliveries_df: DataFrame,
    attempts_df: DataFrame,
    raw_dir: str,
    batch_id: int = 0,
    pack_bytes: int = TARGET_PACK_BYTES,
) -> None:
    """Write the deliveries marked as loaded in `attempts_df` to `raw_dir/kind=<kind>`.

    Rerunning the same `batch_id` overwrites only that batch's packs.
    """
    loaded_df = attempts_df.filter("outcome = 'loaded'")
    file_count, total_bytes = loaded_df.agg(
        F.count("*"), F.zeroifnull(F.sum("content_bytes"))
    ).first()
    files_df = lookup_join(
        deliveries_df,
        loaded_df.select("delivery_id"),
        ["delivery_id"],
        "left_semi",
        lookup_rows=file_count,
    )
    # The pack count depends only on the batch, so a replay overwrites exactly the same partitions.
    pack_count = max(
        1,
        math.ceil(total_bytes / pack_bytes),
        min(TARGET_PACK_COUNT, total_bytes // MIN_PACK_BYTES),
    )
    packs_df = _pack_files(files_df, batch_id, pack_count)
    # Disable maxRecordsPerFile, since a second file in the same partition would have no header.
    writer = packs_df.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=0
    )
    writer.mode("overwrite").partitionBy(*_PARTITION_COLUMNS).text(raw_dir)


def build_landed_workspace(deliveries_df: DataFrame) -> Workspace:
    """Create a scratch workspace and land the first successful delivery of every file in the feed."""
    workspace = Workspace.scratch(deliveries_df.sparkSession)
    land_files(
        deliveries_df, checkpointed(classify_attempts(deliveries_df)), workspace.raw
    )
    return workspace


def summarise_attempts(attempts_df: DataFrame) -> DataFrame:
    """Return one row per file with the loaded delivery's id and size, and its total, failed and skipped attempts."""
    return attempts_df.groupBy("file_name").agg(
        F.expr("min_by(kind, delivery_id) AS kind"),
        F.expr(
            "min(delivery_id) FILTER (WHERE outcome = 'loaded') AS loaded_delivery_id"
        ),
        F.expr("count(*) AS attempts"),
        F.expr("count_if(outcome = 'failed') AS failed"),
        F.expr("count_if(outcome = 'skipped') AS skipped"),
        F.expr("sum(IF(outcome = 'loaded', content_bytes, 0)) AS content_bytes"),
        F.expr("sum(IF(outcome = 'loaded', records, 0)) AS records"),
    )


def _split_records(content: Column) -> Column:
    return F.regexp_extract_all(
        F.ltrim(content, F.lit(_BYTE_ORDER_MARK)), F.lit(_CSV_RECORD_PATTERN), 0
    )


def _pack_files(files_df: DataFrame, batch_id: int, packs_per_layout: int) -> DataFrame:
    """Return one text row per source file, with the CSV header prepended to the first row of each pack."""
    origin = F.concat(
        F.lit('"'), F.replace("file_name", F.lit('"'), F.lit('""')), F.lit('",')
    )
    lines_df = files_df.select(
        "kind",
        "file_name",
        origin.alias("origin"),
        _split_records(F.col("content")).alias("lines"),
    )
    bucketed_df = lines_df.selectExpr(
        "kind",
        "md5(get(lines, 0)) AS layout",
        f"concat_ws('-', {batch_id}, pmod(xxhash64(file_name), {packs_per_layout})) AS pack",
        "file_name",
        "get(lines, 0) AS header",
        r"array_join(transform(slice(lines, 2, size(lines)), line -> origin || line), '\n') AS body",
    )
    is_first_in_pack = (
        F.row_number().over(
            Window.partitionBy(*_PARTITION_COLUMNS).orderBy("file_name")
        )
        == 1
    )
    header_line = F.when(
        is_first_in_pack, F.concat(F.lit(f"{ORIGIN_FIELD},"), "header", F.lit("\n"))
    )
    return bucketed_df.select(
        *_PARTITION_COLUMNS, F.concat_ws("", header_line, "body").alias("text")
    )
