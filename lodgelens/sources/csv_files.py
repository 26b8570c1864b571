"""Read plain or gzipped CSV files whose headers differ in column order and extra columns.

Spark binds CSV fields by position, so one scan over mixed files would silently swap columns. The
files are therefore grouped by layout, and each layout gets its own native scan.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.parsing import parse_decimal, parse_integer
from lodgelens.operators.combining import union_all
from lodgelens.session import map_concurrently
from lodgelens.sources.files import escape_glob, read_first_line
from lodgelens.sources.schemas import to_ddl
from lodgelens.sources.tables import create_small_df

# Missing-value markers written by spreadsheets, databases and pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

FILE_NAME = "file_name"
# In a file that combines records from several files, this field holds each record's source file name.
ORIGIN_FIELD = "_origin_file"


@dataclass(frozen=True)
class CsvFormat:
    """Schema and parsing options for one type of export. All `columns` are required unless listed in `optional`.

    Set `line_breaks` to False only if no field ever contains a line break.
    """

    columns: Mapping[str, str]
    optional: Sequence[str] = ()
    missing_markers: Sequence[str] = MISSING_MARKERS
    line_breaks: bool = True

    @property
    def required(self) -> list[str]:
        """The columns that every header must contain."""
        return [name for name in self.columns if name not in self.optional]


@dataclass(frozen=True)
class Layout:
    """Files or directories that share a header. Only files without multiline quoted fields may be `splittable`."""

    header: str
    paths: Sequence[str]
    splittable: bool = False


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    csv_format: CsvFormat,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Recursively read all CSV files in `paths`, regardless of layout. See `read_layouts` for the output schema."""
    return read_layouts(
        spark,
        discover_layouts(spark, paths, csv_format),
        csv_format,
        keep_extra_columns,
    )


def discover_layouts(
    spark: SparkSession, paths: Sequence[str], csv_format: CsvFormat
) -> list[Layout]:
    """Group files by layout. Like a file listing, this collects one row per file to the driver.

    Only the first line of each file is read, unless the format allows multiline fields. In that case a full scan
    is needed to find the files that have none and can be split across tasks.
    """
    if csv_format.line_breaks:
        file_metadata = _scan_for_layouts(spark, paths, csv_format)
    else:
        uris = spark.read.text(list(paths), recursiveFileLookup=True).inputFiles()
        headers = map_concurrently(
            spark, lambda uri: read_first_line(spark, unquote(uri)), uris
        )
        file_metadata = [
            (uri, header, True)
            for uri, header in zip(uris, headers, strict=True)
            if header
        ]
    paths_by_layout = defaultdict(list)
    for uri, header, splittable in sorted(file_metadata):
        paths_by_layout[header, splittable].append(escape_glob(unquote(uri)))
    return [
        Layout(header, file_paths, splittable)
        for (header, splittable), file_paths in paths_by_layout.items()
    ]


def infer_uniform_layout(spark: SparkSession, path: str) -> Layout | None:
    """Infer a directory's layout from its first non-empty line, or return None if there is none.

    All files in the directory must have the same layout.
    """
    header_row = (
        spark.read.text(path, recursiveFileLookup=True).where("value != ''").first()
    )
    return Layout(header_row.value, [path]) if header_row else None


def read_layouts(
    spark: SparkSession,
    layouts: Sequence[Layout],
    csv_format: CsvFormat,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Read all layouts into one DataFrame with `file_name` and the declared columns, matched by name.

    Missing-value markers and unparseable numbers become null; other strings are left unchanged.
    """
    column_types = {FILE_NAME: "string", **csv_format.columns}
    empty_df = create_small_df(spark, [], to_ddl(dict.fromkeys(column_types, "string")))
    raw_df = union_all(
        [empty_df, *(_scan(spark, layout, csv_format) for layout in layouts)]
    )
    parsed_columns = [
        _parse_column(
            name, column_types.get(name, "string"), csv_format.missing_markers
        )
        for name in raw_df.columns
        if name != FILE_NAME and (keep_extra_columns or name in column_types)
    ]
    return raw_df.select(FILE_NAME, *parsed_columns)


def _scan_for_layouts(
    spark: SparkSession, paths: Sequence[str], csv_format: CsvFormat
) -> list[tuple[str, str, bool]]:
    """Return each file's URI, its header and whether all of its lines have balanced quotes."""
    header_marker = max(csv_format.required, key=len)
    # Blank out lines that cannot be a header so that partial aggregation collapses them per file before the shuffle.
    lines_df = (
        spark.read.text(list(paths), recursiveFileLookup=True)
        .where("value != ''")
        .select(
            "_metadata.file_path",
            F.when(F.col("value").contains(header_marker), F.col("value"))
            .otherwise("")
            .alias("line"),
            F.expr(
                "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS position"
            ),
            F.expr(
                """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 0 AS quotes_closed"""
            ),
        )
    )
    file_metadata_df = (
        lines_df.groupBy("file_path", "line", "quotes_closed")
        .agg(F.min("position").alias("position"))
        .groupBy("file_path")
        .agg(F.min_by("line", "position"), F.bool_and("quotes_closed"))
    )
    return file_metadata_df.collect()


def _scan(spark: SparkSession, layout: Layout, csv_format: CsvFormat) -> DataFrame:
    header = next(csv.reader([layout.header]))
    if not set(csv_format.required) <= set(header):
        raise ValueError(
            f"{layout.paths[0]} must start with a header that names {', '.join(csv_format.required)}."
        )
    column_names = _deduplicate_column_names(header)
    records_df = spark.read.csv(
        list(layout.paths),
        schema=", ".join(f"{_quote_identifier(name)} string" for name in column_names),
        header=True,
        escape='"',
        multiLine=not layout.splittable,
        recursiveFileLookup=True,
        # A non-empty nullValue keeps a quoted empty string distinct from a missing field.
        nullValue="\0",
    )
    if ORIGIN_FIELD in column_names:
        return records_df.withColumnRenamed(ORIGIN_FIELD, FILE_NAME)
    return records_df.withColumn(
        FILE_NAME, F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    )


def _parse_column(name: str, data_type: str, missing_markers: Sequence[str]) -> Column:
    quoted_name = _quote_identifier(name)
    if data_type == "string":
        markers_sql = ", ".join(map(repr, missing_markers)) or "NULL"
        return F.expr(
            f"IF({quoted_name} IN ({markers_sql}), NULL, {quoted_name}) AS {quoted_name}"
        )
    numeric_column = (
        parse_decimal(F.col(quoted_name))
        if data_type == "double"
        else parse_integer(F.col(quoted_name), data_type)
    )
    return numeric_column.alias(name)


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the column position to empty or conflicting names, comparing case-insensitively as Spark does."""
    used_names = {FILE_NAME, ""}
    column_names = []
    for position, name in enumerate(header):
        has_conflict = name.lower() in used_names or (
            name != name.lower() and name.lower() in header
        )
        column_names.append(f"{name}_{position}" if has_conflict else name)
        used_names.add(column_names[-1].lower())
    return column_names


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
