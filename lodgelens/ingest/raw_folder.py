"""Read CSV files from the raw directory, whether landed by the ingest stage or added manually."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lodgelens.errors import MissingInputError
from lodgelens.session import map_concurrently
from lodgelens.sources import files, schemas
from lodgelens.sources.csv_files import (
    CsvFormat,
    discover_layouts,
    read_layouts,
    infer_uniform_layout,
)

logger = logging.getLogger(__name__)

FORMATS = {
    "listings": CsvFormat(
        schemas.LISTINGS,
        optional=("description", "host_response_rate", "host_acceptance_rate"),
    ),
    "calendar": CsvFormat(
        schemas.CALENDAR, optional=("price", "minimum_nights"), line_breaks=False
    ),
    "neighbourhoods": CsvFormat(schemas.NEIGHBOURHOODS, missing_markers=()),
}


def read_raw(
    spark: SparkSession, raw_dir: str, kind: str, keep_extra_columns: bool = False
) -> DataFrame:
    """Read all records of the given `kind`, each with its source `file_name`.

    The ingest stage writes them to `kind=<kind>`, partitioned by layout. Manually added exports
    can be named `<kind>.csv` or `<kind>.csv.gz`, or placed in a `<kind>` directory.
    """
    if not files.exists(spark, raw_dir):
        raise MissingInputError(
            f"No raw folder at {raw_dir}; run the ingest stage or put the CSV files there first."
        )
    uniform_layout_paths = files.glob_paths(
        spark, raw_dir, f"{{kind={kind}/layout=*,{kind}.csv.gz}}"
    )
    layouts = list(
        filter(
            None,
            map_concurrently(
                spark,
                lambda path: infer_uniform_layout(spark, path),
                uniform_layout_paths,
            ),
        )
    )
    if unknown_layout_paths := files.glob_paths(
        spark, raw_dir, f"{{{kind},{kind}.csv}}"
    ):
        layouts += discover_layouts(spark, unknown_layout_paths, FORMATS[kind])
    if not layouts:
        logger.warning("No %s files in %s", kind, raw_dir)
    return read_layouts(spark, layouts, FORMATS[kind], keep_extra_columns)


def store_neighbourhoods(lookup: DataFrame, raw_dir: str) -> None:
    """Write the district lookup table to the raw directory as CSV, overwriting any previous version."""
    lookup.write.csv(
        f"{raw_dir}/kind=neighbourhoods/layout=lookup",
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
