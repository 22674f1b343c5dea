"""Readers and writers for raw CSV files with headers, configured to preserve values on a round trip."""

from __future__ import annotations

from collections.abc import Sequence
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from pricetide.sources.folders import Folder
from pricetide.sources.inputs import get_batch_limit_options
from pricetide.sources.specs import TableSpec

# RFC 4180 quoting without trimming. An explicit line separator preserves carriage returns inside values, and
# setting charToEscapeQuoteEscaping prevents the CSV parser from defaulting it to NUL.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timeZone": "UTC",
}
# Unvalidated files are read as strings. Their line endings vary, so omit lineSep to let the reader detect them.
_CORRUPT_RECORD_COLUMN = "_unsplit"
_RAW_READ_OPTIONS = {
    name: value for name, value in _CSV_OPTIONS.items() if name != "lineSep"
} | {
    "multiLine": "true",
    "enforceSchema": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Set every special character to one that never occurs in a line, so lines are written verbatim.
_VERBATIM_OPTIONS = _CSV_OPTIONS | {
    "sep": "\r",
    "quote": "\r",
    "comment": "\r",
    "escape": "\r",
    "charToEscapeQuoteEscaping": "\r",
}
_LANDING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

# Values may contain line breaks, so files are not splittable; keep each small enough for a single task.
ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, spec: TableSpec, export_dir: str) -> None:
    """Write the spec's columns to a folder named after the table, overwriting any previous export.

    Raises FileExistsError without modifying the folder if it has non-hidden entries other than CSV part files.
    """
    path = f"{export_dir}/{spec.name}"
    unexpected_entries = [
        name
        for name in Folder(rows.sparkSession, path).names()
        if not fnmatch(name, "part-*.csv")
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected_entries[0]}"
        )
    writer = rows.select(spec.columns).write.mode("overwrite")
    writer.options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, spec: TableSpec, export_dir: str) -> DataFrame:
    """Read an exported table with its declared schema, since inference would turn the ID `07` into 7.

    Empty strings are read as null. The read fails on a header mismatch or a value of the wrong type.
    """
    reader = spark.read.schema(spec.schema).options(**_CSV_OPTIONS)
    return reader.csv(
        f"{export_dir}/{spec.name}",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def with_file_position(rows: DataFrame) -> DataFrame:
    """Add `place`, a sort key that orders rows by file path and then by position in the file."""
    metadata = col("_metadata")
    file_position = struct(
        metadata["file_path"],
        metadata["file_block_start"],
        monotonically_increasing_id(),
    )
    return rows.withColumn("place", file_position)


def read_lines(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read unvalidated CSV files as `line` and `place` (file position), dropping quoted and unquoted headers."""
    lines_df = with_file_position(spark.read.text(path)).withColumnRenamed(
        "value", "line"
    )
    return lines_df.filter(replace("line", lit('"')) != ",".join(spec.columns))


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField(name, StringType())
            for name in [*column_names, _CORRUPT_RECORD_COLUMN]
        ]
    )


def _columns_with_corrupt_fallback(column_names: Sequence[str]) -> list[Column]:
    first_name, *other_names = column_names
    parsed_columns = [
        when(col(_CORRUPT_RECORD_COLUMN).isNull(), col(name)).alias(name)
        for name in other_names
    ]
    return [
        coalesce(_CORRUPT_RECORD_COLUMN, first_name).alias(first_name),
        *parsed_columns,
    ]


def read_fields(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read unvalidated CSV files as string columns plus `place` (file position). Fails on a header mismatch.

    A record with the wrong number of fields has its raw text in the first column and null in the others.
    """
    records_df = with_file_position(
        spark.read.schema(_build_string_schema(spec.columns))
        .options(**_RAW_READ_OPTIONS)
        .csv(path)
    )
    return records_df.select(*_columns_with_corrupt_fallback(spec.columns), "place")


def read_by_header(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the shared header's column names and each record's `values`, `place` and, if malformed, `unsplit` text."""
    column_names = spark.read.options(**_RAW_READ_OPTIONS).csv(path).columns
    records_df = with_file_position(
        spark.read.schema(_build_string_schema(column_names))
        .options(**_RAW_READ_OPTIONS)
        .csv(path)
    )
    positional_names = [f"field_{index}" for index in range(len(column_names))]
    records_df = records_df.toDF(*positional_names, "unsplit", "place")
    return column_names, records_df.select(
        array(*positional_names).alias("values"), "unsplit", "place"
    )


def _write_landing_files(rows: DataFrame, landing_dir: str, **options) -> None:
    writer = (
        rows.hint("rebalance", "delivered")
        .write.mode("append")
        .partitionBy("delivered")
    )
    writer.options(**options, maxRecordsPerFile=ROWS_PER_FILE).csv(landing_dir)


def land_records(rows: DataFrame, landing_dir: str) -> None:
    """Append rows to a landing folder as CSV files, partitioned by load date."""
    _write_landing_files(
        rows.withColumn("delivered", col("load_date")),
        landing_dir,
        **_CSV_OPTIONS,
        quoteAll="true",
    )


def land_lines(
    rows: DataFrame, line_column: str, spec: TableSpec, landing_dir: str
) -> None:
    """Append raw CSV lines to a landing folder with the spec's header. Lines must not contain line breaks."""
    header = ",".join(spec.columns)
    _write_landing_files(
        rows.select(
            col(line_column).alias(header), col("load_date").alias("delivered")
        ),
        landing_dir,
        **_VERBATIM_OPTIONS,
    )


def stream_lines(
    spark: SparkSession,
    landing_dir: str,
    line_column: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw lines, including headers, as `line_column` from `.csv` files anywhere under `landing_dir`."""
    reader = spark.readStream.options(
        **_LANDING_OPTIONS, **get_batch_limit_options(spark, files_per_batch)
    )
    return reader.text(Folder(spark, landing_dir).create().path).toDF(line_column)


def stream_fields(
    spark: SparkSession,
    landing_dir: str,
    column_names: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records from `.csv` files anywhere under `landing_dir`, parsed as in `read_fields`."""
    reader = spark.readStream.schema(_build_string_schema(column_names)).options(
        **_RAW_READ_OPTIONS, **_LANDING_OPTIONS
    )
    records_df = reader.options(**get_batch_limit_options(spark, files_per_batch)).csv(
        Folder(spark, landing_dir).create().path
    )
    return records_df.select(*_columns_with_corrupt_fallback(column_names))
