"""Schema-driven loading of CSV or JSON records into any declared table, validated only against its spec.

Fields map to columns by exact name, without trimming, and extra fields are dropped. An absent, null or empty
field counts as missing. A record is invalid if it is malformed, is missing a required column, or has a value
that cannot be parsed as its column's type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    map_from_arrays,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from pricetide.functions.binding import bind, with_columns_once
from pricetide.functions.csv_text import split_csv_line
from pricetide.functions.json_text import parse_json_members, string_value
from pricetide.operators.ordered import with_row_number
from pricetide.plans.feeds import Feed, is_missing, filter_records
from pricetide.session import run_concurrently
from pricetide.sources import csv_files
from pricetide.sources.local import array_literal
from pricetide.sources.scratch import passing_stages, stage
from pricetide.sources.specs import FIELD_TYPES, FieldSpec, TableSpec
from pricetide.sources.versioned import VersionedTable
from pricetide.sources.warehouse import RECORD_ID, Warehouse

CELL_SCHEMA = (
    "dataset_name string, table_name string, record_id bigint, column_name string, "
    "string_value string, integer_value bigint, float_value double, timestamp_value timestamp"
)


@dataclass(frozen=True)
class RecordBatch:
    """A named batch of records, each with a `record_id`, the `raw` text and a `fields` map (null if malformed).

    In a JSON batch the map holds decoded items, which distinguish strings from numbers.
    """

    name: str
    rows: DataFrame
    is_json: bool = False

    def value_of(self, field: FieldSpec) -> Column:
        """Return the typed value or null. For JSON, numeric columns accept only numbers and others only strings."""
        item = col("fields")[field.name]
        return field.parse(
            string_value(item)
            if self.is_json and field.type not in ("INTEGER", "FLOAT")
            else item
        )

    def misses(self, field: FieldSpec) -> Column:
        item = col("fields")[field.name]
        return is_missing(coalesce(string_value(item), item) if self.is_json else item)


def _build_batch(
    name: str, df: DataFrame, id_col: str, raw: Column, fields: Column, is_json: bool
) -> RecordBatch:
    parsed_df = with_columns_once(df, _fields=fields).select(id_col, raw, "_fields")
    return RecordBatch(name, parsed_df.toDF("record_id", "raw", "fields"), is_json)


def _to_field_map(names: Sequence[str], values: Column) -> Column:
    keys = array_literal(names, "string")
    return bind(
        values, lambda arr: when(size(arr) == len(names), map_from_arrays(keys, arr))
    )


def batch_from_feed(feed: Feed, df: DataFrame) -> RecordBatch:
    """Build a batch from the records of one of the shop's feeds."""
    names = feed.spec.columns
    raw = col(feed.line_column) if feed.line_column else to_json(struct(*names))
    values = split_csv_line(raw) if feed.line_column else array(*names)
    return _build_batch(
        feed.source,
        filter_records(feed, df),
        feed.record_id,
        raw,
        _to_field_map(names, values),
        False,
    )


def batch_from_json(
    name: str, df: DataFrame, id_col: str, json_col: str
) -> RecordBatch:
    """Build a batch from deduplicated rows. `json_col` must hold a strict JSON object with no duplicate keys."""

    def members_to_map(members: Column) -> Column:
        keys = transform(members["key"], string_value)
        return when(
            size(array_distinct(keys)) == size(members),
            map_from_arrays(keys, members["value"]),
        )

    fields = bind(parse_json_members(col(json_col)), members_to_map)
    return _build_batch(
        name,
        df.select(id_col, json_col).distinct(),
        id_col,
        col(json_col),
        fields,
        True,
    )


def json_files_delivery(spark: SparkSession, name: str, path: str) -> RecordBatch:
    """Read the non-empty lines of JSON Lines files into a batch, numbered in file order."""
    lines = csv_files.with_file_position(spark.read.text(path)).filter("value != ''")
    return batch_from_json(
        name, with_row_number(lines, ["place"], "record_id"), "record_id", "value"
    )


def csv_files_delivery(spark: SparkSession, name: str, path: str) -> RecordBatch:
    """Read CSV records into a batch, numbered in file order. All files must have the same header."""
    names, df = csv_files.read_by_header(spark, path)
    raw = coalesce("unsplit", to_json("values"))
    fields = when(col("unsplit").isNull(), _to_field_map(names, col("values")))
    return _build_batch(
        name,
        with_row_number(df, ["place"], "record_id"),
        "record_id",
        raw,
        fields,
        False,
    )


def get_rejects_table(warehouse: Warehouse, spec: TableSpec) -> VersionedTable:
    """Return the quarantine table for records that fail validation against `spec`."""
    schema = "delivery string, record_id bigint, raw string, reason string"
    return warehouse.versioned(
        "quarantine", f"{spec.dataset}.{spec.name}", schema, xxhash64("delivery")
    )


def load_declared(warehouse: Warehouse, spec: TableSpec, delivery: RecordBatch) -> None:
    """Append valid records to the spec's table, creating it if needed, and quarantine invalid records.

    The load is idempotent: records are keyed by batch name and record ID, so a rerun appends only new records.
    """
    values = struct(
        *[delivery.value_of(field).alias(field.name) for field in spec.fields]
    )
    errors = [
        when(
            delivery.misses(field), f"missing:{field.name}" if field.required else None
        ).when(col("typed")[field.name].isNull(), f"ill_typed:{field.name}")
        for field in spec.fields
    ]
    error_summary = array_join(
        F.filter(array(*errors), lambda error: error.isNotNull()), " "
    )
    reason = when(col("fields").isNull(), "misshapen").otherwise(error_summary)
    checked_df = with_columns_once(
        with_columns_once(delivery.rows, typed=values), reason=reason
    )
    is_valid = col("reason") == ""
    with passing_stages():
        checked_df = stage(
            checked_df.select(
                "record_id", "typed", "reason", when(~is_valid, col("raw")).alias("raw")
            )
        )
        valid_df = checked_df.filter(is_valid).select(
            col("record_id").alias(RECORD_ID), "typed.*"
        )
        invalid_df = checked_df.filter(~is_valid).withColumn(
            "delivery", lit(delivery.name)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append_records(spec, delivery.name, valid_df),
            lambda: get_rejects_table(warehouse, spec).append_new(
                invalid_df, ["delivery", "record_id"]
            ),
        )


def unpivot_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Unpivot to one row per record and column, with one value column per type, for comparison across schemas."""

    def build_cell(field: FieldSpec) -> Column:
        by_type = {
            name: lit(None).cast(field_type.spark_type)
            for name, field_type in FIELD_TYPES.items()
        }
        by_type[field.type] = col(field.name)
        values = [
            value.alias(f"{name.lower()}_value", metadata={})
            for name, value in by_type.items()
        ]
        return struct(lit(field.name).alias("column_name"), *values)

    return warehouse.read_records(spec).select(
        lit(spec.dataset).alias("dataset_name"),
        lit(spec.name).alias("table_name"),
        col(RECORD_ID).alias("record_id"),
        inline(array(*map(build_cell, spec.fields))),
    )
