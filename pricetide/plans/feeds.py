"""Validate feed records against their table's declared schema.

A record is invalid if it is a CSV line that does not match the schema's layout, lacks a required field
(null or empty), or has a field that does not match its type's format. Whitespace is not trimmed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from pricetide.functions.binding import with_columns_once
from pricetide.functions.csv_text import split_csv_line
from pricetide.functions.text_forms import is_full_match
from pricetide.sources import specs
from pricetide.sources.inputs import SCHEMAS
from pricetide.sources.specs import FIELD_TYPES, FieldSpec, TableSpec
from pricetide.sources.versioned import VersionedTable


def is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def has_type_error(field: FieldSpec) -> Column:
    """Check whether a field is present but failed to parse. Applies to `parse_typed_records` output."""
    return ~is_missing(col(f"raw.{field.name}")) & col(f"typed.{field.name}").isNull()


@dataclass(frozen=True)
class Feed:
    """The input feed for one table: one string column per field, or raw CSV lines in `line_column`."""

    source: str
    spec: TableSpec
    record_id: str
    line_column: str | None = None

    @property
    def delivery_order(self) -> list[str]:
        """The ordering columns that determine which record is the latest."""
        return ["load_date", self.record_id]

    @cached_property
    def typed(self) -> Column:
        """A struct of the fields parsed from `raw`, with null for missing or unparseable values."""
        return struct(
            *[
                field.parse(col(f"raw.{field.name}")).alias(field.name)
                for field in self.spec.fields
            ]
        )

    @cached_property
    def is_sound(self) -> Column:
        """Whether the record passes validation, based on `raw` and `typed`. Never null."""
        checks = [
            (
                col(f"typed.{field.name}").isNotNull()
                if field.required
                else ~has_type_error(field)
            )
            for field in self.spec.fields
        ]
        return reduce(and_, checks, col("raw").isNotNull())

    @cached_property
    def reason(self) -> Column:
        """A string listing an invalid record's validation errors, based on `raw` and `typed`."""
        field_errors = []
        for field in self.spec.fields:
            missing_error = f"missing:{field.name}" if field.required else None
            error = when(
                col(f"raw.{field.name}") != "", f"ill_typed:{field.name}"
            ).otherwise(missing_error)
            field_errors.append(when(col(f"typed.{field.name}").isNull(), error))
        # Filtering with a lambda keeps this long expression out of the generated scan loop, which would
        # otherwise grow too large for the JVM to compile.
        errors = F.filter(array(*field_errors), lambda error: error.isNotNull())
        return when(col("raw").isNull(), "misshapen").otherwise(array_join(errors, " "))


CUSTOMER_FEED = Feed("customer_feed", specs.CUSTOMERS, "row_id")
PRODUCT_FEED = Feed("product_feed", specs.PRODUCTS, "row_id")
ORDER_FEED = Feed("order_feed", specs.ORDERS, "line_id", line_column="csv_line")
FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, ORDER_FEED)


def filter_records(feed: Feed, df: DataFrame) -> DataFrame:
    """Drop null, empty and header lines from a CSV feed. Other feeds are returned unchanged."""
    return (
        df.filter(~col(feed.line_column).isin("", ",".join(feed.spec.columns)))
        if feed.line_column
        else df
    )


def parse_raw_records(
    feed: Feed, df: DataFrame, wanted: Column | bool = True
) -> DataFrame:
    """Return the records with a `raw` struct of string fields, null for lines that are malformed or not `wanted`."""
    columns = feed.spec.columns
    if feed.line_column is None:
        return df.withColumn("raw", struct(*columns))
    split_line = when(lit(wanted), split_csv_line(col(feed.line_column)))
    split_df = with_columns_once(filter_records(feed, df), _fields=split_line)
    fields_sql = ", ".join(
        f"_fields[{position}] AS {name}" for position, name in enumerate(columns)
    )
    return split_df.withColumn(
        "raw", expr(f"if(size(_fields) = {len(columns)}, struct({fields_sql}), NULL)")
    ).drop("_fields")


def parse_typed_records(feed: Feed, df: DataFrame) -> DataFrame:
    """Add the `typed` struct to the output of `parse_raw_records`."""
    return with_columns_once(parse_raw_records(feed, df), typed=feed.typed)


def get_valid_records(feed: Feed, df: DataFrame) -> DataFrame:
    """Return the record id, `load_date` and typed fields of valid records. Empty optional fields become null."""
    return (
        parse_typed_records(feed, df)
        .filter(feed.is_sound)
        .select(feed.record_id, "load_date", "typed.*")
    )


def _may_be_invalid(feed: Feed) -> Column:
    """Flag records that need full validation. A single regex accepts nearly all CSV lines without splitting them."""
    if not feed.line_column:
        return lit(True)
    fast_path_pattern = ",".join(
        FIELD_TYPES[field.type].plain_form for field in feed.spec.fields
    )
    return ~is_full_match(col(feed.line_column), fast_path_pattern)


def get_typed_invalid_records(feed: Feed, df: DataFrame) -> DataFrame:
    """Return the invalid records with their `raw` and `typed` structs."""
    return parse_typed_records(feed, df.filter(_may_be_invalid(feed))).filter(
        ~feed.is_sound
    )


def count_invalid_records(feed: Feed, df: DataFrame) -> DataFrame:
    """Count total (`records`) and invalid (`faulty`) records per `load_date` in a single scan."""
    flagged_df = parse_raw_records(
        feed, with_columns_once(df, _suspect=_may_be_invalid(feed)), col("_suspect")
    )
    by_load_date = with_columns_once(flagged_df, typed=feed.typed).groupBy("load_date")
    return by_load_date.agg(
        count("*").alias("records"),
        count_if(col("_suspect") & ~feed.is_sound).alias("faulty"),
    )


def get_invalid_records(feed: Feed, df: DataFrame) -> DataFrame:
    """Return the invalid records with their original columns and a rejection `reason`."""
    return get_typed_invalid_records(feed, df).select(
        *df.columns, feed.reason.alias("reason")
    )


def get_quarantine_table(
    spark: SparkSession, location: str, feed: Feed
) -> VersionedTable:
    """Return the table of a feed's invalid records, partitioned by `load_date`."""
    schema = f"{SCHEMAS[feed.source]}, reason string"
    return VersionedTable(
        spark, f"{location}/quarantine/{feed.source}", schema, col("load_date")
    )


def quarantine_invalid_records(location: str, feed: Feed, df: DataFrame) -> None:
    """Append invalid records to the quarantine table. Idempotent across reruns."""
    table = get_quarantine_table(df.sparkSession, location, feed)
    table.append_new(get_invalid_records(feed, df), [*feed.delivery_order, "reason"])
