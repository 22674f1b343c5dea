"""Data quality reports on incoming feeds, intended for the upstream data providers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from pricetide.functions.utc import utc_date
from pricetide.plans.feeds import (
    ORDER_FEED,
    Feed,
    has_type_error,
    is_missing,
    parse_raw_records,
    get_valid_records,
    get_typed_invalid_records,
)

FeedBatches = Mapping[Feed, DataFrame]


def _union_feed_reports(
    batches: FeedBatches, build_report: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    reports = [
        build_report(feed, df).select(lit(feed.spec.name).alias("table_name"), "*")
        for feed, df in batches.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def count_missing_values(batches: FeedBatches) -> DataFrame:
    """Count well-formed records and their missing values by table, load date and required column."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        required = [field.name for field in feed.spec.fields if field.required]
        counts = (
            parse_raw_records(feed, df)
            .filter(col("raw").isNotNull())
            .groupBy("load_date")
            .agg(
                count("*").alias("records"),
                *[count_if(is_missing(col("raw")[c])).alias(c) for c in required],
            )
        )
        by_column = counts.unpivot(
            ["load_date", "records"], required, "column_name", "missing"
        )
        return by_column.select("load_date", "column_name", "records", "missing")

    return _union_feed_reports(batches, build_report)


def find_type_errors(batches: FeedBatches) -> DataFrame:
    """Report fields that fail to parse as their declared type and CSV lines that do not match the schema."""

    def build_error(column: str, expected: str, value: Column) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(expected).alias("expected"),
            value.alias("raw_value"),
        )

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        errors = [
            when(
                has_type_error(field),
                build_error(field.name, field.type, col("raw")[field.name]),
            )
            for field in feed.spec.fields
            if field.type != "STRING"
        ]
        if feed.line_column:
            errors.append(
                when(
                    col("raw").isNull(),
                    build_error(feed.line_column, "CSV", col(feed.line_column)),
                )
            )
        invalid_df = get_typed_invalid_records(feed, df)
        return invalid_df.select(
            col(feed.record_id).alias("record_id"),
            inline(array_compact(array(*errors))),
        )

    return _union_feed_reports(batches, build_report)


def find_key_conflicts(batches: FeedBatches) -> DataFrame:
    """Find keys with conflicting valid records on the same load date. The key is each table's first column."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        versions = (
            get_valid_records(feed, df)
            .groupBy("load_date", *feed.spec.columns)
            .agg(
                count("*").alias("records"), F.max(feed.record_id).alias("last_row_id")
            )
        )
        return (
            versions.groupBy("load_date", col(feed.spec.columns[0]).alias("entity_id"))
            .agg(
                F.sum("records").alias("records"),
                count("*").alias("versions"),
                F.max("last_row_id").alias("last_row_id"),
            )
            .filter(col("versions") > 1)
        )

    return _union_feed_reports(batches, build_report)


def compute_line_lateness(order_feed: DataFrame) -> DataFrame:
    """Count valid order `lines` by load date and `days_late` (days since the order), with their cumulative share.

    Shows how long late-arriving data keeps changing a day's sales, and how far back a merge has to rewrite.
    """
    days_late = datediff("load_date", utc_date("order_date")).alias("days_late")
    counts = (
        get_valid_records(ORDER_FEED, order_feed)
        .groupBy("load_date", days_late)
        .agg(count("*").alias("lines"))
    )
    load_window = Window.partitionBy("load_date")
    cumulative_share = F.sum("lines").over(load_window.orderBy("days_late")) / F.sum(
        "lines"
    ).over(load_window)
    return counts.withColumn("share_by_then", cumulative_share)
