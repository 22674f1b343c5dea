"""Load batches into typed tables. A batch (or delivery) is one feed's records for one `load_date`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from pricetide.operators.ordered import with_row_number
from pricetide.plans.feeds import (
    FEEDS,
    Feed,
    count_invalid_records,
    quarantine_invalid_records,
    get_valid_records,
)
from pricetide.session import run_concurrently
from pricetide.sources.csv_files import read_fields, read_lines
from pricetide.sources.local import create_local_dataframe
from pricetide.sources.specs import REQUIRED, FieldSpec, TableSpec
from pricetide.sources.warehouse import Warehouse


def parse_load_date(run_timestamp: str) -> date:
    """Parse the load date from the first ten characters of a scheduled run's ISO timestamp."""
    return date.fromisoformat(run_timestamp[:10])


def filter_by_load_dates(
    rows: DataFrame, load_dates: Sequence[date] | None
) -> DataFrame:
    """Filter rows to the given load dates, or return all rows if `load_dates` is None."""
    if load_dates is None:
        return rows
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in load_dates)
    return rows.filter(f"load_date IN ({date_literals or 'NULL'})")


def delivery_from_files(
    spark: SparkSession, feed: Feed, folder: str, load_date: date
) -> DataFrame:
    """Read `<table>.csv`, or the files in `<table>/`, as one batch with records numbered in file order."""
    path = f"{folder}/{{{feed.spec.name},{feed.spec.name}.csv}}"
    if feed.line_column:
        records_df = read_lines(spark, feed.spec, path).withColumnRenamed(
            "line", feed.line_column
        )
    else:
        records_df = read_fields(spark, feed.spec, path)
    return (
        with_row_number(records_df, ["place"], feed.record_id)
        .drop("place")
        .withColumn("load_date", lit(load_date))
    )


def load_files(warehouse: Warehouse, folder: str, load_date: date) -> DataFrame:
    """Load a folder's customers, products and orders CSV files using `load_batches_strict`."""
    tasks = [
        partial(delivery_from_files, warehouse.spark, feed, folder, load_date)
        for feed in FEEDS
    ]
    return load_batches_strict(
        warehouse, dict(zip(FEEDS, run_concurrently(warehouse.spark, *tasks)))
    )


def get_staging_spec(feed: Feed) -> TableSpec:
    """Return the staging table spec for a feed's valid records, with the record id to distinguish duplicates."""
    record_id_field = FieldSpec(
        feed.record_id, "INTEGER", REQUIRED, "Number of the record in its feed."
    )
    return TableSpec("staging", feed.spec.name, (record_id_field, *feed.spec.fields))


def load_valid_records(
    warehouse: Warehouse,
    feed: Feed,
    rows: DataFrame,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Load valid records for the given load dates (default: all) into staging and quarantine invalid ones.

    Returns the rows for those dates, including `load_date`, as read back from the table.
    """
    incoming_df = filter_by_load_dates(rows, load_dates)
    spec = get_staging_spec(feed)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_invalid_records(warehouse.location, feed, incoming_df),
        lambda: warehouse.write_deliveries(spec, get_valid_records(feed, incoming_df)),
    )
    return filter_by_load_dates(warehouse.read_deliveries(spec), load_dates)


def load_batches_strict(
    warehouse: Warehouse,
    batches: Mapping[Feed, DataFrame],
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Load batches into the raw tables, rejecting a whole batch if any of its records is invalid.

    Invalid records are quarantined, and any rows an earlier run loaded for a rejected batch are removed.
    Returns one row per batch with its total (`records`) and invalid (`faulty`) counts, the rows `loaded`
    as counted in the table, and its `status`.
    """
    for feed in batches:
        warehouse.create_table(feed.spec)
    tasks = [
        partial(_load_feed, warehouse, feed, filter_by_load_dates(rows, load_dates))
        for feed, rows in batches.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(warehouse.spark, *tasks))


def _load_feed(warehouse: Warehouse, feed: Feed, rows: DataFrame) -> DataFrame:
    daily_counts = count_invalid_records(feed, rows).collect()
    valid_dates = [
        load_date for load_date, _, invalid_count in daily_counts if not invalid_count
    ]
    failed_dates = [
        load_date for load_date, _, invalid_count in daily_counts if invalid_count
    ]
    warehouse.withdraw_deliveries(feed.spec, failed_dates)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_invalid_records(
            warehouse.location, feed, filter_by_load_dates(rows, failed_dates)
        ),
        lambda: warehouse.write_deliveries(
            feed.spec, get_valid_records(feed, filter_by_load_dates(rows, valid_dates))
        ),
    )

    loaded_counts_df = (
        filter_by_load_dates(warehouse.read_deliveries(feed.spec), valid_dates)
        .groupBy("load_date")
        .count()
    )
    source_counts_df = create_local_dataframe(
        warehouse.spark, daily_counts, "load_date date, records bigint, faulty bigint"
    )
    return source_counts_df.join(loaded_counts_df, "load_date", "left").select(
        lit(feed.spec.name).alias("table_name"),
        "load_date",
        "records",
        "faulty",
        coalesce("count", lit(0)).alias("loaded"),
        when(col("faulty") == 0, "loaded").otherwise("failed").alias("status"),
    )
