"""Queries for warehouse setup and for validating, loading and merging feed batches."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import (
    declared_loads,
    experiments,
    exports,
    feed_quality,
    histories,
    loads,
    merges,
    table_setup,
)
from pricetide.plans.feeds import CUSTOMER_FEED, FEEDS, ORDER_FEED, PRODUCT_FEED, Feed
from pricetide.session import run_concurrently
from pricetide.sources import specs
from pricetide.sources.inputs import read_table, read_tables
from pricetide.sources.local import create_local_dataframe
from pricetide.sources.scratch import new_scratch_path
from pricetide.sources.warehouse import Warehouse


def _read_feeds(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.source) for feed in feeds}


def raw_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the requested databases and tables, and return their column metadata from the catalog."""
    warehouse = Warehouse.scratch(spark)
    result = table_setup.set_up_tables(
        warehouse, read_table(spark, data_dir, "table_specs")
    )
    return table_setup.describe_tables(warehouse, result.tables)


def declared_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the requested tables, load those with a feed using only their spec, and unpivot the stored values."""
    warehouse = Warehouse.scratch(spark)
    created_tables = table_setup.set_up_tables(
        warehouse, read_table(spark, data_dir, "table_specs")
    ).tables
    batches = {
        (feed.spec.dataset, feed.spec.name): declared_loads.batch_from_feed(
            feed, feed_df
        )
        for feed, feed_df in _read_feeds(spark, data_dir, *FEEDS).items()
    }
    sales_df = read_table(spark, data_dir, "sale_messages")
    batches["campaign_data", "sale_events"] = declared_loads.batch_from_json(
        "sales", sales_df, "msg_id", "payload"
    )
    table_loads = [
        (created_tables[name], batch)
        for name, batch in batches.items()
        if name in created_tables
    ]
    run_concurrently(
        spark,
        *[
            partial(declared_loads.load_declared, warehouse, *load)
            for load in table_loads
        ],
    )
    unpivoted_dfs = [
        declared_loads.unpivot_table(warehouse, spec) for spec, _ in table_loads
    ]
    return reduce(
        DataFrame.unionByName,
        unpivoted_dfs,
        create_local_dataframe(spark, [], declared_loads.CELL_SCHEMA),
    )


def raw_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch into the raw tables, atomically per table and day, and report each batch's outcome."""
    return loads.load_batches_strict(
        Warehouse.scratch(spark), _read_feeds(spark, data_dir, *FEEDS)
    )


def customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid customer records into a typed table and quarantine invalid ones."""
    feed_df = read_table(spark, data_dir, "customer_feed")
    return loads.load_valid_records(
        Warehouse.scratch(spark), CUSTOMER_FEED, feed_df
    ).drop("load_date")


def products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid price list records with their load date and quarantine invalid ones."""
    feed_df = read_table(spark, data_dir, "product_feed")
    loaded_df = loads.load_valid_records(
        Warehouse.scratch(spark), PRODUCT_FEED, feed_df
    )
    return loaded_df.select("row_id", "load_date", *specs.PRODUCTS.columns)


def orders_day_load(
    spark: SparkSession, data_dir: str, run_timestamp: str = "2024-07-03T02:15:00Z"
) -> DataFrame:
    """Load valid order lines for a scheduled run's load date and quarantine invalid ones."""
    feed_df = read_table(spark, data_dir, "order_feed")
    load_dates = [loads.parse_load_date(run_timestamp)]
    return loads.load_valid_records(
        Warehouse.scratch(spark), ORDER_FEED, feed_df, load_dates
    ).drop("load_date")


def raw_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers, products and order lines to CSV and read them back."""
    tables = read_tables(
        spark, data_dir, "customer_master", "product_catalog", "order_lines"
    )
    tables_by_spec = dict(zip((specs.CUSTOMERS, specs.PRODUCTS, specs.ORDERS), tables))
    export_dir = new_scratch_path(spark, "export")
    exports.export_tables(spark, tables_by_spec, export_dir)
    return exports.read_exported_tables(spark, tables_by_spec, export_dir)


def trial_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a test warehouse from CSVs of masked customers, products and trial orders; return the load report."""
    input_dfs = read_tables(spark, data_dir, "customer_master", "product_catalog")
    return experiments.populate_trial_warehouse(Warehouse.scratch(spark), *input_dfs)


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed into the customer table, keeping one current row per customer."""
    master_df, feed_df = read_tables(
        spark, data_dir, "customer_master", "customer_feed"
    )
    return merges.upsert_records(
        Warehouse.scratch(spark), CUSTOMER_FEED, master_df, feed_df
    ).drop("row_id")


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, resent and corrected order lines into the order table, and return the changes."""
    return merges.upsert_orders(
        Warehouse.scratch(spark),
        *read_tables(spark, data_dir, "order_lines", "order_feed"),
    )


def required_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per batch and required column."""
    return feed_quality.count_missing_values(_read_feeds(spark, data_dir, *FEEDS))


def typed_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed values that cannot be cast to their type and CSV lines that do not match their schema."""
    return feed_quality.find_type_errors(_read_feeds(spark, data_dir, *FEEDS))


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product keys with conflicting records within a daily batch."""
    return feed_quality.find_key_conflicts(
        _read_feeds(spark, data_dir, CUSTOMER_FEED, PRODUCT_FEED)
    )


def order_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per order batch, how many days after the order date its lines arrived."""
    return feed_quality.compute_line_lateness(read_table(spark, data_dir, "order_feed"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each price's effective date range from the product feed."""
    return histories.build_price_history(read_table(spark, data_dir, "product_feed"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history of each customer's name, email and seed."""
    master_df, feed_df = read_tables(
        spark, data_dir, "customer_master", "customer_feed"
    )
    return histories.update_customer_history(
        Warehouse.scratch(spark), master_df, feed_df
    )
