"""Data quality checks and reports on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import baskets, merges, order_checks, order_sketches, orders
from pricetide.sources.inputs import read_table, read_tables
from pricetide.sources.warehouse import Warehouse


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the catalog name and price, quarantining lines with unknown products."""
    order_lines_df, products_df = read_tables(
        spark, data_dir, "order_lines", "product_catalog"
    )
    return order_checks.enrich_with_catalog(
        Warehouse.scratch(spark), order_lines_df, products_df
    )


def order_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan customer and product IDs in orders, with the corrected ID where only leading zeros were lost."""
    return order_checks.find_orphan_keys(
        *read_tables(
            spark, data_dir, "order_lines", "customer_master", "product_catalog"
        )
    )


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid prices with the list price on the order date, per day and product."""
    return order_checks.compare_paid_to_list_price(
        *read_tables(spark, data_dir, "order_lines", "product_feed")
    )


def order_lines_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the order table by day, removing duplicates left by retried inserts."""
    return merges.compact_orders(
        Warehouse.scratch(spark), read_table(spark, data_dir, "order_lines")
    )


def price_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round unit prices to cents and compute each order's billed total."""
    return orders.compute_order_bills(read_table(spark, data_dir, "order_lines"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines into one row per order, flagging orders with inconsistent lines."""
    return orders.summarize_orders(read_table(spark, data_dir, "order_lines"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, buyers, units and revenue by month and product, with subtotals."""
    return orders.aggregate_revenue_by_month_and_product(
        read_table(spark, data_dir, "order_lines")
    )


def product_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily units with a rolling 7-day window, week-over-week change and daily rank."""
    return orders.compute_product_trends(read_table(spark, data_dir, "order_lines"))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure co-purchase affinity for pairs of catalog products."""
    return baskets.pair_affinity(
        *read_tables(spark, data_dir, "order_lines", "product_catalog")
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of catalog products with a minimum support of 0.5%."""
    return baskets.find_frequent_itemsets(
        *read_tables(spark, data_dir, "order_lines", "product_catalog")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct buyers per product from stored weekly sketches."""
    sketch_table = order_sketches.store_buyer_sketches(
        Warehouse.scratch(spark), read_table(spark, data_dir, "order_lines")
    )
    return order_sketches.estimate_weekly_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return order_sketches.estimate_order_value_quantiles(
        read_table(spark, data_dir, "order_lines")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with a disproportionate share of order lines."""
    return order_sketches.find_heavy_hitters(read_table(spark, data_dir, "order_lines"))
