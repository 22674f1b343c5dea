"""Aggregate order lines into orders, bills and sales reports.

Retried inserts left exact duplicates of some lines, so lines are deduplicated before summing. All plans
use chained aggregations so that no order, product or customer has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    rank,
    struct,
    try_sum,
    unix_date,
    when,
)

from pricetide.functions.numbers import is_finite, split_sums, stable_sum, to_cents
from pricetide.functions.utc import month_start, utc_date
from pricetide.operators.hot_keys import aggregate_by_key

MAX_BILLED_PRICE = 1e9
_CUBE_DIMENSIONS = ("month_start", "product_id")


def filter_finite_prices(lines: DataFrame) -> DataFrame:
    """Keep lines with a finite price (neither NaN nor infinite)."""
    return lines.filter(is_finite("product_price"))


def line_value() -> Column:
    return col("product_price") * col("order_quantity")


def aggregate_by_order(lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Deduplicate lines and aggregate them by `order_id`."""
    return aggregate_by_key(
        lines, "order_id", lambda df: df.distinct().groupBy("order_id").agg(*agg_exprs)
    )


def summarize_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order with its counts, value, and the timestamp and customer of its earliest line.

    `consistent` is true if the order's lines all have the same timestamp and customer.
    """
    order_header = struct("order_date", "customer_id")
    orders = aggregate_by_order(
        filter_finite_prices(lines),
        F.min(order_header).alias("first"),
        F.max(order_header).alias("last"),
        count("*").alias("lines"),
        count_distinct("product_id").alias("products"),
        F.sum("order_quantity").alias("units"),
        stable_sum(line_value()).alias("order_value"),
    )
    is_consistent = (col("first") == col("last")).alias("consistent")
    return orders.select(
        "order_id",
        "first.customer_id",
        "first.order_date",
        "lines",
        "products",
        "units",
        "order_value",
        is_consistent,
    )


def compute_order_bills(lines: DataFrame) -> DataFrame:
    """Compute each order's line count, number of lines rounded to cents, and exact billed amount.

    `billed_cents` is null on 64-bit overflow. Lines with an absolute price above one billion are excluded.
    """
    price = col("product_price")
    cents = to_cents(price)
    amount = cents.cast("decimal(12,0)") * col("order_quantity").cast("decimal(19,0)")
    return aggregate_by_order(
        lines.filter(F.abs(price) <= MAX_BILLED_PRICE),
        count("*").alias("lines"),
        count_if(cents / 100.0 != price).alias("rounded_lines"),
        try_sum(amount).try_cast("bigint").alias("billed_cents"),
    )


def _aggregate_cube(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by `key` and the cube of month and product. Spark's `cube` would not preserve the partitioning."""
    month, product = (explode(array(name, lit(None))) for name in _CUBE_DIMENSIONS)
    return (
        df.withColumn("month_start", month)
        .withColumn("product_id", product)
        .groupBy(key, *_CUBE_DIMENSIONS)
        .agg(*agg_exprs)
    )


def aggregate_revenue_by_month_and_product(lines: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by month and product, by month, by product and overall.

    A single cube with both distinct counts would shuffle every line twelve times. Instead, lines are shuffled once
    by order and once by customer, and subtotals are computed only after each key's rows are co-located.
    """
    dated_lines = filter_finite_prices(lines).withColumn(
        "month_start", month_start("order_date")
    )
    sum_exprs = F.sum("order_quantity").alias("units"), *split_sums(line_value())
    orders = aggregate_by_key(
        dated_lines,
        "order_id",
        lambda df: _aggregate_cube(
            df.distinct(), "order_id", lit(1).alias("orders"), *sum_exprs
        ),
    )
    buyers = aggregate_by_key(
        dated_lines,
        "customer_id",
        lambda df: _aggregate_cube(df, "customer_id", lit(1).alias("buyers")),
    )

    by_month, by_product = (col(name).isNotNull() for name in _CUBE_DIMENSIONS)
    level = (
        when(by_month & by_product, "month_product")
        .when(by_month, "month")
        .when(by_product, "product")
    )
    return (
        orders.unionByName(buyers, allowMissingColumns=True)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("buyers").alias("buyers"),
            F.sum("units").alias("units"),
            (F.sum("whole") + F.sum("fraction")).alias("revenue"),
        )
        .select(level.otherwise("total").alias("level"), "*")
    )


def aggregate_daily_units(lines: DataFrame) -> DataFrame:
    """Sum `units` per product and UTC `order_day`. Days without lines are omitted."""
    return (
        lines.distinct()
        .groupBy("product_id", utc_date("order_date").alias("order_day"))
        .agg(F.sum("order_quantity").alias("units"))
    )


def compute_product_trends(lines: DataFrame) -> DataFrame:
    """Compute each product's daily units, 7-day rolling sum, change from seven days earlier, and daily rank."""
    product_window = Window.partitionBy("product_id").orderBy(unix_date("order_day"))
    units_7d_ago = coalesce(
        F.sum("units").over(product_window.rangeBetween(-7, -7)), lit(0)
    )
    return aggregate_daily_units(lines).select(
        "*",
        F.sum("units").over(product_window.rangeBetween(-6, 0)).alias("units_7d"),
        (col("units") - units_7d_ago).alias("change_7d"),
        rank()
        .over(Window.partitionBy("order_day").orderBy(desc("units")))
        .alias("day_rank"),
    )
