"""Validate order lines against the product catalog, customer table and price list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from pricetide.functions.numbers import zero_pad
from pricetide.functions.text_forms import is_full_match
from pricetide.functions.utc import utc_date
from pricetide.plans.histories import with_list_price
from pricetide.plans.orders import filter_finite_prices
from pricetide.sources.inputs import SCHEMAS
from pricetide.sources.scratch import stage
from pricetide.sources.specs import ID_WIDTHS
from pricetide.sources.versioned import VersionedTable
from pricetide.sources.warehouse import Warehouse


def get_unknown_product_table(warehouse: Warehouse) -> VersionedTable:
    """Return the quarantine table for lines that `enrich_with_catalog` cannot match to a product."""
    return warehouse.versioned(
        "quarantine", "unknown_product_lines", SCHEMAS["order_lines"]
    )


def enrich_with_catalog(
    warehouse: Warehouse, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Add `product_name` and `catalog_price`. Lines with unknown products are quarantined, never defaulted."""
    get_unknown_product_table(warehouse).replace(
        lines.join(products, "product_id", "left_anti")
    )
    catalog = products.withColumnRenamed("product_price", "catalog_price")
    return lines.join(catalog, "product_id").select(
        *lines.columns, "product_name", "catalog_price"
    )


def _find_column_orphans(
    lines: DataFrame, dimension: DataFrame, key_column: str
) -> DataFrame:
    key_stats = lines.groupBy(key_column).agg(
        count("*").alias("lines"),
        F.min("order_date").alias("first_seen"),
        F.max("order_date").alias("last_seen"),
    )
    orphan_id = col(key_column)
    padded_id = when(
        is_full_match(orphan_id, "[0-9]+"), zero_pad(orphan_id, ID_WIDTHS[key_column])
    ).otherwise(orphan_id)
    # Ids that cannot be padded keep their own value as the join key. They never match, but this avoids null-key skew.
    orphans = key_stats.join(dimension, key_column, "left_anti").withColumn(
        "padded", padded_id
    )
    valid_ids = dimension.select(orphan_id.alias("repaired_id"))
    return orphans.join(valid_ids, col("padded") == col("repaired_id"), "left").select(
        lit(key_column).alias("column_name"),
        orphan_id.alias("orphan_id"),
        "lines",
        "first_seen",
        "last_seen",
        "repaired_id",
    )


def find_orphan_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find orphan customer and product ids, with a `repaired_id` where restoring leading zeros gives a match."""
    return _find_column_orphans(lines, customers, "customer_id").unionByName(
        _find_column_orphans(lines, products, "product_id")
    )


def enrich_with_list_price(lines: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Return lines with a finite price, adding `order_day` and the `list_price` effective then (null if none).

    The as-of lookup runs on one row per product and day; the lines are only joined to that small result.
    """
    join_keys = ["product_id", "order_day"]
    dated_lines = filter_finite_prices(lines).withColumn(
        "order_day", utc_date("order_date")
    )
    return dated_lines.join(
        stage(with_list_price(dated_lines.select(join_keys).distinct(), product_feed)),
        join_keys,
    )


def compare_paid_to_list_price(lines: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Count the lines priced below, at and above the list price per day and product."""
    paid_price = col("product_price")
    list_price = col("list_price")
    return (
        enrich_with_list_price(lines, product_feed)
        .groupBy("order_day", "product_id", "list_price")
        .agg(
            count("*").alias("lines"),
            count_if(paid_price < list_price).alias("below_list"),
            count_if(paid_price == list_price).alias("at_list"),
            count_if(paid_price > list_price).alias("above_list"),
        )
    )
