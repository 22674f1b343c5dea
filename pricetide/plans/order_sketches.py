"""Approximate aggregations over order lines using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_divide,
    xxhash64,
)

from pricetide.functions.numbers import stable_sum
from pricetide.functions.utc import month_start, week_start
from pricetide.plans.orders import line_value, filter_finite_prices, aggregate_by_order
from pricetide.sources.scratch import materialize
from pricetide.sources.versioned import VersionedTable
from pricetide.sources.warehouse import Warehouse

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
_SKETCH_BITS = 14


def store_buyer_sketches(warehouse: Warehouse, lines: DataFrame) -> VersionedTable:
    """Merge the lines' customers into a stored HyperLogLog sketch per product and week.

    Merging is idempotent, so lines can be loaded in arbitrary batches and safely reprocessed.
    """
    table = warehouse.versioned(
        "sketches", "weekly_buyers", "product_id string, week_start date, sketch binary"
    )
    # Hash ids first because the sketch ignores empty strings.
    sketches = lines.groupBy(
        "product_id", week_start("order_date").alias("week_start")
    ).agg(hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS).alias("sketch"))
    if table.exists():
        all_sketches = sketches.unionByName(table.read())
        sketches = all_sketches.groupBy("product_id", "week_start").agg(
            hll_union_agg("sketch").alias("sketch")
        )
    table.replace(sketches)
    return table


def estimate_weekly_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct buyers for each product."""
    cumulative_window = (
        Window.partitionBy("product_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "product_id",
        "week_start",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "buyers_to_date"
        ),
    )


def estimate_order_value_quantiles(
    lines: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Return monthly order counts and approximate order value percentiles, with rank error within 1/`accuracy`.

    Each order is assigned to the month of its earliest line.
    """
    orders = aggregate_by_order(
        filter_finite_prices(lines),
        stable_sum(line_value()).alias("value"),
        F.min("order_date").alias("order_date"),
    )
    monthly_stats = orders.groupBy(month_start("order_date").alias("month_start")).agg(
        count("*").alias("order_count"),
        percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    quantiles = [
        col("q")[index].alias(name) for index, name in enumerate(["p50", "p90", "p99"])
    ]
    return monthly_stats.select("month_start", "order_count", *quantiles)


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find customers with at least `min_share` of all lines, without shuffling a count per customer.

    A frequent-items sketch with 2/`min_share` counters selects candidates with no false negatives. A
    second scan counts the candidates exactly and all other customers as a single group.
    """
    sketch = lines.freqItems(["customer_id"], min_share / 2).toDF("candidates")
    # The sketch holds at most 2/min_share ids, which bounds the broadcast size.
    candidates = broadcast(sketch.select(explode("candidates").alias("candidate")))
    flagged_lines = lines.join(
        candidates, col("customer_id") == col("candidate"), "left"
    )
    counts = materialize(
        flagged_lines.groupBy(col("candidate").alias("customer_id")).count()
    )
    total_lines = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "customer_id", col("count").alias("lines"), total_lines.alias("total_lines")
    ).filter(
        col("customer_id").isNotNull()
        & (try_divide("lines", "total_lines") >= min_share)
    )
