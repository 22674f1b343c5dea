"""Customer analytics from order history. Order lines are aggregated per customer before joining to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    months_between,
    percentile,
    pmod,
    struct,
    when,
)

from pricetide.functions.numbers import split_sums
from pricetide.functions.utc import month_start
from pricetide.operators.hot_keys import aggregate_by_key
from pricetide.operators.ordered import with_exclusive_prefix_sum
from pricetide.plans.orders import line_value, filter_finite_prices
from pricetide.sources.scratch import stage

SEED_BAND_WIDTH = 25


def _with_order_count(customers: DataFrame, lines: DataFrame) -> DataFrame:
    order_counts = lines.groupBy("customer_id").agg(
        count_distinct("order_id").alias("order_count")
    )
    return customers.join(order_counts, "customer_id", "left").fillna(
        {"order_count": 0}
    )


def _aggregate_spending(lines: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the sort order of 64-bit integers without risk of overflow.
    sort_key = struct(bitwise_not("units").alias("fewer_units"), "product_id")
    return (
        lines.distinct()
        .groupBy("customer_id", "product_id")
        .agg(
            F.sum("order_quantity").alias("units"),
            *split_sums(line_value()),
            F.max("order_date").alias("last_order"),
        )
        .groupBy("customer_id")
        .agg(
            (F.sum("whole") + F.sum("fraction")).alias("revenue"),
            F.max("last_order").alias("last_order"),
            F.min(sort_key)["product_id"].alias("favourite_product"),
        )
    )


def build_value_profiles(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each customer's order count, revenue, last order date, favourite product and rank by order count.

    Ranks are derived from a histogram of order counts to avoid a global sort of customers.
    """
    priced_lines = filter_finite_prices(lines)
    spending = aggregate_by_key(priced_lines, "customer_id", _aggregate_spending)
    order_counts = stage(
        _with_order_count(customers.select("customer_id"), priced_lines)
    )
    histogram = order_counts.groupBy("order_count").agg(count("*").alias("customers"))
    ranks = stage(
        with_exclusive_prefix_sum(
            histogram, [desc("order_count")], "customers", "ahead"
        )
    )
    return (
        order_counts.join(spending, "customer_id", "left")
        .join(ranks, "order_count")
        .select(
            "customer_id",
            "order_count",
            coalesce("revenue", lit(0.0)).alias("revenue"),
            "last_order",
            "favourite_product",
            (col("ahead") + 1).alias("frequency_rank"),
        )
    )


def compute_cohort_retention(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that orders in the sign-up month and in each later month."""
    cohorts = customers.select(
        "customer_id", month_start("created_at").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    active_months = lines.select(
        "customer_id", month_start("order_date").alias("month")
    ).distinct()
    return (
        active_months.join(cohorts, "customer_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("buyers"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("month_offset"),
            "cohort_size",
            "buyers",
            (col("buyers") / col("cohort_size")).alias("retention"),
        )
    )


def summarize_response_by_seed_band(
    customers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return customer and buyer counts and the mean and exact median order count by `seed_band` and `has_email`.

    The median is computed from a histogram of order counts, which stays small regardless of the customers per band.
    """
    segments = customers.select(
        "customer_id",
        (col("seed") - pmod("seed", lit(SEED_BAND_WIDTH))).alias("seed_band"),
        coalesce(col("customer_email") != "", lit(False)).alias("has_email"),
    )
    order_count = col("order_count")
    weight = col("count")
    histogram = (
        _with_order_count(segments, lines)
        .groupBy("seed_band", "has_email", "order_count")
        .count()
    )
    return histogram.groupBy("seed_band", "has_email").agg(
        F.sum(weight).alias("customers"),
        F.sum(when(order_count > 0, weight).otherwise(0)).alias("buyers"),
        (F.sum(order_count * weight) / F.sum(weight)).alias("mean_orders"),
        percentile(order_count, 0.5, weight).alias("median_orders"),
    )
