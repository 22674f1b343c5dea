"""Evaluate a stored model against actual customer purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, try_divide

from pricetide.functions.numbers import is_finite
from pricetide.learning.history import filter_known_customers
from pricetide.operators.ordered import with_exclusive_prefix_sum
from pricetide.plans.campaign_rules import CampaignRules
from pricetide.sources.scratch import stage

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def _count_by_multiplier(
    model_df: DataFrame,
    lines_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    default: float,
) -> DataFrame:
    """Count `customers` and `buyers` per product and `multiplier`, including non-finite multipliers.

    Customers with neither a purchase nor a model row for a product get the default multiplier. They are
    counted by subtraction, which avoids a cross join.
    """
    purchases_df = (
        lines_df.select(_CUSTOMER_PRODUCT_KEY).distinct().withColumn("bought", lit(1))
    )
    multipliers_df = model_df.select(
        *_CUSTOMER_PRODUCT_KEY,
        coalesce("multiplier", lit(float("nan"))).alias("multiplier"),
    )
    pairs_df = multipliers_df.join(purchases_df, _CUSTOMER_PRODUCT_KEY, "full").join(
        products_df, "product_id", "left_semi"
    )
    observed_counts_df = stage(
        filter_known_customers(pairs_df, customers_df)
        .groupBy("product_id", coalesce("multiplier", lit(default)).alias("multiplier"))
        .agg(count("*").alias("customers"), count("bought").alias("buyers"))
    )
    total_counts_df = products_df.select(
        "product_id", lit(default), lit(customers_df.count()), lit(0)
    )
    negated_counts_df = observed_counts_df.select(
        "product_id", lit(default), -col("customers"), lit(0)
    )
    return (
        observed_counts_df.union(total_counts_df)
        .union(negated_counts_df)
        .groupBy("product_id", "multiplier")
        .agg(F.sum("customers").alias("customers"), F.sum("buyers").alias("buyers"))
    )


def backtest_model(
    model_df: DataFrame,
    lines_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Measure how well the multipliers rank `buyers` above other `customers` for each catalog product.

    `auc` is the fraction of (buyer, non-buyer) pairs that are ranked correctly, with ties counted as half.
    `average_precision` is the mean, over buyers, of the precision among customers ranked at least as high.
    Each metric is null when its denominator is zero. Customers with a null or non-finite multiplier are
    excluded. Both metrics use exact prefix sums, which avoids materializing pairs or processing a whole
    product in a single task.
    """
    counts_df = _count_by_multiplier(
        model_df, lines_df, customers_df, products_df, rules.default_multiplier
    ).filter(is_finite("multiplier"))
    sort_cols = ["product_id", desc("multiplier")]
    for count_col in ("customers", "buyers"):
        counts_df = with_exclusive_prefix_sum(
            counts_df, sort_cols, count_col, f"{count_col}_before"
        )
    offset_aggs = [
        F.min(f"{count_col}_before").alias(f"{count_col}_start")
        for count_col in ("customers", "buyers")
    ]
    counts_df = counts_df.join(
        stage(counts_df.groupBy("product_id").agg(*offset_aggs)), "product_id"
    )

    buyers = col("buyers").cast("double")
    non_buyers = col("customers") - col("buyers")
    buyers_above = col("buyers_before") - col("buyers_start")
    customers_above = col("customers_before") - col("customers_start")
    precision = try_divide(buyers_above + buyers, customers_above + col("customers"))
    metrics_df = counts_df.groupBy("product_id").agg(
        F.sum("customers").alias("customers"),
        F.sum("buyers").alias("buyers"),
        try_divide(
            F.sum(non_buyers * (buyers_above + buyers / 2)),
            F.sum(buyers) * F.sum(non_buyers),
        ).alias("auc"),
        try_divide(F.sum(buyers * precision), F.sum(buyers)).alias("average_precision"),
    )
    return (
        products_df.select("product_id")
        .join(metrics_df, "product_id", "left")
        .fillna(0, ["customers", "buyers"])
    )
