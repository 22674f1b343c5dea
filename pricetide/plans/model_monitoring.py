"""Drift, distribution and coverage metrics for monitoring the model topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    percentile_approx,
    size,
    when,
    zip_with,
)

from pricetide.functions.binding import with_columns_once
from pricetide.functions.utc import HOUR, floor_time
from pricetide.operators.ordered import with_previous
from pricetide.plans.campaign_rules import MAX_DAY_FACTOR, CampaignRules
from pricetide.plans.model_format import full_row_customers, payload_row_count
from pricetide.plans.models import (
    MESSAGE_ORDER,
    customer_models,
    deduplicate_valid_messages,
    explode_by_product,
)
from pricetide.sources.scratch import materialize


def compute_multiplier_drift(messages_df: DataFrame) -> DataFrame:
    """Aggregate absolute multiplier changes since each customer's previous message, per hour and product."""
    # Materialize because splitting the rows into ranges reads them twice, and decoding is the expensive step.
    models_df = materialize(
        customer_models(deduplicate_valid_messages(messages_df), *MESSAGE_ORDER)
    )
    lagged_df = with_previous(
        models_df, ["customer_id"], MESSAGE_ORDER, col("multipliers"), "previous"
    )
    deltas_df = lagged_df.filter(col("previous").isNotNull()).select(
        floor_time("publish_ts", HOUR).alias("hour_start"),
        zip_with(
            "multipliers",
            "previous",
            lambda current, previous: F.abs(current - previous),
        ).alias("steps"),
    )
    return (
        explode_by_product(deltas_df, "steps", "step")
        .groupBy("hour_start", "product_id")
        .agg(
            count("*").alias("steps"),
            count_if(col("step") > 0).alias("moved"),
            avg("step").alias("mean_step"),
            F.max("step").alias("max_step"),
        )
    )


def estimate_multiplier_quantiles(
    messages_df: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Count multipliers and estimate their 5th, 50th and 95th percentiles per hour and product.

    The percentiles come from mergeable sketches with a relative rank error of at most 1/`accuracy`.
    """
    multipliers_df = explode_by_product(
        customer_models(deduplicate_valid_messages(messages_df), "publish_ts")
    )
    stats_df = multipliers_df.groupBy(
        floor_time("publish_ts", HOUR).alias("hour_start"), "product_id"
    ).agg(
        count("*").alias("multipliers"),
        percentile_approx("multiplier", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    quantiles = [
        col("q")[position].alias(name)
        for position, name in enumerate(["p05", "p50", "p95"])
    ]
    return stats_df.select("hour_start", "product_id", "multipliers", *quantiles)


def compute_message_coverage(
    messages_df: DataFrame,
    customers_df: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Count each valid message's total and skipped rows, and its distinct, known and potentially active customers."""
    decoded_df = with_columns_once(
        deduplicate_valid_messages(messages_df),
        listed_rows=payload_row_count(),
        ids=full_row_customers(),
    )
    message_customers_df = decoded_df.withColumn(
        "skipped_rows", col("listed_rows") - size("ids")
    ).select(
        "msg_id",
        "listed_rows",
        "skipped_rows",
        explode_outer(array_distinct("ids")).alias("customer_id"),
    )
    # Every empty model has a null customer id; salt the join key with the message id to avoid skew.
    message_customers_df = message_customers_df.withColumn(
        "lane", when(col("customer_id").isNull(), col("msg_id")).otherwise(0)
    )
    seeds_df = with_columns_once(
        customers_df.select("customer_id", "seed"), lane=lit(0).cast("bigint")
    )
    return (
        message_customers_df.join(seeds_df, ["customer_id", "lane"], "left")
        .groupBy("msg_id", "listed_rows", "skipped_rows")
        .agg(
            count("customer_id").alias("customers"),
            count("seed").alias("known"),
            count_if(rules.is_active(lit(MAX_DAY_FACTOR))).alias("reachable"),
        )
    )
