"""End-to-end pipeline from order history to sales: train a model, publish it, and run the campaign that consumes it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    map_from_entries,
    struct,
)

from pricetide.functions.utc import MINUTE, add_seconds, day_start
from pricetide.learning.propensity import predict_purchase_propensity
from pricetide.operators.fan_out import fan_out
from pricetide.plans.campaign_rules import CampaignRules
from pricetide.plans.scoring import model_map, multiplier_or_default
from pricetide.plans.stored_model import ROWS_PER_MESSAGE, publish_rows
from pricetide.sources.topics import FolderTopic
from pricetide.sources.versioned import VersionedTable
from pricetide.streaming.live_campaign import MergedModelCampaign
from pricetide.streaming.sale_topic import SaleIngestJob


def roll_out_model(
    location: str,
    order_lines_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    ticks_df: DataFrame,
    cutoff: date,
    rules: CampaignRules = CampaignRules(),
    rows_per_message: int = ROWS_PER_MESSAGE,
) -> DataFrame:
    """Run the pipeline under `location` and report what the two topic consumers received per customer and product.

    The report contains the `multiplier` received, the number of `sales` received, and their `price_total`. The model
    is timestamped at the cutoff, or earlier if needed, so that all its messages are in effect at the first tick.

    To resume after an interruption, rerun with the same location. The model is trained only once, republished
    messages keep their ids, and both consumers deduplicate by id.
    """
    spark = order_lines_df.sparkSession
    model_table = VersionedTable(
        spark,
        f"{location}/trained_model",
        "customer_id string, multipliers array<double>",
    )
    if not model_table.exists():
        model_table.replace(
            predict_purchase_propensity(order_lines_df, customers_df, cutoff)
        )

    model_topic, sale_topic = (
        FolderTopic(spark, f"{location}/{name}")
        for name in ("model_topic", "sale_topic")
    )
    publish_ts = least(
        day_start(cutoff), ticks_df.agg(add_seconds(F.min("tick_ts"), -MINUTE)).scalar()
    )
    publish_rows(
        model_table.read(), model_topic, str(cutoff), rows_per_message, publish_ts
    )

    campaign = MergedModelCampaign(
        spark, f"{location}/campaign", customers_df, products_df, sale_topic, rules
    )
    campaign.add_ticks(ticks_df)
    campaign.catch_up(model_topic.stream())
    campaign.finish()

    ingest_job = SaleIngestJob(spark, f"{location}/received", products_df)
    ingest_job.catch_up(sale_topic.stream())
    return _build_rollout_report(
        customers_df,
        products_df,
        campaign.newest_multipliers(),
        ingest_job.result(),
        rules,
    )


def _build_rollout_report(
    customers_df: DataFrame,
    products_df: DataFrame,
    models_df: DataFrame,
    sales_df: DataFrame,
    rules: CampaignRules,
) -> DataFrame:
    """Join models and sales at one row per customer before cross joining with the product catalog."""
    totals = struct(
        count("*").alias("sales"), F.sum("product_price").alias("price_total")
    ).alias("totals")
    per_product_df = sales_df.groupBy("customer_id", "product_id").agg(totals)
    totals_by_product = map_from_entries(
        collect_list(struct("product_id", "totals"))
    ).alias("sold")
    per_customer_df = (
        customers_df.select("customer_id")
        .join(
            models_df.select("customer_id", model_map("multipliers").alias("model")),
            "customer_id",
            "left",
        )
        .join(
            per_product_df.groupBy("customer_id").agg(totals_by_product),
            "customer_id",
            "left",
        )
    )
    product_totals = col("sold")[col("product_id")]
    return fan_out(per_customer_df, products_df.select("product_id")).select(
        "customer_id",
        "product_id",
        multiplier_or_default(rules).alias("multiplier"),
        coalesce(product_totals["sales"], lit(0)).alias("sales"),
        coalesce(product_totals["price_total"], lit(0.0)).alias("price_total"),
    )
