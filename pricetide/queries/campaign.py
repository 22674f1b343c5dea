"""Batch campaign scoring and reports on projected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import campaign_audits, campaign_reports, campaign_runs, scoring
from pricetide.sources.inputs import read_table, read_tables
from pricetide.sources.warehouse import Warehouse

_STORED_MODEL_INPUTS = (
    "campaign_ticks",
    "customer_master",
    "product_catalog",
    "campaign_model",
)
_TOPIC_INPUTS = (
    "model_messages",
    "campaign_ticks",
    "customer_master",
    "product_catalog",
)


def offer_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score offers with the stored model and return the sales and prices by tick, customer and product."""
    return scoring.score_stored_model(
        *read_tables(spark, data_dir, *_STORED_MODEL_INPUTS)
    )


def campaign_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sales table by replaying the stored model topic, recording the model used for each sale."""
    inputs = read_tables(spark, data_dir, *_TOPIC_INPUTS)
    return campaign_runs.backfill_sales(
        Warehouse.scratch(spark), "sales", *inputs
    ).read()


def campaign_orders_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the campaign and convert its sales, which have no order id, to new order lines."""
    sales = campaign_sales_backfill(spark, data_dir)
    return campaign_runs.convert_sales_to_orders(
        sales, *read_tables(spark, data_dir, "campaign_ticks", "order_lines")
    )


def feeds_to_campaign_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customers and products from their feeds, score the campaign, then store and aggregate its sales."""
    table_names = (
        "customer_master",
        "customer_feed",
        "product_catalog",
        "product_feed",
        "campaign_ticks",
        "campaign_model",
    )
    sales_table = campaign_runs.run_campaign_from_feeds(
        Warehouse.scratch(spark), *read_tables(spark, data_dir, *table_names)
    )
    return campaign_runs.aggregate_sales_by_tick_and_product(sales_table.read())


def tick_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate replay ticks for every day covered by the model topic."""
    return campaign_runs.generate_replay_ticks(
        read_table(spark, data_dir, "model_messages")
    )


def campaign_tick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer reach, buyer count and discount cost per tick."""
    return campaign_reports.summarize_ticks(
        *read_tables(spark, data_dir, *_STORED_MODEL_INPUTS)
    )


def campaign_model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales under the stored model against a no-model baseline."""
    return campaign_reports.compute_model_lift(
        *read_tables(spark, data_dir, *_STORED_MODEL_INPUTS)
    )


def activity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how reach and sales would change with the activity threshold, for every day factor."""
    inputs = read_tables(
        spark, data_dir, "customer_master", "product_catalog", "campaign_model"
    )
    return campaign_reports.sweep_activity_thresholds(*inputs)


def campaign_late_model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that used a stale model due to a late-arriving message, and report what a backfill would change."""
    inputs = read_tables(spark, data_dir, *_TOPIC_INPUTS)
    return campaign_audits.late_model_cost(*inputs)


def sale_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the applied multipliers from the sale topic's prices to detect a model whose keys never match."""
    return campaign_audits.discounts_given(
        *read_tables(spark, data_dir, "sale_messages", "product_feed")
    )
