"""Queries that run a streaming job over all available input and then stop it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans.feeds import FEEDS
from pricetide.plans.sale_format import read_campaign_sales
from pricetide.queries.learning import CUTOFF
from pricetide.sources.inputs import read_table, read_tables, stream_table
from pricetide.sources.scratch import new_scratch_path
from pricetide.sources.topics import FolderTopic
from pricetide.streaming.live_campaign import LiveCampaign, MergedModelCampaign
from pricetide.streaming.model_topic import (
    CustomerModelJob,
    LateModelJob,
    MinuteModelJob,
    ModelGapJob,
)
from pricetide.streaming.order_enrichment import (
    OrderEnrichmentJob,
    land_feeds,
    stream_landed_files,
)
from pricetide.streaming.order_feed import OrderFeedLoadJob
from pricetide.streaming.rollout import roll_out_model
from pricetide.streaming.sale_topic import (
    BookingMatchJob,
    SaleIngestJob,
    SaleSessionizationJob,
    SaleWindowJob,
)


def _run_campaign(
    spark: SparkSession, data_dir: str, kind: type[LiveCampaign | MergedModelCampaign]
) -> FolderTopic:
    location = new_scratch_path(spark, "campaign")
    topic = FolderTopic(spark, f"{location}/sale_topic")
    job = kind(
        spark,
        location,
        *read_tables(spark, data_dir, "customer_master", "product_catalog"),
        topic,
    )
    messages_df, ticks_df = (
        stream_table(spark, data_dir, name)
        for name in ("model_messages", "campaign_ticks")
    )
    job.catch_up(job.combine(messages_df, ticks_df))
    job.finish()
    return topic


def campaign_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the model and tick streams, publish each tick's sales, and read them back."""
    return read_campaign_sales(_run_campaign(spark, data_dir, LiveCampaign))


def campaign_merged_model_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live campaign using each customer's latest multipliers, and read its sales back."""
    return read_campaign_sales(
        _run_campaign(spark, data_dir, MergedModelCampaign), with_model=True
    )


def trained_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model, run the campaign from the model topic, and aggregate the resulting sales."""
    input_dfs = read_tables(
        spark,
        data_dir,
        "order_lines",
        "customer_master",
        "product_catalog",
        "campaign_ticks",
    )
    return roll_out_model(new_scratch_path(spark, "rollout"), *input_dfs, CUTOFF)


def stream_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the latest on-time model once per one-minute window, after the window closes."""
    job = MinuteModelJob(spark, new_scratch_path(spark, "minute-models"))
    job.catch_up(stream_table(spark, data_dir, "model_messages"))
    return job.result().drop("payload")


def stream_late_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late model messages per minute and report whether dropping them changed the selected model."""
    job = LateModelJob(spark, new_scratch_path(spark, "late-models"))
    job.catch_up(stream_table(spark, data_dir, "model_messages"))
    return job.result()


def stream_model_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest multipliers into a table."""
    job = CustomerModelJob(spark, new_scratch_path(spark, "customer-models"))
    job.catch_up(stream_table(spark, data_dir, "model_messages"))
    return job.result()


def stream_model_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps longer than one tick in which no valid model arrived."""
    job = ModelGapJob(spark, new_scratch_path(spark, "model-silences"))
    job.catch_up(stream_table(spark, data_dir, "model_messages"))
    return job.result()


def stream_order_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and load order CSV lines as they arrive."""
    job = OrderFeedLoadJob(spark, new_scratch_path(spark, "order-feed"))
    job.catch_up(stream_table(spark, data_dir, "order_feed"))
    return job.result()


def stream_csv_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feeds as CSV files, stream them, and enrich order lines with point-in-time customer and price data."""
    location = new_scratch_path(spark, "order-enrichment")
    landing_dirs = {feed: f"{location}/landing/{feed.spec.name}" for feed in FEEDS}
    land_feeds(
        {feed: read_table(spark, data_dir, feed.source) for feed in FEEDS},
        landing_dirs,
        location,
    )
    job = OrderEnrichmentJob(
        spark,
        location,
        *read_tables(spark, data_dir, "customer_master", "product_catalog"),
    )
    job.catch_up(stream_landed_files(spark, landing_dirs))
    return job.result()


def stream_sale_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate sale messages into a typed table, enriched with the catalog price."""
    job = SaleIngestJob(
        spark,
        new_scratch_path(spark, "sale-ingest"),
        read_table(spark, data_dir, "product_catalog"),
    )
    job.catch_up(stream_table(spark, data_dir, "sale_messages"))
    return job.result()


def stream_sale_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units and revenue per product over 360-second windows of the sale topic."""
    job = SaleWindowJob(spark, new_scratch_path(spark, "sale-windows"))
    job.catch_up(stream_table(spark, data_dir, "sale_messages"))
    return job.result()


def stream_sale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize sale messages into orders by customer and inactivity gap."""
    job = SaleSessionizationJob(spark, new_scratch_path(spark, "sale-orders"))
    job.catch_up(stream_table(spark, data_dir, "sale_messages"))
    return job.result()


def stream_sale_booking_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each published sale was booked in the order table within an hour."""
    job = BookingMatchJob(spark, new_scratch_path(spark, "booking-match"))
    messages_df, order_lines_df = (
        stream_table(spark, data_dir, name) for name in ("sale_messages", "order_lines")
    )
    job.catch_up(job.combine(messages_df, order_lines_df))
    return job.result()
