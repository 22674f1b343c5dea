"""Queries over the model topic and the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import model_monitoring, models, stored_model
from pricetide.sources.inputs import read_table, read_tables
from pricetide.sources.scratch import new_scratch_path
from pricetide.sources.topics import FolderTopic
from pricetide.sources.warehouse import Warehouse


def model_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid model message into one multiplier per customer and product."""
    return models.explode_models(read_table(spark, data_dir, "model_messages"))


def model_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid model messages with their rejection reasons."""
    validated_df = models.validate_messages(
        read_table(spark, data_dir, "model_messages")
    )
    return models.quarantine_invalid_messages(
        new_scratch_path(spark, "warehouse"), validated_df
    ).read()


def latest_model_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid model in each one-minute window of the stored topic."""
    return models.get_latest_models(read_table(spark, data_dir, "model_messages"))


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table of multipliers and their validity intervals."""
    return models.write_model_history(
        Warehouse.scratch(spark), read_table(spark, data_dir, "model_messages")
    )


def asof_model_for_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the active model and its age at each tick using an as-of join."""
    ticks_df, messages_df = read_tables(
        spark, data_dir, "campaign_ticks", "model_messages"
    )
    return models.join_models_asof(
        ticks_df.drop("day_factor"),
        models.get_latest_per_window(models.filter_valid_messages(messages_df)),
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in customer multipliers between consecutive messages, per hour and product."""
    return model_monitoring.compute_multiplier_drift(
        read_table(spark, data_dir, "model_messages")
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each message's skipped rows and its known and reachable customers."""
    return model_monitoring.compute_message_coverage(
        *read_tables(spark, data_dir, "model_messages", "customer_master")
    )


def approx_multiplier_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the published multipliers per hour and product."""
    return model_monitoring.estimate_multiplier_quantiles(
        read_table(spark, data_dir, "model_messages")
    )


def model_lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up multipliers for each customer's purchased products, flagging fallbacks to the default."""
    return stored_model.look_up_purchase_multipliers(
        *read_tables(spark, data_dir, "order_lines", "campaign_model")
    )


def model_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored model as model messages, then read them back and decode them."""
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic(spark, warehouse.path("topics", "models"))
    stored_model.publish_model(
        warehouse, read_table(spark, data_dir, "campaign_model"), topic
    )
    return stored_model.read_published_rows(topic)


def model_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored model rows with unmatched keys, invalid values or discounts that make the product free."""
    input_dfs = read_tables(
        spark, data_dir, "campaign_model", "customer_master", "product_catalog"
    )
    return stored_model.audit_model(*input_dfs)


def best_offers_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three offers for each customer reachable by email."""
    input_dfs = read_tables(
        spark, data_dir, "customer_master", "product_catalog", "campaign_model"
    )
    return stored_model.get_top_offers(*input_dfs)
