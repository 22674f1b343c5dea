"""Machine learning queries over the order history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetide.learning import (
    anomalies,
    backtest,
    discounts,
    forecast,
    propensity,
    recommendations,
    segments,
)
from pricetide.plans import models, stored_model
from pricetide.sources.inputs import read_tables
from pricetide.sources.scratch import new_scratch_path
from pricetide.sources.topics import FolderTopic

# Predictions cover the four weeks from this date, leaving actual orders as a holdout set for evaluation.
CUTOFF = date(2024, 6, 3)

_SHOP = ("order_lines", "customer_master", "product_catalog")


def campaign_model_train(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict ten purchase probabilities per customer and publish them as model messages."""
    model_df = propensity.predict_purchase_propensity(
        *read_tables(spark, data_dir, "order_lines", "customer_master"), cutoff
    )
    stored_model.publish_rows(
        model_df,
        FolderTopic(spark, new_scratch_path(spark, "model-topic")),
        str(cutoff),
    )
    return models.explode_by_product(model_df)


def campaign_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the stored model ranks each product's actual buyers."""
    return backtest.backtest_model(
        *read_tables(spark, data_dir, "campaign_model", *_SHOP)
    )


def customer_lapse_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each past buyer's churn risk, where churn means no order in the next four weeks."""
    return propensity.predict_churn_risk(
        *read_tables(spark, data_dir, "order_lines", "customer_master"), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend the top three products that each buyer has not yet purchased."""
    return recommendations.recommend(*read_tables(spark, data_dir, *_SHOP), cutoff)


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each catalog product's daily units over a four-week horizon."""
    return forecast.forecast_demand(
        *read_tables(spark, data_dir, "order_lines", "product_catalog"), cutoff
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into six segments by product mix."""
    return segments.segment_customers(*read_tables(spark, data_dir, *_SHOP))


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit purchase quantity as a function of discount for each product."""
    return discounts.fit_discount_response(
        *read_tables(spark, data_dir, "order_lines", "product_catalog")
    )


def discount_trial_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a discount's treatment effect on units and revenue per product, using the randomized offers."""
    return discounts.estimate_trial_effects(
        *read_tables(spark, data_dir, "discount_offers", "product_catalog")
    )


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the purchase uplift from a discount per customer and product."""
    return discounts.estimate_uplift(
        *read_tables(spark, data_dir, "order_lines", "customer_master", "product_feed")
    )


def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders for review by how anomalous their prices, quantities and timing are."""
    return anomalies.rank_anomalous_orders(*read_tables(spark, data_dir, *_SHOP))
