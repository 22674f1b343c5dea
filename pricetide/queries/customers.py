"""Customer reports and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import customers, experiments, identity, lookalikes
from pricetide.sources.inputs import read_table, read_tables


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value (RFM) and favourite product."""
    return customers.build_value_profiles(
        *read_tables(spark, data_dir, "customer_master", "order_lines")
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that orders in each subsequent month."""
    return customers.compute_cohort_retention(
        *read_tables(spark, data_dir, "customer_master", "order_lines")
    )


def seed_band_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a customer's seed correlates with their actual order volume."""
    return customers.summarize_response_by_seed_band(
        *read_tables(spark, data_dir, "customer_master", "order_lines")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by a shared email address."""
    return identity.identity_clusters(
        *read_tables(spark, data_dir, "customer_master", "customer_feed")
    )


def campaign_lookalike_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's similarity to the campaign audience based on shared product purchases."""
    return lookalikes.compute_lookalike_scores(
        *read_tables(spark, data_dir, "order_lines", "customer_master")
    )


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 500 customers."""
    return experiments.draw_customer_sample(
        read_table(spark, data_dir, "customer_master")
    )


def sample_products_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a deterministic basket of 0 to 9 distinct catalog products for each customer."""
    customer_master, products = read_tables(
        spark, data_dir, "customer_master", "product_catalog"
    )
    return experiments.generate_random_baskets(
        customer_master.select("customer_id"), products
    )


def sample_slot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign numbered order slots to 5% of customers, in random order at one-minute intervals."""
    return experiments.assign_order_slots(
        read_table(spark, data_dir, "customer_master")
    )


def sample_trial_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic order lines for a test environment from the real customers and catalog."""
    return experiments.generate_trial_orders(
        *read_tables(spark, data_dir, "customer_master", "product_catalog")
    )


def customer_keyed_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a deterministic test bucket, quantity and voucher amount from each customer's id."""
    return experiments.derive_test_assignments(
        read_table(spark, data_dir, "customer_master")
    )


def customer_masked_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a masked copy of the customer table for testing, with sequential ids and no PII."""
    return experiments.mask_customers(read_table(spark, data_dir, "customer_master"))
