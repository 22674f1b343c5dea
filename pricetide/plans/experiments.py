"""Deterministic customer sampling and synthetic data for offer experiments and test environments."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, least, lit, when

from pricetide.functions.draws import uniform_int, portable_uniform_int
from pricetide.functions.numbers import zero_pad
from pricetide.functions.utc import MINUTE, add_seconds
from pricetide.operators.ordered import with_row_number
from pricetide.operators.sampling import sample_in_order, sample_positions, sample_rows
from pricetide.plans.exports import export_tables
from pricetide.plans.loads import load_files
from pricetide.sources.specs import CUSTOMERS, ID_WIDTHS, ORDERS, PRODUCTS
from pricetide.sources.warehouse import Warehouse

DEFAULT_SALT = "pricetide"
FIRST_SLOT = datetime(2025, 5, 1, 9, tzinfo=UTC)
MASKED_SIGNUP = datetime(2025, 5, 1, tzinfo=UTC)
MASKED_EMAIL_BELOW_SEED = 75


def draw_customer_sample(
    customers: DataFrame, size: int = 500, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Sample exactly `size` customers, or return all of them if there are fewer."""
    return sample_rows(customers, "customer_id", size, f"sample|{salt}")


def generate_random_baskets(
    customers: DataFrame,
    products: DataFrame,
    max_size: int = 9,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Explode each customer into rows for 0 to `max_size` distinct catalog products, adding basket size and price.

    Catalog positions are sampled first and then joined, which avoids a cross join of customers and products.
    """
    catalog = with_row_number(
        products.select("product_id", "product_price"), ["product_id"], "position"
    )
    product_count = catalog.count()
    size = least(
        uniform_int(0, max_size, f"basket_size|{salt}", "customer_id"),
        lit(product_count),
    ).cast("int")
    positions = sample_positions(
        col("basket_size"), product_count, f"basket|{salt}", "customer_id"
    )
    items = customers.withColumn("basket_size", size).withColumn(
        "position", explode(positions)
    )
    return items.join(catalog, "position").select(
        *customers.columns, "product_id", "basket_size", "product_price"
    )


def assign_order_slots(
    customers: DataFrame,
    one_in: int = 20,
    first_slot: datetime = FIRST_SLOT,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Sample 1 / `one_in` of customers and assign them numbered order slots in random order, one minute apart."""
    sampled = sample_in_order(
        customers.select("customer_id"), "customer_id", one_in, f"slot|{salt}", "slot"
    )
    return sampled.select(
        zero_pad(col("slot"), ID_WIDTHS["order_id"]).alias("order_id"),
        add_seconds(lit(first_slot), col("slot") * MINUTE).alias("order_date"),
        "customer_id",
    )


def generate_trial_orders(
    customers: DataFrame,
    products: DataFrame,
    max_quantity: int = 5,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Generate order lines for a test environment, with one random basket at list price per order slot."""
    lines = generate_random_baskets(
        assign_order_slots(customers, salt=salt), products, salt=salt
    )
    quantity = uniform_int(
        1, max_quantity, f"quantity|{salt}", "order_id", "product_id"
    )
    return lines.withColumn("order_quantity", quantity).select(ORDERS.columns)


def derive_test_assignments(customers: DataFrame) -> DataFrame:
    """Assign a test bucket, quantity and voucher amount that any system can reproduce from the customer ID."""
    return customers.select(
        "customer_id",
        portable_uniform_int(0, 100, "bucket", "customer_id").alias("bucket"),
        portable_uniform_int(1, 5, "quantity", "customer_id").alias("quantity"),
        (portable_uniform_int(1_000, 10_000, "amount", "customer_id") / 100.0).alias(
            "amount"
        ),
    )


def mask_customers(customers: DataFrame) -> DataFrame:
    """Mask every customer field except `seed`, assigning sequential IDs that preserve the original ID order."""
    numbered = with_row_number(
        customers.select("customer_id", "seed"), ["customer_id"], "serial"
    )
    masked_id = zero_pad(col("serial"), ID_WIDTHS["customer_id"])
    email = concat(lit("cliente_"), masked_id, lit("@example.com"))
    return numbered.select(
        masked_id.alias("customer_id"),
        concat(lit("Cliente "), masked_id).alias("customer_name"),
        when(col("seed") < MASKED_EMAIL_BELOW_SEED, email).alias("customer_email"),
        lit(MASKED_SIGNUP).alias("created_at"),
        "seed",
    )


def populate_trial_warehouse(
    warehouse: Warehouse, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Set up a test environment: write masked customers, the catalog and trial orders as CSV files, and load them.

    The files are ingested into the raw tables through the same code path as real data. Returns the load report.
    """
    masked = mask_customers(customers)
    export_dir = warehouse.path("files", "trial")
    tables = {
        CUSTOMERS: masked,
        PRODUCTS: products,
        ORDERS: generate_trial_orders(masked, products),
    }
    export_tables(warehouse.spark, tables, export_dir)
    return load_files(warehouse, export_dir, FIRST_SLOT.date())
