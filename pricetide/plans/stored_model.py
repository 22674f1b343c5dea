"""Query, audit and publish the stored model, which has one multiplier per customer and product.

Ids are always compared as exact strings, so `3`, `03` and `product_03` are three different products.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    every,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from pricetide.functions.numbers import is_finite
from pricetide.plans.campaign_rules import (
    DISCOUNT_PER_MULTIPLIER,
    CampaignRules,
    sale_price,
)
from pricetide.plans.model_format import MODEL_PRODUCTS, encode_payload, encode_row
from pricetide.plans.models import customer_models, filter_valid_messages
from pricetide.sources.scratch import stage
from pricetide.sources.topics import FolderTopic, Topic
from pricetide.sources.warehouse import Warehouse

ROWS_PER_MESSAGE = 1_000
_MODEL_KEY = ["customer_id", "product_id"]


def look_up_purchase_multipliers(
    lines: DataFrame, model: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Return the line count, multiplier and multiplier source for each customer-product pair in `lines`.

    An invalid stored multiplier is returned as null and never falls back to the default.
    """
    purchase_counts = lines.groupBy(_MODEL_KEY).agg(count("*").alias("lines"))
    model_entries = model.select(*_MODEL_KEY, "multiplier", lit(True).alias("has_pair"))
    model_customers = model.select(
        "customer_id", lit(True).alias("has_customer")
    ).distinct()
    stored_multiplier = when(is_finite("multiplier"), col("multiplier"))
    source = when(col("has_pair"), "model").when(col("has_customer"), "product_default")
    return (
        purchase_counts.join(model_entries, _MODEL_KEY, "left")
        .join(model_customers, "customer_id", "left")
        .select(
            *_MODEL_KEY,
            "lines",
            when(col("has_pair"), stored_multiplier)
            .otherwise(rules.default_multiplier)
            .alias("multiplier"),
            source.otherwise("customer_default").alias("source"),
        )
    )


def get_top_offers(
    customers: DataFrame, products: DataFrame, model: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` offers by multiplier for each customer with an email address, breaking ties by product id.

    Each window partition is bounded by the size of the catalog.
    """
    customers_with_email = customers.filter(col("customer_email") != "").select(
        "customer_id", "customer_email"
    )
    candidates = model.filter(is_finite("multiplier") & (col("multiplier") > 0)).join(
        products.select("product_id", "product_price"), "product_id"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("multiplier"), "product_id"
    )
    return (
        candidates.withColumn("offer_rank", row_number().over(rank_window))
        .filter(col("offer_rank") <= top_n)
        .join(customers_with_email, "customer_id")
        .select(
            "customer_id",
            "offer_rank",
            "customer_email",
            "product_id",
            "multiplier",
            sale_price(col("product_price"), col("multiplier")).alias("offer_price"),
        )
    )


def audit_model(
    model: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find model rows that have unknown ids or invalid multipliers, or that produce a non-positive price or a markup."""
    multiplier = col("multiplier")
    finding = (
        when(col("is_known").isNull(), "unknown_customer")
        .when(col("product_price").isNull(), "unknown_product")
        .when(multiplier.isNull() | ~is_finite(multiplier), "unusable")
        .when(multiplier >= 1 / DISCOUNT_PER_MULTIPLIER, "giveaway")
        .when(multiplier < 0, "negative")
    )
    price = when(
        col("finding").isin("giveaway", "negative"),
        sale_price(col("product_price"), multiplier),
    )
    return (
        model.join(
            customers.select("customer_id", lit(True).alias("is_known")),
            "customer_id",
            "left",
        )
        .join(products.select("product_id", "product_price"), "product_id", "left")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .select(*_MODEL_KEY, "finding", price.alias("sale_price"))
    )


def build_model_rows(
    model: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Pivot the model to one message row of ten `multipliers` per customer, filling missing values with the default.

    `usable` is true if all of the customer's stored multipliers for those products are non-null and finite.
    """
    multiplier = col("multiplier")
    product_multipliers = [
        coalesce(
            F.max(when(col("product_id") == product_id, multiplier)),
            lit(rules.default_multiplier),
        )
        for product_id in MODEL_PRODUCTS
    ]
    all_valid = every(multiplier.isNotNull() & is_finite(multiplier))
    return (
        model.filter(col("product_id").isin(*MODEL_PRODUCTS))
        .groupBy("customer_id")
        .agg(
            array(*product_multipliers).alias("multipliers"), all_valid.alias("usable")
        )
    )


def publish_rows(
    model_rows: DataFrame,
    topic: Topic,
    issue: str,
    rows_per_message: int = ROWS_PER_MESSAGE,
    publish_ts: Column | None = None,
) -> None:
    """Publish (`customer_id`, `multipliers`) rows as model messages. `publish_ts` defaults to the current time.

    Rows are hash-partitioned into messages by customer id, so each message holds approximately
    `rows_per_message` rows regardless of model size.
    """
    message_count = max(1, ceil(model_rows.count() / rows_per_message))
    encoded_row = encode_row(col("customer_id"), col("multipliers"))
    messages = model_rows.groupBy(
        pmod(xxhash64("customer_id"), lit(message_count)).cast("string").alias("key")
    ).agg(encode_payload(sort_array(collect_list(encoded_row))).alias("payload"))
    outgoing_messages = (
        messages
        if publish_ts is None
        else messages.withColumn("publish_ts", publish_ts)
    )
    topic.publish(outgoing_messages.withColumn("issue", lit(issue)))


def publish_model(
    warehouse: Warehouse,
    model: DataFrame,
    topic: Topic,
    issue: str = "stored",
    rules: CampaignRules = CampaignRules(),
) -> None:
    """Publish the stored model to a topic, excluding and quarantining customers with any invalid multiplier."""
    model_rows = stage(build_model_rows(model, rules))
    quarantine_table = warehouse.versioned(
        "quarantine", "model_customers", "customer_id string"
    )
    quarantine_table.replace(model_rows.filter(~col("usable")))
    publish_rows(model_rows.filter("usable"), topic, issue)


def read_published_rows(topic: FolderTopic) -> DataFrame:
    """Read a topic's model messages into `customer_id` and `multipliers` using the campaign's decoding logic."""
    return customer_models(filter_valid_messages(topic.read()))
