"""Batch campaign runs that persist their sales, and tick schedule generation for replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from pricetide.functions.draws import uniform_int
from pricetide.functions.numbers import zero_pad
from pricetide.functions.text_forms import is_full_match
from pricetide.functions.utc import DAY, HOUR, MINUTE, add_seconds, floor_time
from pricetide.operators.ordered import with_row_number
from pricetide.plans import models
from pricetide.plans.campaign_rules import (
    MAX_DAY_FACTOR,
    MIN_DAY_FACTOR,
    TICK_SECONDS,
    CampaignRules,
)
from pricetide.plans.feeds import CUSTOMER_FEED, PRODUCT_FEED
from pricetide.plans.merges import upsert_records
from pricetide.plans.scoring import score_message_models, score_stored_model
from pricetide.session import run_concurrently
from pricetide.sources.scratch import stage
from pricetide.sources.specs import ID_WIDTHS, ORDERS
from pricetide.sources.versioned import VersionedTable
from pricetide.sources.warehouse import Warehouse

_SALE_KEY_SCHEMA = "tick_id bigint, customer_id string, product_id string"
_SALE_TERMS_SCHEMA = "multiplier double, product_price double, order_quantity bigint"
_LOOKBACK_SECONDS = (HOUR, DAY, 30 * DAY, 365 * DAY)


def generate_replay_ticks(messages: DataFrame) -> DataFrame:
    """Generate ticks covering each UTC day that has messages.

    Each tick has a sequence number, a pseudorandom day factor and the message count since the previous tick.
    """
    ticks_per_day = DAY // TICK_SECONDS
    periods = stage(
        messages.groupBy(
            floor_time("publish_ts", TICK_SECONDS).alias("period_start")
        ).agg(count_distinct("msg_id").alias("messages"))
    )
    days = with_row_number(
        periods.select(floor_time("period_start", DAY).alias("day")).distinct(),
        ["day"],
        "day_no",
    )
    ticks = days.withColumn(
        "turn", explode(sequence(lit(0), lit(ticks_per_day - 1)))
    ).select(
        add_seconds("day", col("turn") * TICK_SECONDS).alias("tick_ts"),
        (col("day_no") * ticks_per_day + col("turn")).alias("tick_no"),
    )
    message_counts = periods.select(
        add_seconds("period_start", TICK_SECONDS).alias("tick_ts"), "messages"
    )
    return ticks.join(message_counts, "tick_ts", "left").select(
        "tick_ts",
        "tick_no",
        uniform_int(MIN_DAY_FACTOR, MAX_DAY_FACTOR, "day_factor", "tick_ts").alias(
            "day_factor"
        ),
        coalesce("messages", lit(0)).alias("messages"),
    )


def score_ticks_from_topic(
    ticks: DataFrame,
    latest_messages: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: CampaignRules,
) -> DataFrame:
    """Score ticks using an as-of join to the latest message per minute. Only models used by a tick are decoded."""
    matched_ticks = stage(models.join_models_asof(ticks, latest_messages))
    decoded = stage(
        models.customer_models(
            latest_messages.join(matched_ticks, "msg_id", "left_semi"), "msg_id"
        )
    )
    return score_message_models(matched_ticks, customers, products, decoded, rules)


def filter_messages_for_ticks(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """Filter messages to the time range containing the ticks' models, using a predicate that can be pushed down.

    The lookback widens until it includes a valid message before the first tick's minute, falling back to all history.
    """
    minute = unix_seconds(floor_time("tick_ts", MINUTE))
    first_minute, last_minute = ticks.agg(F.min(minute), F.max(minute)).first()
    if first_minute is None:
        return messages.limit(0)

    def is_before(epoch_seconds: int) -> Column:
        return col("publish_ts") < timestamp_seconds(lit(epoch_seconds))

    for lookback in _LOOKBACK_SECONDS:
        recent = messages.filter(~is_before(first_minute - lookback))
        if not models.filter_valid_messages(
            recent.filter(is_before(first_minute))
        ).isEmpty():
            return recent.filter(is_before(last_minute))
    return messages.filter(is_before(last_minute))


def backfill_sales(
    warehouse: Warehouse,
    table_name: str,
    messages: DataFrame,
    ticks: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    tick_range: tuple[int, int] | None = None,
    rules: CampaignRules = CampaignRules(),
) -> VersionedTable:
    """Replay the stored topic, including late messages, into a sales table that records the model used.

    `tick_range` is an inclusive `tick_id` range and limits the topic scan to the messages those ticks need.
    Only the selected ticks' partitions are overwritten, including those that no longer have any sales.
    """
    schema = f"{_SALE_KEY_SCHEMA}, msg_id bigint, {_SALE_TERMS_SCHEMA}"
    path = warehouse.path("campaign", table_name)
    table = VersionedTable(
        warehouse.spark, path, schema, col("tick_id"), rebalance=False
    )
    selected_ticks = (
        ticks
        if tick_range is None
        else ticks.filter(col("tick_id").between(*tick_range))
    )
    candidates = (
        messages
        if tick_range is None
        else filter_messages_for_ticks(messages, selected_ticks)
    )
    latest, invalid = models.split_latest_and_excluded(
        models.validate_messages(candidates), col("reason").isNull()
    )
    sales, tick_ids, _ = run_concurrently(
        warehouse.spark,
        lambda: score_ticks_from_topic(
            selected_ticks, latest, customers, products, rules
        ),
        lambda: table.partitions_of(selected_ticks),
        lambda: models.quarantine_invalid_messages(warehouse.location, invalid),
    )
    table.replace(sales, tick_ids)
    return table


def run_campaign_from_feeds(
    warehouse: Warehouse,
    customers: DataFrame,
    customer_feed: DataFrame,
    products: DataFrame,
    product_feed: DataFrame,
    ticks: DataFrame,
    model: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> VersionedTable:
    """Upsert customers and products from their feeds, score the stored model and write the sales.

    Each stage is atomic and idempotent, so an interrupted pipeline can safely be rerun.
    """
    current_customers, current_products = run_concurrently(
        warehouse.spark,
        lambda: upsert_records(warehouse, CUSTOMER_FEED, customers, customer_feed),
        lambda: upsert_records(warehouse, PRODUCT_FEED, products, product_feed),
    )
    table = warehouse.versioned(
        "campaign", "stored_model_sales", f"{_SALE_KEY_SCHEMA}, {_SALE_TERMS_SCHEMA}"
    )
    table.replace(
        score_stored_model(ticks, current_customers, current_products, model, rules)
    )
    return table


def aggregate_sales_by_tick_and_product(sales: DataFrame) -> DataFrame:
    """Count sales and sum their unit prices by tick and product."""
    return sales.groupBy("tick_id", "product_id").agg(
        count("*").alias("sales"), F.sum("product_price").alias("price_total")
    )


def convert_sales_to_orders(
    sales: DataFrame, ticks: DataFrame, lines: DataFrame
) -> DataFrame:
    """Convert campaign sales to order lines, with one order per tick and customer, dated at the tick's timestamp.

    Order IDs are assigned by time, tick and customer, continuing from the highest numeric order ID in `lines`.
    """
    order_keys = ["tick_id", "customer_id"]
    dates = ticks.select("tick_id", col("tick_ts").alias("order_date"))
    orders = sales.select(order_keys).distinct().join(dates, "tick_id")
    numeric_id = when(
        is_full_match(col("order_id"), "[0-9]{1,30}"),
        col("order_id").cast("decimal(30,0)"),
    )
    next_id = coalesce(lines.agg(F.max(numeric_id) + 1).scalar(), lit(0))
    order_id = zero_pad(next_id + col("serial"), ID_WIDTHS["order_id"])
    numbered_orders = with_row_number(
        orders, ["order_date", *order_keys], "serial"
    ).withColumn("order_id", order_id)
    # Force a sort-merge join: sales compress so well that Spark's file size estimate would broadcast millions of rows.
    return sales.join(numbered_orders.hint("merge"), order_keys).select(ORDERS.columns)
