"""Post-campaign audits of the impact of late-arriving models and the discounts actually applied."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from pricetide.plans import models
from pricetide.plans.campaign_rules import DISCOUNT_PER_MULTIPLIER, CampaignRules
from pricetide.plans.campaign_runs import score_ticks_from_topic
from pricetide.plans.order_checks import enrich_with_list_price
from pricetide.plans.sale_format import decode_sale_messages, filter_valid_sales
from pricetide.session import run_concurrently
from pricetide.sources.scratch import stage

# Floating-point tolerance for comparing multipliers derived from prices.
_MULTIPLIER_TOLERANCE = 1e-9


def late_model_cost(
    messages: DataFrame,
    ticks: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Compare live and replayed sales for ticks whose model arrived too late for the live campaign.

    Only these ticks are scored, since a backfill would change no others. The `total` columns sum unit prices.
    """
    on_time, late = models.split_latest_and_excluded(
        models.filter_valid_messages(messages), ~models.is_late()
    )
    replayed = models.get_latest_per_window(on_time.unionByName(late), "payload")
    affected_ticks = stage(
        models.join_models_asof(ticks, replayed)
        .join(late, "msg_id", "left_semi")
        .select(ticks.columns)
    )

    def summarize_run(prefix: str, latest_messages: DataFrame) -> DataFrame:
        sales = score_ticks_from_topic(
            affected_ticks, latest_messages, customers, products, rules
        )
        totals = sales.groupBy("tick_id").agg(
            count("*").alias("sales"), F.sum("product_price").alias("total")
        )
        tick_results = models.join_models_asof(affected_ticks, latest_messages).join(
            totals, "tick_id", "left"
        )
        metrics = [
            coalesce(name, lit(0)).alias(f"{prefix}_{name}")
            for name in ("sales", "total")
        ]
        return tick_results.select(
            "tick_id", col("msg_id").alias(f"{prefix}_msg_id"), *metrics
        )

    runs = partial(summarize_run, "live", on_time), partial(
        summarize_run, "replay", replayed
    )
    live, replay = run_concurrently(ticks.sparkSession, *runs)
    return live.join(replay, "tick_id")


def discounts_given(
    messages: DataFrame, product_feed: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Return the count and mean implied multiplier of published sales by day, product and `pricing` category.

    The multiplier is derived by inverting the pricing rule with that day's list price. `pricing` is `list` for no
    discount, `default` or `model` for the multiplier's source, `giveaway` for a price of zero or less, `markup` for
    a price above list, and `unlisted` when there is no positive list price.
    """
    sales = filter_valid_sales(decode_sale_messages(messages.distinct()))
    sale_prices = stage(
        sales.select(
            "product_id", "product_price", col("publish_ts").alias("order_date")
        )
    )
    discount = 1 - try_divide(
        "product_price", when(col("list_price") > 0, col("list_price"))
    )
    multiplier = discount / DISCOUNT_PER_MULTIPLIER
    pricing = (
        when(discount.isNull(), "unlisted")
        .when(F.abs(multiplier) < _MULTIPLIER_TOLERANCE, "list")
        .when(
            F.abs(multiplier - rules.default_multiplier) < _MULTIPLIER_TOLERANCE,
            "default",
        )
        .when(discount >= 1, "giveaway")
        .when(discount < 0, "markup")
        .otherwise("model")
    )
    return (
        enrich_with_list_price(sale_prices, product_feed)
        .groupBy(
            col("order_day").alias("sale_day"), "product_id", pricing.alias("pricing")
        )
        .agg(count("*").alias("sales"), avg(multiplier).alias("mean_multiplier"))
    )
