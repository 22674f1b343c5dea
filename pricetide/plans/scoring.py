"""Campaign scoring: determine which customers buy which products at each tick, and at what price.

Each active customer is offered the whole catalog, so the result can be as large as ticks x customers x
products. Data of that size is never shuffled. Customers who can never be active are filtered out in the scan,
the model is joined while there is still one row per customer, and only then are rows fanned out across
products and ticks.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
)

from pricetide.functions.draws import uniform_int
from pricetide.operators.fan_out import fan_out
from pricetide.plans.campaign_rules import CampaignRules, sale_price
from pricetide.plans.model_format import MODEL_PRODUCTS
from pricetide.session import (
    run_concurrently,
    get_shuffle_partitions,
    repartition_by_key,
)
from pricetide.sources.local import array_literal

SALE_KEY = ["tick_id", "customer_id", "product_id"]
# Each task writes one file per tick, so target this minimum partition size to limit small files.
MIN_OFFERS_PER_TASK = 25_000
_TICKS_PER_ENTRY = 256


def get_reachable_customers(
    customers: DataFrame, ticks: DataFrame, rules: CampaignRules
) -> DataFrame:
    """Return `customer_id` and `seed` for customers who are active at any day factor in `ticks`."""
    factor_bounds = ticks.agg(F.min("day_factor"), F.max("day_factor")).first()
    min_factor, max_factor = (lit(factor).cast("bigint") for factor in factor_bounds)
    return customers.filter(
        rules.is_active(min_factor) | rules.is_active(max_factor)
    ).select("customer_id", "seed")


def model_map(multipliers: Column | str) -> Column:
    """Convert a message row's ten multipliers to a map keyed by product id."""
    return map_from_arrays(array_literal(MODEL_PRODUCTS, "string"), multipliers)


def multiplier_or_default(rules: CampaignRules) -> Column:
    """Look up `product_id` in the nullable `model` map, falling back to the default multiplier."""
    return coalesce(col("model")[col("product_id")], lit(rules.default_multiplier))


def _build_offers(
    audience: DataFrame, products: DataFrame, rules: CampaignRules
) -> DataFrame:
    """Fan out `audience` across products, adding `list_price` and resolving `multiplier` from the nullable `model` map."""
    offers = fan_out(
        audience,
        products.select("product_id", col("product_price").alias("list_price")),
    )
    return offers.withColumn("multiplier", multiplier_or_default(rules)).drop("model")


def _estimate_num_partitions(audience: DataFrame, products: DataFrame) -> int:
    spark = audience.sparkSession
    n_customers, n_products = run_concurrently(spark, audience.count, products.count)
    return min(
        ceil(n_customers * n_products / MIN_OFFERS_PER_TASK) or 1,
        get_shuffle_partitions(spark),
    )


def _sales(offers: DataFrame, rules: CampaignRules, *extra_columns: str) -> DataFrame:
    """Filter active customers' offers to those that convert, adding a price and a deterministic random quantity."""
    return offers.filter(rules.sells(col("multiplier"), col("day_factor"))).select(
        *SALE_KEY,
        *extra_columns,
        "multiplier",
        sale_price(col("list_price"), col("multiplier")).alias("product_price"),
        uniform_int(1, rules.max_quantity, "order_quantity", *SALE_KEY).alias(
            "order_quantity"
        ),
    )


def score_stored_model(
    ticks: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    model: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Compute sales for every tick using a single (`customer_id`, `product_id`, `multiplier`) model of any size."""
    # Store null multipliers as NaN so they neither produce a sale nor fall back to the default.
    map_entry = struct("product_id", coalesce("multiplier", lit(float("nan"))))
    # Keep only catalog products to bound the size of each customer's map.
    customer_models = (
        model.join(products, "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(map_from_entries(collect_list(map_entry)).alias("model"))
    )
    audience = repartition_by_key(
        get_reachable_customers(customers, ticks, rules), "customer_id"
    )
    offers = _build_offers(
        audience.join(customer_models, "customer_id", "left"), products, rules
    )
    # Evaluate each offer once per day factor, and explode it to that factor's ticks only if it converts.
    tick_groups = ticks.groupBy("day_factor", expr(f"tick_id div {_TICKS_PER_ENTRY}"))
    factor_offers = fan_out(
        offers,
        tick_groups.agg(collect_list("tick_id").alias("tick_ids")).select(
            "day_factor", "tick_ids"
        ),
    )
    return _sales(
        factor_offers.filter(rules.is_active(col("day_factor"))).withColumn(
            "tick_id", explode("tick_ids")
        ),
        rules,
    )


def score_message_models(
    ticks: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    models: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Compute sales for ticks that each reference a model by `msg_id` (null if the tick has no model).

    `models` has `msg_id`, `customer_id` and the ten `multipliers`. For ticks where the default multiplier produces
    sales, each customer is joined once to their rows in those ticks' models, then fanned out across the ticks. For
    other ticks, sales are limited to the customers and products in a single message. That small subset is
    repartitioned by tick so that all sales can be written by tick without another shuffle.
    """
    model_ticks = ticks.select("tick_id", "day_factor", "msg_id")
    reachable_customers = get_reachable_customers(customers, model_ticks, rules)
    is_active = rules.is_active(col("day_factor"))
    default_sells = rules.default_sells(col("day_factor"))

    def build_full_audience_offers() -> DataFrame:
        effective_models = models.join(
            model_ticks.filter(default_sells), "msg_id", "left_semi"
        ).groupBy("customer_id")
        customer_models = effective_models.agg(
            map_from_entries(collect_list(struct("msg_id", "multipliers"))).alias(
                "by_message"
            )
        )
        audience = reachable_customers.join(customer_models, "customer_id", "left")
        audience = audience.repartition(
            _estimate_num_partitions(reachable_customers, products), "customer_id"
        )
        customer_ticks = fan_out(audience, model_ticks.filter(default_sells)).filter(
            is_active
        )
        model = model_map(col("by_message")[col("msg_id")])
        return _build_offers(
            customer_ticks.withColumn("model", model).drop("by_message"),
            products,
            rules,
        )

    def build_targeted_offers() -> DataFrame:
        customer_ticks = (
            model_ticks.filter(~default_sells)
            .join(models.join(reachable_customers, "customer_id"), "msg_id")
            .filter(is_active)
        )
        audience = (
            repartition_by_key(customer_ticks, "tick_id")
            .withColumn("model", model_map("multipliers"))
            .drop("multipliers")
        )
        return _build_offers(
            audience, products.filter(col("product_id").isin(*MODEL_PRODUCTS)), rules
        )

    offers = DataFrame.unionByName(
        *run_concurrently(
            ticks.sparkSession, build_full_audience_offers, build_targeted_offers
        )
    )
    return _sales(offers, rules, "msg_id")


def score_customer_models(
    ticks: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    versions: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Compute sales using each customer's latest multipliers as of each tick, recording the source in `model_msg_id`.

    `versions` has `msg_id` and the ten `multipliers` for each `customer_id` and `visible_from`. Each customer's window
    partition therefore has at most one row per minute, plus a sentinel row for the period before their first message.
    """
    reachable_customers = get_reachable_customers(customers, ticks, rules)
    customer_models = versions.select(
        "customer_id",
        "visible_from",
        col("msg_id").alias("model_msg_id"),
        "multipliers",
    )
    validity_intervals = (
        customer_models.join(reachable_customers, "customer_id")
        .unionByName(reachable_customers, allowMissingColumns=True)
        .repartition(
            _estimate_num_partitions(reachable_customers, products), "customer_id"
        )
        .withColumn(
            "until",
            lead("visible_from").over(
                Window.partitionBy("customer_id").orderBy("visible_from")
            ),
        )
    )
    tick_ts = col("tick_ts")
    day_factor = col("day_factor")
    has_started = coalesce(
        col("visible_from") <= tick_ts, rules.default_sells(day_factor)
    )
    has_ended = (col("until") <= tick_ts).eqNullSafe(True)
    customer_ticks = fan_out(
        validity_intervals, ticks.select("tick_id", "tick_ts", "day_factor")
    )
    audience = customer_ticks.filter(
        has_started & ~has_ended & rules.is_active(day_factor)
    )
    offers = _build_offers(
        audience.withColumn("model", model_map("multipliers")), products, rules
    )
    return _sales(offers, rules, "model_msg_id")
