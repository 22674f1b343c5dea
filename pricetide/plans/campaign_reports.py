"""Aggregate campaign projections for a stored model, computed without materializing individual sales.

Ticks with the same day factor have the same outcome, as do all offers that use the default multiplier.
Only model rows are therefore evaluated, once per distinct factor; the remaining offers are counted by
subtraction from the active customer count. Cost scales with model size rather than customers x products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, least, lit, when

from pricetide.operators.fan_out import fan_out
from pricetide.plans.campaign_rules import (
    DISCOUNT_PER_MULTIPLIER,
    MAX_DAY_FACTOR,
    MIN_DAY_FACTOR,
    CampaignRules,
    activity_score,
    sale_price,
)
from pricetide.plans.scoring import get_reachable_customers
from pricetide.session import repartition_by_key
from pricetide.sources.local import array_literal
from pricetide.sources.scratch import materialize

SWEEP_THRESHOLDS = (0, 25, 50, 75, 100, 150)
_REACH_METRICS = ("active", "buyers", "sales")


def _coalesce_zero(name: str) -> Column:
    return coalesce(name, lit(0)).alias(name)


def _sales_value(count: Column, price: Column) -> Column:
    """Return `count * price`, or zero when there are no sales, even if the price is not finite."""
    return when(count > 0, count * price).otherwise(0.0)


def _count_ticks_by_day_factor(ticks: DataFrame) -> DataFrame:
    """Return the number of `ticks` for each `day_factor`."""
    return materialize(ticks.groupBy("day_factor").agg(F.count("*").alias("ticks")))


class _OutcomeAggregator:
    """Aggregates campaign outcomes by product or by seed for each row of `factors`."""

    def __init__(
        self,
        factors: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        model: DataFrame,
        rules: CampaignRules,
    ):
        day_factor = col("day_factor")
        audience = get_reachable_customers(customers, factors, rules)
        seed_counts = audience.groupBy("seed").agg(F.count("*").alias("active"))
        self.prices = products.select("product_id", "product_price")
        offers = repartition_by_key(
            model.join(self.prices, "product_id"), "customer_id"
        ).join(audience, "customer_id")

        self.factor_columns = factors.columns
        self.active = fan_out(seed_counts, factors).filter(rules.is_active(day_factor))
        self.named = fan_out(offers, factors).filter(rules.is_active(day_factor))
        self.sells = rules.sells(col("multiplier"), day_factor)
        self.default_sales = rules.default_sells(day_factor).cast("bigint")

    def by_product(self) -> DataFrame:
        """Return `product_price` and per-tick sales for each product and each factor with active customers.

        `unmodelled` counts baseline sales without a model, `defaulted` counts sales at the default multiplier,
        and `sold` counts sales at a model multiplier, with their total `discounts` and revenue (`takings`).
        """
        discount = col("product_price") * col("multiplier") * DISCOUNT_PER_MULTIPLIER
        model_totals = self.named.groupBy("day_factor", "product_id").agg(
            F.count("*").alias("named"),
            count_if(self.sells).alias("sold"),
            F.sum(when(self.sells, discount)).alias("discounts"),
            F.sum(
                when(self.sells, sale_price(col("product_price"), col("multiplier")))
            ).alias("takings"),
        )
        grid = fan_out(
            self.prices,
            self.active.groupBy(self.factor_columns).agg(
                F.sum("active").alias("active")
            ),
        )
        return grid.join(model_totals, ["day_factor", "product_id"], "left").select(
            *grid.columns,
            *map(_coalesce_zero, ["sold", "discounts", "takings"]),
            (self.default_sales * col("active")).alias("unmodelled"),
            (self.default_sales * (col("active") - _coalesce_zero("named"))).alias(
                "defaulted"
            ),
        )

    def by_seed(self) -> DataFrame:
        """Return partial counts that sum to `active` customers, `buyers` and `sales` per `seed` and `day_factor`.

        Baseline rows count all customers as if there were no model; adjustment rows correct for those in the model.
        """
        baseline_sales = self.default_sales * self.prices.count()
        baseline_buyer_flag = (baseline_sales > 0).cast("bigint")
        active = col("active")
        baseline = self.active.withColumns(
            {"buyers": active * baseline_buyer_flag, "sales": active * baseline_sales}
        )
        adjustments = (
            self.named.groupBy("customer_id", "seed", "day_factor")
            .agg(
                (count_if(self.sells) - self.default_sales * F.count("*")).alias(
                    "sales"
                )
            )
            .withColumn(
                "buyers",
                (baseline_sales + col("sales") > 0).cast("bigint")
                - baseline_buyer_flag,
            )
        )
        return baseline.unionByName(adjustments, allowMissingColumns=True).select(
            "seed", "day_factor", *_REACH_METRICS
        )


def summarize_ticks(
    ticks: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    model: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Return active customers, buyers, sales, sales value at list price and total discount for each tick."""
    aggregator = _OutcomeAggregator(
        _count_ticks_by_day_factor(ticks), customers, products, model, rules
    )
    price = col("product_price")
    default_sales = col("defaulted")
    default_discount = price * rules.default_multiplier * DISCOUNT_PER_MULTIPLIER
    amounts = aggregator.by_product().select(
        "day_factor",
        _sales_value(col("sold") + default_sales, price).alias("list_total"),
        (col("discounts") + _sales_value(default_sales, default_discount)).alias(
            "discount_total"
        ),
    )
    metric_cols = [*_REACH_METRICS, "list_total", "discount_total"]
    metrics = aggregator.by_seed().unionByName(amounts, allowMissingColumns=True)
    totals = metrics.groupBy("day_factor").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )
    return ticks.join(totals, "day_factor", "left").select(
        "tick_id", "day_factor", *map(_coalesce_zero, metric_cols)
    )


def compute_model_lift(
    ticks: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    model: DataFrame,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Return each product's sales gained, lost and retained versus a no-model baseline, and revenue for both."""
    model_sales = col("sold") + col("defaulted")
    baseline_sales = col("unmodelled")
    # If the default multiplier sells, every active customer buys, so the model can only lose sales.
    retained_sales = least(model_sales, baseline_sales)
    default_price = sale_price(col("product_price"), lit(rules.default_multiplier))
    tick_metrics = {
        "gained": model_sales - retained_sales,
        "lost": baseline_sales - retained_sales,
        "kept": retained_sales,
        "model_total": col("takings") + _sales_value(col("defaulted"), default_price),
        "default_total": _sales_value(baseline_sales, default_price),
    }
    totals = (
        _OutcomeAggregator(
            _count_ticks_by_day_factor(ticks), customers, products, model, rules
        )
        .by_product()
        .groupBy("product_id")
        .agg(
            *[
                F.sum(value * col("ticks")).alias(name)
                for name, value in tick_metrics.items()
            ]
        )
    )
    return products.join(totals, "product_id", "left").select(
        "product_id", *map(_coalesce_zero, tick_metrics)
    )


def sweep_activity_thresholds(
    customers: DataFrame,
    products: DataFrame,
    model: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    rules: CampaignRules = CampaignRules(),
) -> DataFrame:
    """Count active customers, buyers and sales for each activity threshold and each day factor from 1 to 10.

    The campaign is evaluated once at the lowest threshold and aggregated by seed; higher thresholds only
    filter out seeds.
    """
    factors = customers.sparkSession.range(
        MIN_DAY_FACTOR, MAX_DAY_FACTOR + 1, numPartitions=1
    ).toDF("day_factor")
    min_threshold_rules = replace(rules, activity_threshold=float(min(thresholds)))
    is_active = activity_score(col("day_factor")) > col("threshold")
    # Union in the factors so that combinations with no active customers still produce a row.
    return (
        _OutcomeAggregator(factors, customers, products, model, min_threshold_rules)
        .by_seed()
        .unionByName(factors, allowMissingColumns=True)
        .groupBy("seed", "day_factor")
        .agg(*[F.sum(name).alias(name) for name in _REACH_METRICS])
        .withColumn(
            "threshold", explode(array_literal(sorted(set(thresholds)), "bigint"))
        )
        .groupBy("threshold", "day_factor")
        .agg(
            *[
                coalesce(F.sum(when(is_active, col(name))), lit(0)).alias(name)
                for name in _REACH_METRICS
            ]
        )
    )
