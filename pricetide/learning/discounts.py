"""Models of how order quantity responds to discounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from pricetide.functions.numbers import is_finite
from pricetide.learning.history import filter_known_customers
from pricetide.operators.hot_keys import aggregate_by_key
from pricetide.plans.campaign_rules import DISCOUNT_PER_MULTIPLIER, sale_price
from pricetide.plans.order_checks import enrich_with_list_price
from pricetide.sources.scratch import stage

# Campaign multiplier that corresponds to the trial's 25% discount.
TRIAL_MULTIPLIER = 0.5


def _get_sales_with_discount(lines: DataFrame) -> DataFrame:
    """Filter to valid sales priced at or below `list_price` and add a `discount` column."""
    paid_price = col("product_price")
    list_price = col("list_price")
    is_valid = (
        (col("order_quantity") > 0)
        & (paid_price > 0)
        & (paid_price <= list_price)
        & is_finite(list_price)
    )
    return lines.filter(is_valid).withColumn(
        "discount", 1 - try_divide(paid_price, list_price)
    )


def _moments() -> list[Column]:
    """Return mergeable aggregates to regress quantity (y) on discount (x): count, means, centred sums of squares."""
    y = col("order_quantity").cast("double")
    x = col("discount")
    return [
        count("*").alias("lines"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        regr_sxx(y, x).alias("sxx"),
        regr_sxy(y, x).alias("sxy"),
        regr_syy(y, x).alias("syy"),
    ]


def fit_discount_response(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit quantity = intercept + slope * discount by least squares for each catalog product.

    The coefficients and RMSE are null unless the product sold at two or more distinct prices.
    """
    list_prices = products.select(
        "product_id", col("product_price").alias("list_price")
    )
    priced_lines = lines.distinct().join(list_prices, "product_id")
    price_varies = F.min("product_price") < F.max("product_price")
    moments = (
        _get_sales_with_discount(priced_lines)
        .groupBy("product_id")
        .agg(*_moments(), price_varies.alias("varies"))
    )
    slope = when(col("varies"), try_divide("sxy", "sxx"))
    residual_sum_squares = greatest(col("syy") - slope * col("sxy"), lit(0.0))
    return (
        products.select("product_id")
        .join(moments, "product_id", "left")
        .select(
            "product_id",
            coalesce("lines", lit(0)).alias("lines"),
            (col("mean_y") - slope * col("mean_x")).alias("intercept"),
            slope.alias("slope"),
            when(slope.isNotNull(), sqrt(residual_sum_squares / col("lines"))).alias(
                "rmse"
            ),
        )
    )


def estimate_trial_effects(
    offers: DataFrame, products: DataFrame, multiplier: float = TRIAL_MULTIPLIER
) -> DataFrame:
    """Estimate the trial discount's treatment effect per catalog product, ignoring offers without an outcome.

    For the randomized `offers`, `list_units` is the mean quantity at list price, `effect_units` is the average
    treatment effect with its `standard_error`, and `revenue_effect` is the change in revenue per offer.
    `staff_difference` is the same comparison for staff-assigned offers; its gap to the effect shows selection bias.
    """
    units = col("order_quantity").cast("double")

    def units_for_arm(randomized: bool, discounted: bool) -> Column:
        return when(
            (col("randomized") == randomized) & (col("discounted") == discounted), units
        )

    treated = units_for_arm(True, True)
    control = units_for_arm(True, False)
    offers_with_outcome = (
        offers.filter(units.isNotNull()).drop("offer_date", "customer_id").distinct()
    )
    arm_stats = offers_with_outcome.groupBy("product_id").agg(
        count_if("randomized").alias("offers"),
        avg(control).alias("list_units"),
        avg(treated).alias("discounted_units"),
        sqrt(
            sum(try_divide(var_samp(arm), count(arm)) for arm in (treated, control))
        ).alias("standard_error"),
        (avg(units_for_arm(False, True)) - avg(units_for_arm(False, False))).alias(
            "staff_difference"
        ),
    )
    price = col("product_price")
    list_units = col("list_units")
    discounted_units = col("discounted_units")
    return products.join(arm_stats, "product_id", "left").select(
        "product_id",
        coalesce("offers", lit(0)).alias("offers"),
        "list_units",
        (discounted_units - list_units).alias("effect_units"),
        "standard_error",
        (
            discounted_units * sale_price(price, lit(multiplier)) - list_units * price
        ).alias("revenue_effect"),
        "staff_difference",
    )


def _shrunk_slope_offset(group_stats: DataFrame, noise_var: float) -> Column:
    """Return each group's slope offset from its parent level, with empirical Bayes shrinkage towards zero.

    Each row has `sxx` and `unexplained`, the part of `sxy` not explained by the parent level. Noise alone would
    give `unexplained` a variance of `noise_var * sxx`; any excess is attributed to between-group variance.
    """
    sxx = col("sxx")
    residual_sxy = col("unexplained")
    excess_var = try_divide(F.sum(F.pow(residual_sxy, 2) / sxx - noise_var), F.sum(sxx))
    group_var = group_stats.filter(sxx > 1e-12).agg(excess_var).first()[0] or 0.0
    return (
        coalesce(try_divide(residual_sxy, sxx + noise_var / group_var), lit(0.0))
        if group_var > 0
        else lit(0.0)
    )


def estimate_uplift(
    lines: DataFrame, customers: DataFrame, product_feed: DataFrame
) -> DataFrame:
    """Estimate discount uplift, in units per order line, for each known customer and product they bought.

    Engaged customers both get larger discounts and buy more, so comparing across customers would overstate the
    effect. To avoid this confounding, lines are compared only within a customer-product pair, with discounts
    measured against that day's list price. Most pairs have few lines, so the slope is hierarchical: the product
    slope plus a customer offset plus a pair offset, each shrunk more the less data supports it.

    `base_units` is the expected quantity at list price, `slope` the units added per unit of discount,
    `uplift_units` the uplift at the campaign's full discount, and `multiplier` that uplift's share of the
    expected quantity at full discount, from 0 to 1.
    """
    sxx, sxy = col("sxx"), col("sxy")
    moments = aggregate_by_key(
        _get_sales_with_discount(enrich_with_list_price(lines, product_feed)).select(
            *lines.columns, "discount"
        ),
        "customer_id",
        lambda sales: sales.distinct()
        .groupBy("customer_id", "product_id")
        .agg(*_moments()),
    )
    pair_moments = stage(filter_known_customers(moments, customers))

    global_slope = try_divide(F.sum(sxy), F.sum(sxx))
    residual_var = try_divide(
        F.sum("syy") - coalesce(global_slope, lit(0.0)) * F.sum(sxy),
        F.sum(col("lines") - 1),
    )
    slope, noise_var = (
        value or 0.0 for value in pair_moments.agg(global_slope, residual_var).first()
    )
    noise_var = max(noise_var, 0.0)
    residual_sxy = sxy - col("slope") * sxx
    fitted = pair_moments.withColumn("slope", lit(slope))
    for group_key in ("product_id", "customer_id"):
        group_stats = stage(
            fitted.groupBy(group_key).agg(
                F.sum(sxx).alias("sxx"), F.sum(residual_sxy).alias("unexplained")
            )
        )
        fitted = fitted.join(
            group_stats.select(
                group_key,
                _shrunk_slope_offset(group_stats, noise_var).alias("departure"),
            ),
            group_key,
        )
        fitted = fitted.withColumn("slope", col("slope") + col("departure")).drop(
            "departure"
        )
    fitted = fitted.withColumn("unexplained", residual_sxy)
    fitted = fitted.withColumn(
        "slope", col("slope") + _shrunk_slope_offset(fitted, noise_var)
    )

    base_units = greatest(col("mean_y") - col("slope") * col("mean_x"), lit(1.0))
    uplift = col("slope") * DISCOUNT_PER_MULTIPLIER
    clipped_uplift = greatest(uplift, lit(0.0))
    return fitted.select(
        "customer_id",
        "product_id",
        "lines",
        col("mean_x").alias("mean_discount"),
        base_units.alias("base_units"),
        "slope",
        uplift.alias("uplift_units"),
        (clipped_uplift / (base_units + clipped_uplift)).alias("multiplier"),
    )
