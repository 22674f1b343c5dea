"""Rank orders by how anomalous they are for their customer and products.

Each order line's price, quantity and time of day are assigned to coarse buckets. For each feature, an
order is represented by its rarest bucket, measured by relative frequency among that product's lines. That
frequency is the prior used to smooth the bucket's frequency among the customer's other orders, and the
surprisal is -log2 of the result. Unlike means and standard deviations, counts are robust to the outliers
being detected, and the customer baseline keeps a reseller's routine bulk orders from being flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    log2,
    map_from_entries,
    pmod,
    rint,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from pricetide.functions.numbers import is_finite
from pricetide.functions.utc import DAY, HOUR
from pricetide.operators.hot_keys import lookup_join
from pricetide.operators.ordered import with_row_number
from pricetide.sources.scratch import stage

_FEATURES = ("price", "quantity", "timing")
# A customer's history has the same weight as the population prior once they have this many other orders.
_PRIOR_ORDERS = 10.0
# Extra surprisal for an order that predates its account, equivalent to about a 1-in-1,000 event.
_BEFORE_SIGNUP_BITS = 10.0
# Sentinel buckets for values that cannot be placed on a log scale.
_NEGATIVE = -10_001
_ZERO = -10_002
_NOT_FINITE = -10_003


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    return (
        when(~is_finite(value), _NOT_FINITE)
        .when(value < 0, _NEGATIVE)
        .when(value == 0, _ZERO)
        .otherwise(rint(log2(value) * buckets_per_doubling).cast("int"))
    )


def _with_buckets(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add a bucket id column for each feature. Bucket ids do not overlap between features."""
    price_ratio = coalesce(try_divide("product_price", "list_price"), "product_price")
    time_bucket = (pmod(unix_seconds("order_date"), lit(DAY)) / (3 * HOUR)).cast("int")
    buckets = (
        _log_bucket(price_ratio, 2),
        _log_bucket(col("order_quantity").cast("double"), 1),
        time_bucket,
    )
    joined_df = lines_df.join(
        products_df.select("product_id", col("product_price").alias("list_price")),
        "product_id",
        "left",
    )
    return joined_df.withColumns(
        {
            feature: buckets[i] * len(_FEATURES) + i
            for i, feature in enumerate(_FEATURES)
        }
    )


def _rarest_buckets(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return each order's customer, timestamp and, per feature, the (`share`, `bucket`) of its rarest line."""
    key_cols = ["product_id", *_FEATURES]
    bucketed_df = _with_buckets(lines_df, products_df)
    counts_df = (
        _with_buckets(lines_df.distinct(), products_df)
        .groupBy(key_cols)
        .agg(count("*").alias("lines"))
    )

    def adjusted_count(*partition_cols: str) -> Column:
        return (
            F.sum("lines").over(Window.partitionBy("product_id", *partition_cols)) - 0.5
        )

    shares_df = stage(
        counts_df.select(
            *key_cols,
            *[
                (adjusted_count(name) / adjusted_count()).alias(f"{name}_share")
                for name in _FEATURES
            ],
        )
    )
    rarest_aggs = [
        F.min(struct(col(f"{name}_share").alias("share"), col(name).alias("bucket")))
        for name in _FEATURES
    ]
    order_aggs = [F.min(name).alias(name) for name in ("customer_id", "order_date")]
    return (
        lookup_join(bucketed_df, shares_df, key_cols)
        .groupBy("order_id")
        .agg(*order_aggs, array(*rarest_aggs).alias("rarest"))
    )


def _build_customer_baselines(
    orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return each customer's sign-up time, number of `orders`, and a map of order counts by bucket."""
    by_customer_bucket = orders_df.select(
        "customer_id", explode("rarest.bucket").alias("bucket")
    ).groupBy("customer_id", "bucket")
    baselines_df = (
        by_customer_bucket.count()
        .groupBy("customer_id")
        .agg(
            map_from_entries(collect_list(struct("bucket", "count"))).alias("hits"),
            (F.sum("count") / len(_FEATURES)).alias("orders"),
        )
    )
    return baselines_df.join(
        customers_df.select("customer_id", "created_at"), "customer_id", "left"
    )


def _surprisal(rarest: Column) -> Column:
    """Return leave-one-out surprisal in bits, excluding the order from its customer's bucket and order counts."""
    smoothed_count = col("hits")[rarest["bucket"]] - 1 + _PRIOR_ORDERS * rarest["share"]
    return F.abs(log2(smoothed_count / (col("orders") - 1 + _PRIOR_ORDERS)))


def rank_anomalous_orders(
    lines_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Rank every order by the surprisal, in bits, of its rarest price, rarest quantity and timing.

    `score` is the sum of the three, `main_reason` names the largest, and `review_rank` starts at 1 for the
    most anomalous order. If an order's lines disagree on `customer_id`, the minimum is used.
    """
    orders_df = stage(_rarest_buckets(lines_df, products_df))
    surprisals = {
        feature: _surprisal(col("rarest")[i]) for i, feature in enumerate(_FEATURES)
    }
    surprisals["timing"] += when(
        col("order_date") < col("created_at"), _BEFORE_SIGNUP_BITS
    ).otherwise(0.0)
    scored_df = lookup_join(
        orders_df,
        stage(_build_customer_baselines(orders_df, customers_df)),
        ["customer_id"],
    ).select(
        "order_id",
        "customer_id",
        *[value.alias(f"{feature}_bits") for feature, value in surprisals.items()],
    )
    scores = [col(f"{feature}_bits") for feature in _FEATURES]
    named_scores = [
        struct(score.alias("bits"), lit(feature).alias("aspect"))
        for score, feature in zip(scores, _FEATURES)
    ]
    ranked_df = with_row_number(
        stage(scored_df).withColumn("score", sum(scores)),
        [desc("score"), "order_id"],
        "review_rank",
    )
    return ranked_df.withColumns(
        {
            "review_rank": col("review_rank") + 1,
            "main_reason": greatest(*named_scores)["aspect"],
        }
    )
