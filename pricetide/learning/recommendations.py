"""Recommend products that a customer has not yet purchased.

A naive Bayes model over the whole catalog: a product's popularity is its prior, and each product the customer
has purchased boosts the score according to the co-purchase lift of the pair. Pairs with no common buyer
contribute nothing, so the model is a sparse table. A customer's top recommendations are therefore among the
neighbours of their purchases and the top few best sellers, and only those candidates need to be scored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    size,
)

from pricetide.learning.history import filter_known_customers, filter_lines_before
from pricetide.operators.item_sets import cooccurrence_weights
from pricetide.operators.ordered import with_row_number
from pricetide.session import repartition_by_key
from pricetide.sources.scratch import stage

# Pseudo-count of average buyers added to every product, which smooths the scores of rare products.
_PRIOR_BUYERS = 5.0
# Scores are summed as fixed-point integers so that the result does not depend on summation order.
_SCORE_SCALE = 1e6


def _to_fixed_point(score: Column) -> Column:
    return F.round(score * _SCORE_SCALE).cast("bigint")


def _compute_copurchase_boosts(buyers: DataFrame, catalog_size: int) -> DataFrame:
    """Compute the score `boost` that purchasing an `item` gives each co-purchased `other` item."""
    # Customers who buy everything carry little signal, so weight each buyer by the inverse of their item count.
    cooccurrences = stage(
        cooccurrence_weights(buyers, "items", 1.0 / size("items")).filter(
            "item != other"
        )
    )
    total_weight = (cooccurrences.agg(F.sum("weight")).first()[0] or 0.0) + catalog_size
    global_shares = cooccurrences.groupBy("other").agg(
        ((F.sum("weight") + 1) / total_weight).alias("share")
    )
    boost = log1p(col("weight") / (_PRIOR_BUYERS * col("share")))
    return stage(
        cooccurrences.join(global_shares, "other").select(
            "item", "other", _to_fixed_point(boost).alias("boost")
        )
    )


def recommend(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 3,
) -> DataFrame:
    """Return the `top_k` unpurchased products for each known customer with a catalog purchase before the cutoff."""
    pairs = (
        filter_lines_before(lines, cutoff)
        .join(products, "product_id", "left_semi")
        .select("customer_id", "product_id")
    )
    interactions = stage(filter_known_customers(pairs.distinct(), customers))
    # Apply add-one smoothing so that products with no purchases are ranked too.
    counts = (
        interactions.select("product_id")
        .unionByName(products.select("product_id"))
        .groupBy("product_id")
        .count()
    )
    ranked_products = with_row_number(counts, [desc("count"), "product_id"], "item")
    catalog = stage(ranked_products.withColumn("item", col("item").cast("int")))
    by_customer = repartition_by_key(
        interactions.join(catalog, "product_id"), "customer_id"
    ).groupBy("customer_id")
    buyers = stage(by_customer.agg(collect_list("item").alias("items")))

    purchases = buyers.withColumn("item", explode("items"))
    neighbours = purchases.join(
        _compute_copurchase_boosts(buyers, catalog.count()), "item"
    ).drop("item")
    best_sellers = buyers.withColumn(
        "other", explode(sequence(lit(0), size("items") + top_k - 1))
    )
    score = (_to_fixed_point(log("count")) + col("boost")) / _SCORE_SCALE
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "item")
    return (
        neighbours.unionByName(best_sellers.withColumn("boost", lit(0)))
        .filter(~array_contains("items", col("other")))
        .groupBy("customer_id", col("other").alias("item"))
        .agg(F.sum("boost").alias("boost"))
        .join(catalog, "item")
        .withColumn("score", score)
        .select(
            "customer_id",
            row_number().over(rank_window).alias("pick"),
            "product_id",
            "score",
        )
        .filter(col("pick") <= top_k)
    )
