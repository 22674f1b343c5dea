"""Market basket analysis of catalog products.

A basket is the set of distinct catalog products in one order, so its size is bounded by the catalog size
regardless of the number of order lines.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, size, sort_array

from pricetide.operators.item_sets import cooccurrence_weights
from pricetide.operators.ordered import with_row_number
from pricetide.session import get_shuffle_partitions
from pricetide.sources.local import create_local_dataframe
from pricetide.sources.scratch import stage

_ITEMSETS_SCHEMA = (
    "product_ids array<string>, set_size int, baskets bigint, support double"
)


def _build_baskets(lines: DataFrame, catalog: DataFrame, item_col: str) -> DataFrame:
    """Return a sorted `basket` of distinct `item_col` values for each order containing a catalog product."""
    catalog_lines = lines.select("order_id", "product_id").join(catalog, "product_id")
    return (
        catalog_lines.groupBy("order_id")
        .agg(sort_array(collect_set(item_col)).alias("basket"))
        .drop("order_id")
    )


def pair_affinity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, confidence and lift for each ordered pair of products sharing a basket."""
    catalog = with_row_number(products.select("product_id"), ["product_id"], "item")
    basket_counts = stage(
        _build_baskets(lines, catalog, "item").groupBy("basket").count()
    )
    total_baskets = basket_counts.agg(F.sum("count")).scalar()
    item_counts = (
        basket_counts.withColumn("item", explode("basket"))
        .groupBy("item")
        .agg(F.sum("count").alias("baskets"))
    )
    product_counts = item_counts.join(catalog, "item").select(
        "item", "product_id", "baskets"
    )
    confidence = col("weight") / col("baskets")
    return (
        cooccurrence_weights(basket_counts, "basket", col("count"))
        .filter(col("item") != col("other"))
        .join(product_counts, "item")
        .join(
            product_counts.toDF("other", "other_product_id", "other_baskets"), "other"
        )
        .select(
            "product_id",
            "other_product_id",
            col("weight").alias("together"),
            confidence.alias("confidence"),
            (confidence / (col("other_baskets") / total_baskets)).alias("lift"),
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, products: DataFrame, one_in: int = 200, min_baskets: int = 2
) -> DataFrame:
    """Return itemsets of any size with support of at least 1 / `one_in` that occur in at least `min_baskets` baskets."""
    baskets = stage(_build_baskets(lines, products.select("product_id"), "product_id"))
    total = baskets.count()
    min_count = max(-(-total // one_in), min_baskets)
    if min_count > total:
        return create_local_dataframe(lines.sparkSession, [], _ITEMSETS_SCHEMA)
    # FPGrowth rounds minSupport * total up to a count; subtracting 0.5 makes it round to exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="basket",
        minSupport=(min_count - 0.5) / total,
        numPartitions=get_shuffle_partitions(lines.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / total).alias("support"),
    )
