"""Personalised PageRank over the purchase graph, for finding customers who resemble an audience.

Customers and products form a bipartite graph, and the random walk restarts at the audience. Scores
propagate from one side to the other at each step, so customer scores after 2n steps take n
customer-product-customer iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
)

from pricetide.operators.groups import with_group_size
from pricetide.operators.item_sets import cooccurrence_matrix
from pricetide.plans.campaign_rules import MAX_DAY_FACTOR, CampaignRules
from pricetide.sources.local import array_literal, create_local_dataframe
from pricetide.sources.scratch import stage

DAMPING = 0.85
RESTART_PROBABILITY = 0.15
NUM_ITERATIONS = 10
# A product-by-product matrix of this size takes 8 MiB.
MAX_MATRIX_PRODUCTS = 1_024


def compute_lookalike_scores(
    order_lines_df: DataFrame,
    customers_df: DataFrame,
    rules: CampaignRules = CampaignRules(),
    max_products: int = MAX_MATRIX_PRODUCTS,
) -> DataFrame:
    """Compute each buyer's `score` after twenty steps and flag those who can be active as `in_audience`.

    Returns no rows if no buyer can be active. With up to `max_products` product ids, the iterations run on
    a small matrix and need only a few passes over the data; with more, each iteration takes two joins.
    """
    audience_df = customers_df.filter(rules.is_active(lit(MAX_DAY_FACTOR))).select(
        "customer_id", lit(True).alias("member")
    )
    edges_df = stage(
        order_lines_df.select("customer_id", "product_id")
        .distinct()
        .join(audience_df, "customer_id", "left")
        .select(
            "customer_id", "product_id", col("member").isNotNull().alias("in_audience")
        )
    )
    audience_size = (
        edges_df.filter("in_audience").select("customer_id").distinct().count()
    )
    if not audience_size:
        return create_local_dataframe(
            order_lines_df.sparkSession,
            [],
            "customer_id string, in_audience boolean, score double",
        )

    restart_weight = col("in_audience").cast("double") / audience_size
    product_degrees = dict(
        edges_df.groupBy("product_id").count().limit(max_products + 1).collect()
    )
    if len(product_degrees) > max_products:
        return _pagerank_by_joins(edges_df, restart_weight)
    return _pagerank_by_matrix(edges_df, restart_weight, product_degrees)


def _pagerank_by_matrix(
    edges_df: DataFrame, restart_weight: Column, product_degrees: dict[str, int]
) -> DataFrame:
    """Run PageRank on the driver, iterating on a vector of each product's contribution per buyer."""
    product_ids = sorted(product_degrees)
    product_index_df = create_local_dataframe(
        edges_df.sparkSession,
        list(enumerate(product_ids)),
        "item int, product_id string",
    )
    purchased_items = sort_array(collect_list("item")).alias("bought")
    buyers_df = stage(
        edges_df.join(product_index_df, "product_id")
        .groupBy("customer_id", "in_audience")
        .agg(purchased_items)
    )
    cooccurrence = cooccurrence_matrix(
        buyers_df, "bought", 1.0 / size("bought"), len(product_ids)
    )
    first_step_df = buyers_df.filter("in_audience").select(
        (restart_weight / size("bought")).alias("share"),
        explode("bought").alias("item"),
    )
    initial_score_by_item = dict(
        first_step_df.groupBy("item").agg(F.sum("share")).collect()
    )
    initial_scores = np.array(
        [initial_score_by_item.get(item, 0.0) for item in range(len(product_ids))]
    )
    degree_vector = np.array(
        [product_degrees[product_id] for product_id in product_ids]
    )

    contributions = DAMPING * initial_scores / degree_vector
    for _ in range(NUM_ITERATIONS - 1):
        contributions = (
            DAMPING
            * (
                RESTART_PROBABILITY * initial_scores
                + DAMPING * cooccurrence @ contributions
            )
            / degree_vector
        )

    contribution_array = array_literal(contributions.tolist(), "double")
    total_contribution = aggregate(
        "bought", lit(0.0), lambda acc, item: acc + contribution_array[item]
    )
    return buyers_df.select(
        "customer_id",
        "in_audience",
        (RESTART_PROBABILITY * restart_weight + DAMPING * total_contribution).alias(
            "score"
        ),
    )


def _pagerank_by_joins(edges_df: DataFrame, restart_weight: Column) -> DataFrame:
    """Run PageRank with two joins per iteration.

    Both joins read staged tables and feed an aggregation on a different key, so Spark can split skewed partitions.
    """
    edges_with_customer_degree_df = with_group_size(
        edges_df, "customer_id", "product_id", "products"
    )
    edges_with_degrees_df = stage(
        with_group_size(
            edges_with_customer_degree_df, "product_id", "customer_id", "buyers"
        )
    )
    scores_df = stage(
        edges_with_degrees_df.select(
            "customer_id", "in_audience", restart_weight.alias("score")
        ).distinct()
    )
    for _ in range(NUM_ITERATIONS):
        contributions_df = stage(
            edges_with_degrees_df.join(scores_df.drop("in_audience"), "customer_id")
            .groupBy("product_id")
            .agg(
                (DAMPING * F.sum(col("score") / col("products") / col("buyers"))).alias(
                    "share"
                )
            )
        )
        scores_df = stage(
            edges_with_degrees_df.join(contributions_df, "product_id")
            .groupBy("customer_id", "in_audience")
            .agg(
                (RESTART_PROBABILITY * restart_weight + DAMPING * F.sum("share")).alias(
                    "score"
                )
            )
        )
    return scores_df
