"""Customer segmentation by product mix, using k-means on each product's share of a customer's order lines.

Profiles are sparse (purchased products only), so the cost scales with order lines rather than catalog size.
"""

from __future__ import annotations

import logging
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    desc,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from pricetide.learning.history import filter_known_customers
from pricetide.operators.hot_keys import aggregate_by_key
from pricetide.operators.ordered import with_row_number
from pricetide.sources.local import array_literal, create_local_dataframe
from pricetide.sources.scratch import materialize, stage

_log = logging.getLogger(__name__)

# K-means stops when no centroid moves by more than the tolerance. The limit only guards against non-convergence.
MAX_ITERATIONS = 500
_TOLERANCE = 1e-4
_BUYERS_PER_TASK = 200_000
_MIN_TASKS = 8
_PROFILE_ENTRY_SCHEMA = "struct<item: int, share: double>"


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _build_profiles(lines: DataFrame) -> DataFrame:
    """Build each customer's `profile`: every purchased `item` and its `share` of their distinct order lines."""
    counts = (
        lines.distinct()
        .groupBy("customer_id", col("item").cast("int").alias("item"))
        .count()
    )
    buyers = counts.groupBy("customer_id").agg(
        sort_array(collect_list(struct("item", "count"))).alias("counts"),
        F.sum("count").alias("lines"),
    )
    profile = transform(
        "counts",
        lambda entry: struct(entry["item"], entry["count"] / col("lines")).cast(
            _PROFILE_ENTRY_SCHEMA
        ),
    )
    return buyers.select("customer_id", profile.alias("profile"))


def _sparse_vector(size: int) -> Column:
    """Convert `profile` to a sparse vector. Spark has no built-in for this, but can parse vectors from JSON."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": col("profile.item"),
        "values": col("profile.share"),
    }
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each non-empty segment's centroid, the centroid's squared norm, and whether the profiles differ."""
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre"),
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
    )
    return materialize(
        centroids.withColumn(
            "squared_length",
            _array_sum(transform("centre", lambda share: share * share)),
        )
    )


def _with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the squared distance to the segment's centroid, iterating only over the profile's non-zero entries."""
    terms = transform(
        "profile",
        lambda entry: entry["share"]
        * (entry["share"] - 2 * col("centre")[entry["item"]]),
    )
    # One row per segment, so the broadcast is as small as the model itself.
    with_centroids = assignments.join(broadcast(centroids), "segment")
    return with_centroids.withColumn(
        "distance", greatest(col("squared_length") + _array_sum(terms), lit(0.0))
    )


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Add distances, filling any segment k-means left empty with the worst-fitting profile of a mixed segment."""
    while True:
        centroids = _compute_centroids(assignments)
        with_distances = _with_distance(assignments, centroids)
        is_mixed = dict(centroids.select("segment", "is_mixed").collect())
        empty_segments = set(range(num_segments)) - set(is_mixed)
        if not (empty_segments and any(is_mixed.values())):
            return with_distances
        outlier = (
            with_distances.filter("is_mixed")
            .orderBy(desc(F.round("distance", 9)), "profile")
            .first()
        )
        is_outlier = col("profile") == array_literal(
            [entry.asDict() for entry in outlier.profile], _PROFILE_ENTRY_SCHEMA
        )
        assignments = assignments.withColumn(
            "segment", when(is_outlier, min(empty_segments)).otherwise(col("segment"))
        )


def segment_customers(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    num_segments: int = 6,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each known buyer's `segment` and the squared `distance` from their profile to its centroid.

    Buyers are partitioned and sorted by customer ID, so the seeded k-means initialization is
    deterministic regardless of the input's partitioning and row order.
    """
    catalog = with_row_number(products.select("product_id"), ["product_id"], "item")
    profiles = aggregate_by_key(
        lines.join(catalog, "product_id"), "customer_id", _build_profiles
    )
    buyers = stage(
        filter_known_customers(profiles, customers).withColumn(
            "features", _sparse_vector(catalog.count())
        )
    )
    num_buyers = buyers.count()
    if not num_buyers:
        return create_local_dataframe(
            lines.sparkSession, [], "customer_id string, segment int, distance double"
        )

    num_partitions = max(_MIN_TASKS, ceil(num_buyers / _BUYERS_PER_TASK))
    sorted_buyers = buyers.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=max_iterations,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    model = k_means.fit(materialize(sorted_buyers.select("features")))
    if model.summary.numIter >= max_iterations:
        _log.warning(
            "the segments were still moving after %s iterations", max_iterations
        )
    return _fill_empty_segments(model.transform(buyers), num_segments).select(
        "customer_id", "segment", "distance"
    )
