"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never exceeds that of the input, and a path of n nodes converges in about log2(n) steps, not n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from pricetide.operators.groups import with_group_min
from pricetide.sources.scratch import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.unionByName(
        edges.select(col("root").alias("node"), col("node").alias("root"))
    )
    return (
        with_group_min(symmetric_edges, "node", "root", "least")
        .filter(col("root") > col("node"))
        .select(col("root").alias("node"), least("least", "node").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return with_group_min(edges, "node", "root", "least").select(
        relinked_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    roles = edges.select(
        "node", lit(1).alias("roots"), lit(0).alias("is_root")
    ).unionByName(
        edges.select(
            col("root").alias("node"), lit(0).alias("roots"), lit(1).alias("is_root")
        )
    )
    return (
        roles.groupBy("node")
        .agg((F.sum("roots") + F.max("is_root")).alias("ties"))
        .filter("ties > 1")
        .isEmpty()
    )


def component_roots(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (`node`, `root`) for every connected non-root node. A component's root is its minimum node."""
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = stage(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges).distinct()).distinct())
    return edges
