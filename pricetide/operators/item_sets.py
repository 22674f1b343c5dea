"""Item co-occurrence in sets, such as products in baskets. Items are numbered from 0."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    call_function,
    col,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    transform,
    when,
)

_BLOCK_BITS = 5
_BLOCK = 1 << _BLOCK_BITS


def _block_of(item: Column) -> Column:
    return shiftright(item, _BLOCK_BITS)


def _add_to_mask(mask: Column, item: Column) -> Column:
    bit = call_function("shiftleft", lit(1), (item % _BLOCK).cast("int"))
    return when(_block_of(item) == col("_block"), mask.bitwiseOR(bit)).otherwise(mask)


def cooccurrence_weights(df: DataFrame, items_col: str, weight: Column) -> DataFrame:
    """Return (`item`, `other`, `weight`): the total weight of the sets containing both items, including self-pairs.

    To avoid enumerating pairs, each set is encoded as one bitmask per non-empty block of 32 items, and
    every item in the set adds those masks to its own counters.
    """
    masks = df.select(
        items_col,
        weight.alias("_weight"),
        explode(array_distinct(transform(items_col, _block_of))).alias("_block"),
    ).withColumn("_mask", aggregate(items_col, lit(0), _add_to_mask))
    counters = ", ".join(
        f"sum(_weight * bit_get(_mask, {bit}))" for bit in range(_BLOCK)
    )
    return (
        masks.withColumn("item", explode(items_col))
        .groupBy("item", "_block")
        .agg(expr(f"array({counters})").alias("_counters"))
        .select("item", "_block", posexplode("_counters").alias("_bit", "weight"))
        .filter(col("weight") > 0)
        .select("item", (col("_block") * _BLOCK + col("_bit")).alias("other"), "weight")
    )


def cooccurrence_matrix(
    df: DataFrame, items_col: str, weight: Column, num_items: int
) -> np.ndarray:
    """Collect the co-occurrence weights into a dense symmetric matrix, which must fit in driver memory."""
    cells = cooccurrence_weights(df, items_col, weight).toArrow()
    matrix = np.zeros((num_items, num_items))
    matrix[cells["item"].to_numpy(), cells["other"].to_numpy()] = cells[
        "weight"
    ].to_numpy()
    return matrix
