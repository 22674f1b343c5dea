"""Deterministic sampling without replacement, based on keys and a salt rather than row order or partitioning."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    concat,
    lit,
    sequence,
    when,
)

from pricetide.functions.binding import bind
from pricetide.functions.draws import uniform_int, random_sort_key
from pricetide.operators.ordered import with_row_number


def sample_rows(df: DataFrame, key: str, size: int, salt: str) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer. For small samples, as each task holds `size` rows."""
    return df.orderBy(random_sort_key(salt, key), key).limit(size)


def sample_in_order(
    df: DataFrame,
    key: str,
    downsample_factor: int,
    salt: str,
    output_col: str,
    margin: float = 6.0,
) -> DataFrame:
    """Sample 1 in `downsample_factor` rows, rounded down, numbered from 0 in random order. Scales to any size.

    Only the rows with the lowest random sort keys are sorted: the required fraction plus `margin`
    standard deviations. If that yields too few rows, it falls back to sorting all rows.
    """
    total = df.count()
    size = total // downsample_factor
    keyed_df = df.withColumn("_lot", random_sort_key(salt, key))
    fraction = (size + margin * sqrt(size)) / max(total, 1)
    candidates_df = keyed_df.filter(col("_lot") < (2 * fraction - 1) * 2.0**63)
    ranked_df = with_row_number(candidates_df, ["_lot", key], output_col)
    if ranked_df.count() < size:
        ranked_df = with_row_number(keyed_df, ["_lot", key], output_col)
    return ranked_df.filter(col(output_col) < size).drop("_lot")


def sample_positions(
    size: Column, population: int, salt: str, key: Column | str
) -> Column:
    """Return an array of `size` distinct integers in [0, `population`), with every subset equally likely.

    Uses Floyd's algorithm, so per-row cost depends on `size`, not `population`. Requires `size` <= `population`.
    """

    def draw_next(acc: Column, upper_bound: Column) -> Column:
        return bind(
            uniform_int(0, upper_bound, salt, key, upper_bound),
            lambda draw: concat(
                acc, array(when(array_contains(acc, draw), upper_bound).otherwise(draw))
            ),
        )

    upper_bounds = sequence(
        population - size.cast("bigint"), lit(population - 1).cast("bigint")
    )
    return when(
        size > 0, aggregate(upper_bounds, array().cast("array<bigint>"), draw_next)
    )
