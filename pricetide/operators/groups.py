"""Add a group's minimum or size to each of its rows, without shuffling the whole group to one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from pricetide.session import get_shuffle_partitions


def _with_group_value(
    df: DataFrame,
    key: str,
    member_col: str,
    partial_agg: Column,
    merge_fn: Callable[[str], Column],
    output_col: str,
) -> DataFrame:
    """Salt each group by a hash of `member_col`, merge the partial aggregates, and join back on key and salt.

    Spark's built-in skew handling does not apply to a join with an aggregate on the same key.
    """
    salted_df = df.withColumn(
        "_salt",
        pmod(xxhash64(member_col), lit(get_shuffle_partitions(df.sparkSession))),
    )
    partials_df = salted_df.groupBy(key, "_salt").agg(partial_agg.alias(output_col))
    merged_df = partials_df.withColumn(
        output_col, merge_fn(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(merged_df, [key, "_salt"]).select(*df.columns, output_col)


def with_group_min(
    df: DataFrame, key: str, member_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of `member_col` over the rows with the same `key`."""
    return _with_group_value(df, key, member_col, F.min(member_col), F.min, output_col)


def with_group_size(
    df: DataFrame, key: str, member_col: str, output_col: str
) -> DataFrame:
    """Add the number of rows with the same `key`; `member_col` distinguishes a group's rows for salting."""
    return _with_group_value(df, key, member_col, count("*"), F.sum, output_col)
