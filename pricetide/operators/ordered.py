"""Distributed row numbers, prefix sums, previous values and as-of joins.

A window function sends each key to one task, and an unpartitioned window sends all rows to one task.
These operators split the data into range partitions of about equal size, compute within each, and then
carry one value from each partition to the next. Only partition ids and totals are collected to the driver.

`num_partitions` sets the partition count; by default Spark chooses it. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from pricetide.sources.local import array_literal, create_local_dataframe
from pricetide.sources.scratch import materialize

_PARTITION_COLUMN = "_slice"

# monotonically_increasing_id stores a row's number within its partition in the low 33 bits.
_LOCAL_NUMBER_MASK = (1 << 33) - 1


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None
) -> DataFrame:
    """Repartition by range and add the partition id. Bounds are sampled, so materialize the result before reuse."""
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn(_PARTITION_COLUMN, spark_partition_id())


def _partition_offset(partitioned_df: DataFrame, amount: Column) -> Column:
    partition_count = partitioned_df.rdd.getNumPartitions()
    totals = (
        dict(partitioned_df.groupBy(_PARTITION_COLUMN).agg(F.sum(amount)).collect())
        if partition_count > 1
        else {}
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(partition_count - 1)),
        initial=0,
    )
    return array_literal(offsets, "bigint")[col(_PARTITION_COLUMN)]


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 0. `order_by` must have no ties."""
    local_number = monotonically_increasing_id().bitwiseAND(_LOCAL_NUMBER_MASK)
    partitioned_df = materialize(
        _range_partition(df, order_by, num_partitions)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, local_number)
    )
    return partitioned_df.withColumn(
        output_col, col(output_col) + _partition_offset(partitioned_df, lit(1))
    ).drop(_PARTITION_COLUMN)


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount_col: str,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the sum of the integer column `amount_col` over all preceding rows. `order_by` must have no ties."""
    partitioned_df = materialize(_range_partition(df, order_by, num_partitions))
    running_window = (
        Window.partitionBy(_PARTITION_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_prefix_sum = F.sum(amount_col).over(running_window) - col(amount_col)
    return partitioned_df.withColumn(
        output_col,
        local_prefix_sum + _partition_offset(partitioned_df, col(amount_col)),
    ).drop(_PARTITION_COLUMN)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows with the same key, sorted ascending by `order_by`."""
    partitioned_df = materialize(
        _range_partition(
            df.withColumn("_value", value), [*keys, *order_by], num_partitions
        )
    )
    preceding_window = (
        Window.partitionBy(_PARTITION_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = partitioned_df.withColumn(
        output_col, F.last("_value", ignorenulls=True).over(preceding_window)
    )
    partition_count = partitioned_df.rdd.getNumPartitions()
    if partition_count > 1:
        # At most one row per partition, so the broadcast is bounded by the number of shuffle partitions.
        carryover_df = broadcast(
            _partition_carryover(partitioned_df, keys, order_by, partition_count)
        )
        result = result.join(
            carryover_df, [_PARTITION_COLUMN, *keys], "left"
        ).withColumn(output_col, coalesce(output_col, "_handed_on"))
    return result.select(*df.columns, output_col)


def _partition_carryover(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_count: int,
) -> DataFrame:
    """Return, for each partition, the last non-null value in any earlier partition, along with its key."""
    non_null_df = partitioned_df.filter(col("_value").isNotNull())
    last_rows = materialize(
        non_null_df.groupBy(_PARTITION_COLUMN).agg(
            F.max(struct(*keys, *order_by, "_value")).alias("_tail")
        )
    )
    source_ids = sorted(row[0] for row in last_rows.select(_PARTITION_COLUMN).collect())
    partition_pairs = [
        (source, target)
        for source, last in zip(source_ids, [*source_ids[1:], partition_count - 1])
        for target in range(source + 1, last + 1)
    ]
    return last_rows.join(
        create_local_dataframe(
            partitioned_df.sparkSession,
            partition_pairs,
            f"{_PARTITION_COLUMN} int, _taker int",
        ),
        _PARTITION_COLUMN,
    ).select(
        col("_taker").alias(_PARTITION_COLUMN),
        *[col("_tail")[key].alias(key) for key in keys],
        col("_tail._value").alias("_handed_on"),
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left join each left row to the latest right row with the same key at or before its time.

    `right` must be unique by key and time. For a forward as-of join, negate both times. To avoid a
    pairwise join, both sides are unioned and sorted, and the right rows are forward-filled.
    """
    value_cols = [name for name in right.columns if name not in keys]
    # Right rows sort first on ties; the hash lets many left rows with the same time spread across partitions.
    timeline = right.select(
        *keys,
        right_time.alias("_time"),
        lit(-1).cast("bigint").alias("_tie"),
        struct(*value_cols).alias("_right"),
    ).unionByName(
        left.select(
            *keys,
            left_time.alias("_time"),
            shiftrightunsigned(xxhash64(*left.columns), 1).alias("_tie"),
            struct(*left.columns).alias("_left"),
        ),
        allowMissingColumns=True,
    )
    matched_df = with_previous(
        timeline, keys, ["_time", "_tie"], col("_right"), "_match", num_partitions
    )
    return matched_df.filter(col("_left").isNotNull()).select("_left.*", "_match.*")
