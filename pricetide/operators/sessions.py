"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from pricetide.functions.utc import add_seconds, floor_time


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's [`first_ts`, `last_ts`] spans that are at most `gap_seconds` apart, summing `sum_cols`.

    A span is a single event or an existing session, so sessions can be extended incrementally.
    Spans that start in the same `gap_seconds` time bucket always share a session and are pre-aggregated
    before the shuffle. The window therefore processes one row per bucket, even for hot keys.
    """

    def aggregate_spans(df: DataFrame, group_id: Column) -> DataFrame:
        return (
            df.groupBy(key, group_id.alias("_part"))
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                *[F.sum(name).alias(name) for name in sum_cols],
            )
            .drop("_part")
        )

    window_spec = Window.partitionBy(key).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = aggregate_spans(spans, floor_time("first_ts", gap_seconds))
    flagged_df = buckets_df.withColumn(
        "_after_pause", col("first_ts") > add_seconds(max_previous_end, gap_seconds)
    )
    session_index = count_if("_after_pause").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return aggregate_spans(
        flagged_df.withColumn("_pauses", session_index), col("_pauses")
    )
