"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task reduces its share of a hot key to one row before
    the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(df.columns)
