"""A table that deduplicates messages from a high-volume topic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from pricetide.functions.utc import MINUTE, floor_time, utc_date
from pricetide.session import PARQUET_TIMESTAMP_SETTINGS, get_shuffle_partitions, tuned
from pricetide.sources.scratch import stage
from pricetide.sources.versioned import VersionedTable

# A batch is rebalanced by day before writing only if its files would otherwise average fewer rows than this.
LEAST_ROWS_PER_FILE = 20_000
_PERIOD_SECONDS = 10 * MINUTE
_SPANS_PER_SCAN = 32


class MessageTable(VersionedTable):
    """Decoded messages, partitioned by the date of their `publish_ts`.

    One day may span many batches. A redelivery keeps its original publish time, so a batch is deduplicated only
    against stored rows in the same publish time ranges, however old, rather than against the whole day.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, utc_date("publish_ts"), rebalance=False)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], batch: str | None = None
    ) -> None:
        """Append one row for each key not already in the table. `df` is read several times, so cache it."""
        periods = _collect_publish_periods(df)
        df = df.select(self.columns)
        existing_keys = self._published_in(periods).select(*keys)
        estimated_files = len(
            {period.day for period in periods}
        ) * get_shuffle_partitions(self.spark)
        if (
            sum(period.messages for period in periods)
            < estimated_files * LEAST_ROWS_PER_FILE
        ):
            new_df = (
                _deduplicate_new_rows(df, existing_keys)
                .withColumn("_day", utc_date("publish_ts"))
                .hint("rebalance", "_day")
            )
        else:
            new_df = _deduplicate_new_rows_by_hash(df, existing_keys)
        with tuned(new_df.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
            self.append(new_df, batch)

    def _published_in(self, periods: Sequence[Row]) -> DataFrame:
        """Read the stored rows in a bounded number of time ranges that cover `periods` and skip the largest gaps."""
        stored_days = set(self.partitions())
        periods = sorted(
            (period for period in periods if period.day in stored_days),
            key=lambda period: period.first,
        )
        if not periods:
            return self.read([])
        gap_indices = sorted(
            range(1, len(periods)),
            key=lambda i: periods[i].first - periods[i - 1].last,
            reverse=True,
        )
        boundaries = [0, *sorted(gap_indices[: _SPANS_PER_SCAN - 1]), len(periods)]
        spans = [
            (periods[start].first, periods[end - 1].last)
            for start, end in pairwise(boundaries)
        ]
        predicates = (
            col("publish_ts").between(*(timestamp_micros(lit(ts)) for ts in span))
            for span in spans
        )
        return self.read(period.day for period in periods).filter(
            reduce(or_, predicates)
        )


def _collect_publish_periods(df: DataFrame) -> list[Row]:
    """Collect the row count and min/max publish time (microseconds) of each 10-minute period, at most 144 per day."""
    publish_micros = unix_micros("publish_ts")
    periods = df.groupBy(floor_time("publish_ts", _PERIOD_SECONDS).alias("start")).agg(
        F.min(publish_micros).alias("first"),
        F.max(publish_micros).alias("last"),
        count("*").alias("messages"),
    )
    return (
        periods.withColumn("day", utc_date("start").cast("string"))
        .drop("start")
        .collect()
    )


def _deduplicate_new_rows(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return one row for each key that is not in `existing_keys`."""
    keys = existing_keys.columns
    deduplicated_df = df.dropDuplicates(keys)
    return deduplicated_df.join(
        existing_keys.join(df, keys, "left_semi"), keys, "left_anti"
    )


def _deduplicate_new_rows_by_hash(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Deduplicate a large batch. Rows with a unique key hash are new; only the rest need `_deduplicate_new_rows`."""
    key_hash = xxhash64(*existing_keys.columns)
    hashes = df.select(key_hash.alias("_hash")).union(existing_keys.select(key_hash))
    duplicate_hashes = stage(
        hashes.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if duplicate_hashes.isEmpty():
        return df
    hash_match = key_hash == col("_hash")
    matched_df, matched_keys = (
        side.join(duplicate_hashes, hash_match, "left_semi")
        for side in (df, existing_keys)
    )
    return df.join(duplicate_hashes, hash_match, "left_anti").unionByName(
        _deduplicate_new_rows(matched_df, matched_keys)
    )
