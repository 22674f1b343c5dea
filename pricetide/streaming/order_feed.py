"""Streaming ingestion of order CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.utc import utc_date
from pricetide.plans.feeds import (
    ORDER_FEED,
    quarantine_invalid_records,
    get_valid_records,
)
from pricetide.session import run_concurrently
from pricetide.sources.inputs import SCHEMAS
from pricetide.streaming.job import TableJob, cached


class OrderFeedLoadJob(TableJob):
    """Deduplicates and stores valid order lines, and quarantines invalid ones.

    A redelivered line keeps its order date no matter how late it arrives, so deduplication only needs to
    scan that date's partition.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.orders = self.table(
            "orders", SCHEMAS["order_lines"], utc_date("order_date")
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        with cached(get_valid_records(ORDER_FEED, batch_df)) as valid_df:
            run_concurrently(
                self.spark,
                lambda: self.orders.append_new(valid_df, self.orders.columns),
                lambda: quarantine_invalid_records(self.location, ORDER_FEED, batch_df),
            )

    def result(self) -> DataFrame:
        return self.orders.read()
