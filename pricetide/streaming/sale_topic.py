"""Streaming jobs that consume the sale topic. Each counts a message exactly once, even if it is late or redelivered."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, unix_micros, when

from pricetide.functions.utc import HOUR, add_seconds, floor_time, utc_date
from pricetide.operators.hot_keys import lookup_join
from pricetide.operators.ordered import as_of_join
from pricetide.operators.sessions import merge_spans
from pricetide.plans.campaign_rules import TICK_SECONDS
from pricetide.plans.orders import line_value
from pricetide.plans.sale_format import (
    SALE_SCHEMA,
    decode_sale_messages,
    filter_valid_sales,
)
from pricetide.session import run_concurrently, tuned
from pricetide.sources.inputs import SCHEMAS
from pricetide.sources.scratch import stage
from pricetide.streaming.job import TableJob, cached
from pricetide.streaming.message_table import MessageTable

_SALES_TABLE_SCHEMA = f"msg_id bigint, publish_ts timestamp, {SALE_SCHEMA}"
# Redeliveries match on all of these columns. Hashed ids alone, as in a folder topic, could collide across billions of sales.
_DEDUP_KEY = ["msg_id", "customer_id", "product_id"]
_TASKS_PER_CORE = 4


class _SaleConsumerJob(TableJob):
    """Base class for jobs that decode sales in the read tasks and cache them for the duration of a batch."""

    def catch_up(self, stream_df: DataFrame) -> None:
        # With only one task per core, the task with the largest files becomes a straggler.
        min_partitions = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        spark_conf = {
            "spark.sql.files.minPartitionNum": str(min_partitions),
            "spark.sql.inMemoryColumnarStorage.compressed": "false",
        }
        with tuned(stream_df.sparkSession, spark_conf):
            super().catch_up(stream_df)


class SaleIngestJob(_SaleConsumerJob):
    """Decodes sales into a typed table enriched with the catalog price, and quarantines invalid messages."""

    def __init__(self, spark: SparkSession, location: str, products: DataFrame):
        super().__init__(spark, location)
        self.prices = stage(
            products.select("product_id", col("product_price").alias("catalog_price"))
        )
        self.sales = MessageTable(
            spark,
            f"{self.location}/sales",
            f"{_SALES_TABLE_SCHEMA}, catalog_price double",
        )
        self.quarantine = self.table(
            "quarantine/sale_messages", SCHEMAS["sale_messages"], utc_date("publish_ts")
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        is_invalid = col("sale").isNull()
        # Only quarantined rows need payloads. Write sequentially, or one write's tasks would idle while the other's decode.
        with cached(
            decode_sale_messages(batch_df).withColumn(
                "payload", when(is_invalid, col("payload"))
            )
        ) as decoded_df:
            self.sales.append_new(
                filter_valid_sales(decoded_df).join(self.prices, "product_id", "left"),
                _DEDUP_KEY,
            )
            self.quarantine.append_new(decoded_df.filter(is_invalid), ["msg_id"])

    def result(self) -> DataFrame:
        return self.sales.read()


class _SaleAggregationJob(_SaleConsumerJob):
    """Base class for jobs that aggregate sales, tracking processed sales in a ledger to avoid double counting."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.ledger = MessageTable(
            spark, f"{self.location}/counted_sales", _SALES_TABLE_SCHEMA
        )

    def first_deliveries(self, batch_df: DataFrame, batch_label: str) -> DataFrame:
        """Record the batch in the ledger and return the sales not seen in earlier batches, even on replay."""
        with cached(filter_valid_sales(decode_sale_messages(batch_df))) as sales_df:
            self.ledger.append_new(sales_df, _DEDUP_KEY, batch_label)
        return self.ledger.last_added().withColumns(
            {
                "sales": lit(1).cast("bigint"),
                "units": col("order_quantity"),
                "value": line_value(),
            }
        )


class SaleWindowJob(_SaleAggregationJob):
    """Aggregates sales, units and revenue per product and one-tick window. Late sales update their event-time window."""

    def __init__(
        self, spark: SparkSession, location: str, window_seconds: int = TICK_SECONDS
    ):
        super().__init__(spark, location)
        self.window_seconds = window_seconds
        schema = "window_start timestamp, product_id string, sales bigint, units bigint, revenue double"
        self.totals = self.table("window_totals", schema, utc_date("window_start"))

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        new_sales_df = self.first_deliveries(batch_df, batch_label).withColumns(
            {
                "window_start": floor_time("publish_ts", self.window_seconds),
                "revenue": col("value"),
            }
        )
        self.totals.accumulate(
            new_sales_df,
            {"sales": F.sum, "units": F.sum, "revenue": F.sum},
            batch_label,
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class SaleSessionizationJob(_SaleAggregationJob):
    """Sessionizes each customer's sales into orders, split at gaps longer than `gap_seconds`.

    A late sale may extend an order or merge two. Each batch reopens only the orders that its customers' new sales
    could affect. It writes a tombstone (a row with zero sales) for each and upserts the merged orders.
    """

    _TOTALS = ("sales", "units", "order_value")

    def __init__(
        self, spark: SparkSession, location: str, gap_seconds: int = TICK_SECONDS
    ):
        super().__init__(spark, location)
        self.gap_seconds = gap_seconds
        totals_ddl = "sales bigint, units bigint, order_value double"
        schema = f"customer_id string, first_ts timestamp, last_ts timestamp, {totals_ddl}, revision int"
        key_cols = ["customer_id", "last_ts"]
        order_by = ["revision", "sales"]
        self.orders = self.keyed_table(
            "orders",
            schema,
            key_cols,
            order_by,
            partition=utc_date("last_ts"),
            alive="sales > 0",
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        new_sales_df = self.first_deliveries(batch_df, batch_label).selectExpr(
            "customer_id",
            "publish_ts AS first_ts",
            "publish_ts AS last_ts",
            "sales",
            "units",
            "value AS order_value",
        )
        reopened_df = (
            self._within_reach(new_sales_df)
            if self.orders.exists()
            else new_sales_df.limit(0)
        )
        merged_df = merge_spans(
            reopened_df.unionByName(new_sales_df),
            "customer_id",
            self.gap_seconds,
            self._TOTALS,
        )
        changes_df = merged_df.unionByName(reopened_df.withColumn("sales", lit(0)))
        self.orders.upsert(
            changes_df.withColumn("revision", lit(self.orders.version())), batch_label
        )

    def _within_reach(self, new_sales_df: DataFrame) -> DataFrame:
        cutoff_ts = add_seconds(F.min("first_ts"), -self.gap_seconds)
        min_date = new_sales_df.agg(utc_date(cutoff_ts)).first()[0]
        partitions = [
            day
            for day in self.orders.partitions()
            if min_date and day >= min_date.isoformat()
        ]
        cutoffs_df = new_sales_df.groupBy(col("customer_id").alias("buyer")).agg(
            cutoff_ts.alias("since")
        )
        stored_orders_df = self.orders.read(partitions).drop("revision")
        return stored_orders_df.join(
            cutoffs_df, expr("customer_id = buyer AND last_ts >= since"), "left_semi"
        )

    def result(self) -> DataFrame:
        return self.orders.read().drop("revision")


class BookingMatchJob(TableJob):
    """Matches each sale to the first order line booked within the following hour, regardless of arrival order.

    The join keys are customer, product and quantity. An as-of join avoids pairing each of the walk-in
    account's sales with all of its order lines. Each batch matches its new sales and rematches the stored
    sales that its new order lines could affect.
    """

    _KEYS = ("customer_id", "product_id", "order_quantity")
    _SALE = ("msg_id", "publish_ts", *_KEYS)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        booking_schema = "customer_id string, product_id string, order_quantity bigint, order_id string, booked_at timestamp"
        self.lines = self.table("lines", booking_schema, utc_date("booked_at"))
        schema = f"msg_id bigint, publish_ts timestamp, {booking_schema}, revision int"
        self.matches = self.keyed_table(
            "matches",
            schema,
            self._SALE,
            ["revision"],
            partition=utc_date("publish_ts"),
        )

    @staticmethod
    def combine(messages_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Union sale messages and order lines into this job's input stream."""
        return messages_df.unionByName(lines_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        new_lines_df = batch_df.filter(col("msg_id").isNull()).withColumnRenamed(
            "order_date", "booked_at"
        )
        messages_df = (
            batch_df.filter(col("msg_id").isNotNull())
            .select("msg_id", "publish_ts", "payload")
            .distinct()
        )
        sales_df, _ = run_concurrently(
            self.spark,
            lambda: stage(
                filter_valid_sales(decode_sale_messages(messages_df)).select(
                    *self._SALE
                )
            ),
            lambda: self.lines.append(new_lines_df, batch_label),
        )
        if self.matches.exists():
            sales_df = stage(
                sales_df.unionByName(self._reached_by_new_lines()).distinct()
            )
            join_keys_df = sales_df.select(*self._KEYS).distinct()
            lines_df = lookup_join(
                self._lines_around(sales_df), join_keys_df, self._KEYS, "left_semi"
            )
        else:
            lines_df = self._lines_around(sales_df)
        self.matches.append(
            self._match(sales_df, lines_df).withColumn(
                "revision", lit(self.matches.version())
            ),
            batch_label,
        )

    def _reached_by_new_lines(self) -> DataFrame:
        """Return stored sales the new lines could match, from the same day or, just after midnight, the previous day."""
        new_lines_df = self.lines.last_added()
        lookback_bounds = explode(
            array("booked_at", add_seconds("booked_at", -HOUR))
        ).alias("publish_ts")
        stored_sales_df = self.matches.read(
            self.matches.partitions_of(new_lines_df.select(lookback_bounds))
        ).select(*self._SALE)
        return lookup_join(
            stored_sales_df,
            new_lines_df.select(*self._KEYS).distinct(),
            self._KEYS,
            "left_semi",
        )

    def _lines_around(self, sales_df: DataFrame) -> DataFrame:
        sale_dates = [
            date.fromisoformat(day) for day in self.matches.partitions_of(sales_df)
        ]
        return self.lines.read(
            str(day + timedelta(offset)) for day in sale_dates for offset in (0, 1)
        )

    def _match(self, sales_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        bookings_df = lines_df.groupBy(*self._KEYS, "booked_at").agg(
            F.min("order_id").alias("order_id")
        )
        joined_df = as_of_join(
            sales_df,
            bookings_df,
            self._KEYS,
            -unix_micros("publish_ts"),
            -unix_micros("booked_at"),
        )
        is_within_hour = col("booked_at") <= add_seconds("publish_ts", HOUR)
        return joined_df.withColumns(
            {
                name: when(is_within_hour, col(name))
                for name in ("order_id", "booked_at")
            }
        )

    def result(self) -> DataFrame:
        """Return all sales, with null `order_id` and `booked_at` for those not yet matched."""
        return self.matches.read().drop("order_quantity", "revision")
