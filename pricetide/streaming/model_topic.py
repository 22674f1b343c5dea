"""Streaming jobs that consume the model topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from pricetide.functions.utc import add_seconds, floor_time, seconds_between, utc_date
from pricetide.operators.ordered import with_previous
from pricetide.plans import models
from pricetide.plans.campaign_rules import TICK_SECONDS
from pricetide.plans.model_format import customer_count
from pricetide.plans.models import MESSAGE_ORDER
from pricetide.session import run_concurrently
from pricetide.sources.inputs import SCHEMAS
from pricetide.sources.scratch import stage
from pricetide.streaming.job import FinalizingJob, TableJob, cached, write_if_nonempty


class MinuteModelJob(FinalizingJob):
    """Appends the latest valid, on-time message of each one-minute window exactly once, after the window closes.

    The watermark is the latest publish time among those messages, minus `delay_seconds` to allow for lagging
    partitions. It advances only once the backlog is drained, closing the windows that end at or before it. An on-time
    message received for an already emitted window is stored in `overdue` and does not change the output.
    """

    def __init__(self, spark: SparkSession, location: str, delay_seconds: int = 0):
        super().__init__(spark, location)
        self.delay_seconds = delay_seconds
        base_schema = "window_start timestamp, msg_id bigint, publish_ts timestamp"
        publish_date = utc_date("publish_ts")
        self.open = self.keyed_table(
            "open_minutes",
            f"{base_schema}, payload string",
            ["window_start"],
            MESSAGE_ORDER,
        )
        self.emitted = self.table(
            "minute_models",
            f"{base_schema}, customers bigint, payload string",
            publish_date,
        )
        self.overdue = self.table(
            "overdue_messages", SCHEMAS["model_messages"], publish_date
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        latest_df, excluded_df = models.split_latest_and_excluded(
            models.validate_messages(batch_df),
            col("reason").isNull() & ~models.is_late(),
        )
        invalid_df = excluded_df.filter(col("reason").isNotNull())
        run_concurrently(
            self.spark,
            lambda: write_if_nonempty(latest_df, self.open.append),
            lambda: write_if_nonempty(
                invalid_df,
                lambda df: models.quarantine_invalid_messages(self.location, df),
            ),
            lambda: self._keep_overdue(batch_df, latest_df),
        )

    def _keep_overdue(self, batch_df: DataFrame, latest_df: DataFrame) -> None:
        if not self.emitted.exists():
            return
        emitted_df = self.emitted.read(self.emitted.partitions_of(latest_df))
        emitted_windows_df = stage(
            latest_df.select("window_start").join(
                emitted_df, "window_start", "left_semi"
            )
        )
        if not emitted_windows_df.isEmpty():
            overdue_df = batch_df.join(
                emitted_windows_df,
                models.window_start() == col("window_start"),
                "left_semi",
            )
            self.overdue.append_new(
                stage(
                    models.filter_valid_messages(overdue_df.filter(~models.is_late()))
                ),
                ["msg_id"],
            )

    def settle(self, read_up_to: datetime) -> None:
        windows_df = self.open.read()
        watermark_expr = unix_micros(
            add_seconds(F.max("publish_ts"), -self.delay_seconds)
        )
        window_end = unix_micros(models.window_end())
        watermark, earliest_end = windows_df.agg(
            watermark_expr, F.min(window_end)
        ).first()
        if watermark is not None and earliest_end <= watermark:
            closed_df = windows_df.filter(window_end <= watermark).withColumn(
                "customers", customer_count()
            )
            self.emitted.append_new(closed_df, ["window_start"])
            self.open.replace(windows_df.filter(window_end > watermark))

    def result(self) -> DataFrame:
        """Return each closed window with its latest message and the number of customers in that model."""
        return self.emitted.read()


class LateModelJob(TableJob):
    """Stores late messages in a side table and tracks per-minute metrics on the impact of dropping them."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        publish_date = utc_date("publish_ts")
        self.late = self.table("late_messages", SCHEMAS["model_messages"], publish_date)
        self.seen = self.table(
            "seen_messages",
            "msg_id bigint, publish_ts timestamp, arrival_ts timestamp",
            publish_date,
        )
        self.minutes = self.table(
            "minutes",
            "window_start timestamp, late_messages bigint, on_time_messages bigint, max_late_seconds double, "
            "winner struct<publish_ts: timestamp, msg_id: bigint, late: boolean>",
            utc_date("window_start"),
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        with cached(models.filter_valid_messages(batch_df)) as valid_df:
            run_concurrently(
                self.spark,
                lambda: self.late.append_new(
                    valid_df.filter(models.is_late()), ["msg_id"]
                ),
                lambda: self.seen.append_new(valid_df, ["msg_id"], batch_label),
            )
        is_late = models.is_late()
        new_metrics_df = self.seen.last_added().select(
            models.window_start().alias("window_start"),
            is_late.cast("bigint").alias("late_messages"),
            (~is_late).cast("bigint").alias("on_time_messages"),
            when(is_late, seconds_between(models.window_end(), "arrival_ts")).alias(
                "max_late_seconds"
            ),
            struct(*MESSAGE_ORDER, is_late.alias("late")).alias("winner"),
        )
        aggregations = {
            "late_messages": F.sum,
            "on_time_messages": F.sum,
            "max_late_seconds": F.max,
            "winner": F.max,
        }
        self.minutes.accumulate(new_metrics_df, aggregations, batch_label)

    def result(self) -> DataFrame:
        """Return the windows with late messages, flagging those whose most recently published message was late."""
        affected_df = self.minutes.read().filter(col("late_messages") > 0)
        return affected_df.withColumn("winner_lost", col("winner.late")).drop("winner")


class CustomerModelJob(TableJob):
    """Upserts each customer's latest multipliers, for models split across multiple messages."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "customer_id string, msg_id bigint, publish_ts timestamp, multipliers array<double>"
        self.newest = self.keyed_table(
            "customer_models", schema, ["customer_id"], MESSAGE_ORDER
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        with cached(models.validate_messages(batch_df.distinct())) as validated_df:
            models_df = models.customer_models(
                validated_df.filter(col("reason").isNull()), *MESSAGE_ORDER
            )
            run_concurrently(
                self.spark,
                lambda: self.newest.upsert(models_df),
                lambda: models.quarantine_invalid_messages(self.location, validated_df),
            )

    def result(self) -> DataFrame:
        return self.newest.read()


class ModelGapJob(TableJob):
    """Reports gaps longer than one tick between valid, on-time messages.

    Such a gap cannot fit inside a one-tick bucket, so only each bucket's first and last message are stored:
    240 rows a day regardless of topic volume. An out-of-order message can shorten or remove a reported gap.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_gap_seconds: int = TICK_SECONDS
    ):
        super().__init__(spark, location)
        self.max_pause_seconds = max_gap_seconds
        self.slots = self.table(
            "slots",
            "slot timestamp, first_ts timestamp, last struct<publish_ts: timestamp, msg_id: bigint>",
        )
        self.silences = self.table(
            "silences",
            "silent_from timestamp, silent_to timestamp, seconds double, last_msg_id bigint",
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        on_time_df = models.filter_valid_messages(
            batch_df.filter(~models.is_late())
        ).select(
            floor_time("publish_ts", self.max_pause_seconds).alias("slot"),
            col("publish_ts").alias("first_ts"),
            struct(*MESSAGE_ORDER).alias("last"),
        )
        self.slots.accumulate(
            on_time_df, {"first_ts": F.min, "last": F.max}, batch_label
        )
        gaps_df = with_previous(
            self.slots.read(), [], ["slot"], col("last"), "before"
        ).select(
            col("before.publish_ts").alias("silent_from"),
            col("first_ts").alias("silent_to"),
            seconds_between("before.publish_ts", "first_ts").alias("seconds"),
            col("before.msg_id").alias("last_msg_id"),
        )
        self.silences.replace(gaps_df.filter(col("seconds") > self.max_pause_seconds))

    def result(self) -> DataFrame:
        return self.silences.read()
