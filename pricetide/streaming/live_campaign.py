"""Live campaign jobs that consume the model topic and publish customer purchases at every tick."""

from __future__ import annotations

from abc import abstractmethod
from bisect import bisect_left
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions.draws import uniform_int
from pricetide.functions.utc import MINUTE, add_seconds, floor_time, utc_date
from pricetide.operators.latest import latest_per_key
from pricetide.plans import models
from pricetide.plans.campaign_rules import (
    MAX_DAY_FACTOR,
    MIN_DAY_FACTOR,
    TICK_SECONDS,
    CampaignRules,
)
from pricetide.plans.campaign_runs import score_ticks_from_topic
from pricetide.plans.models import MESSAGE_ORDER
from pricetide.plans.sale_format import encode_campaign_sales
from pricetide.plans.scoring import score_customer_models
from pricetide.session import run_concurrently
from pricetide.sources.inputs import SCHEMAS
from pricetide.sources.scratch import stage
from pricetide.sources.topics import Topic
from pricetide.streaming.job import (
    FinalizingJob,
    create_clock_stream,
    write_if_nonempty,
)


def timestamps_to_ticks(
    timestamps: DataFrame, period_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Map each `timestamp` to the next tick. The tick's ID and day factor are derived from its time alone."""
    ticks = timestamps.select(
        add_seconds(floor_time("timestamp", period_seconds), period_seconds).alias(
            "tick_ts"
        )
    )
    return ticks.select(
        (unix_seconds("tick_ts") / period_seconds).cast("bigint").alias("tick_id"),
        "tick_ts",
        uniform_int(MIN_DAY_FACTOR, MAX_DAY_FACTOR, "day_factor", "tick_ts").alias(
            "day_factor"
        ),
    )


def create_tick_stream(
    spark: SparkSession, period_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Create a stream of ticks from the wall clock.

    The upcoming tick is emitted every second, so a batch that starts exactly at the tick's time already
    contains it. The campaign scores each tick once, when it is due.
    """
    return timestamps_to_ticks(create_clock_stream(spark), period_seconds)


class _BaseCampaign(FinalizingJob):
    """Scores each tick once, using the valid, on-time model messages from one-minute windows that ended by then.

    A backlog may be read in any order and any number of batches, so scoring is not done per batch. Ticks stay pending
    until `finish` marks the topic complete. If the grace period `patience` is set, a tick is also scored once the job
    has read all data that arrived by the start of the tick's minute plus `patience`.

    A tick's sales are published before it is marked as scored. After a failure between the two steps,
    the same issue is republished, which a folder topic overwrites rather than duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        customers: DataFrame,
        products: DataFrame,
        destination: Topic,
        rules: CampaignRules = CampaignRules(),
        patience: timedelta | None = None,
    ):
        super().__init__(spark, location)
        self.destination = destination
        self.rules = rules
        self.patience = patience
        # Snapshot these tables once; later changes take effect only after a restart.
        self.customers, self.products = run_concurrently(
            spark,
            lambda: stage(customers.select("customer_id", "seed")),
            lambda: stage(products.select("product_id", "product_price")),
        )
        late_schema = "msg_id bigint, publish_ts timestamp, arrival_ts timestamp"
        self.late = self.table("late_messages", late_schema, utc_date("publish_ts"))
        self.waiting = self.table("waiting_ticks", SCHEMAS["campaign_ticks"])
        self.scored = self.table(
            "scored_ticks", "tick_id bigint, tick_ts timestamp", utc_date("tick_ts")
        )

    @abstractmethod
    def _take_messages(self, validated_df: DataFrame, is_eligible: Column) -> None:
        """Store the models from eligible messages and pass the remaining messages to `_set_aside`."""

    @abstractmethod
    def _sales(self, ticks: DataFrame, first_day: str) -> DataFrame:
        """Compute sales for `ticks` using the stored models. `first_day` is the date of the earliest tick."""

    @staticmethod
    def combine(messages: DataFrame, ticks: DataFrame) -> DataFrame:
        """Union the model messages and ticks into one stream for `catch_up`."""
        return messages.unionByName(ticks, allowMissingColumns=True)

    def add_ticks(self, ticks: DataFrame) -> None:
        """Queue ticks for scoring. Duplicate ticks are scored only once."""
        with self.tidily():
            write_if_nonempty(
                stage(ticks.select(self.waiting.columns)), self.waiting.append
            )

    def process(self, batch: DataFrame, label: str) -> None:
        batch = self.combine(batch, self.waiting.read([]))
        validated_df = models.validate_messages(
            batch.filter(col("tick_id").isNull()).drop(*self.waiting.columns)
        )
        run_concurrently(
            self.spark,
            lambda: self._take_messages(
                validated_df, col("reason").isNull() & ~models.is_late()
            ),
            lambda: self.add_ticks(batch.filter(col("tick_id").isNotNull())),
        )

    def run_live(
        self, messages: DataFrame, ticks: DataFrame, trigger_seconds: int = TICK_SECONDS
    ) -> StreamingQuery:
        """At a fixed interval, queue new ticks, process all available model messages, and score the due ticks."""
        return self.catch_up_on(ticks, messages, trigger_seconds, self.add_ticks)

    def settle(self, processed_until: datetime) -> None:
        if self.patience is not None:
            self._score(
                floor_time("tick_ts", MINUTE) <= lit(processed_until - self.patience)
            )

    def finish(self) -> None:
        """Score all pending ticks. Call this once the stream has stopped and the topic is complete."""
        with self.tidily():
            self._score(lit(True))

    def late_count(self) -> int:
        """Count the valid messages dropped for arriving after their one-minute window."""
        return self.late.read().count()

    def _set_aside(self, excluded_df: DataFrame) -> None:
        late_df = excluded_df.filter("reason IS NULL")
        invalid_df = excluded_df.filter("reason IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: write_if_nonempty(
                late_df, lambda df: self.late.append_new(df, ["msg_id"])
            ),
            lambda: write_if_nonempty(
                invalid_df,
                lambda df: models.quarantine_invalid_messages(self.location, df),
            ),
        )

    def _score(self, is_due: Column) -> None:
        pending_ticks = self.waiting.read()
        days = self.scored.partitions_of(pending_ticks.filter(is_due))
        if not days:
            return
        due_ticks = stage(
            pending_ticks.filter(is_due)
            .distinct()
            .join(self.scored.read(days), "tick_id", "left_anti")
        )
        self.destination.publish(
            encode_campaign_sales(self._sales(due_ticks, days[0]), due_ticks)
        )
        self.scored.append(due_ticks)
        self.waiting.replace(pending_ticks.filter(~is_due))


class LiveCampaign(_BaseCampaign):
    """A campaign that uses full model snapshots: each minute's latest message replaces the previous model."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        model_schema = "window_start timestamp, publish_ts timestamp, msg_id bigint, payload string"
        self.minute_models = self.keyed_table(
            "minute_models",
            model_schema,
            ["window_start"],
            MESSAGE_ORDER,
            partition=utc_date("publish_ts"),
        )

    def _take_messages(self, validated_df: DataFrame, is_eligible: Column) -> None:
        latest_df, excluded_df = models.split_latest_and_excluded(
            validated_df, is_eligible
        )
        run_concurrently(
            self.spark,
            lambda: write_if_nonempty(latest_df, self.minute_models.append),
            lambda: self._set_aside(excluded_df),
        )

    def _sales(self, ticks: DataFrame, first_day: str) -> DataFrame:
        # A tick's active model comes from the same day, or else from the most recent earlier day that has a model.
        days = self.minute_models.partitions()
        models_df = self.minute_models.read(
            days[max(bisect_left(days, first_day) - 1, 0) :]
        )
        return score_ticks_from_topic(
            ticks, models_df, self.customers, self.products, self.rules
        )


class MergedModelCampaign(_BaseCampaign):
    """A campaign whose model is merged from many messages, keeping the latest row for each customer.

    `history` holds the latest row per customer and minute. `current` drops the rows that were already superseded
    when the last ticks were scored, so the cost of a tick scales with the number of customers rather than the topic's
    age. `history` is used for scoring only when ticks arrive out of order.
    """

    _ROW = "customer_id string, visible_from timestamp, publish_ts timestamp, msg_id bigint, multipliers array<double>"
    _KEY = ("customer_id", "visible_from")

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        by_day = utc_date("publish_ts")
        self.history = self.keyed_table(
            "customer_model_history",
            self._ROW,
            self._KEY,
            MESSAGE_ORDER,
            partition=by_day,
        )
        self.current = self.keyed_table(
            "customer_models", self._ROW, self._KEY, MESSAGE_ORDER
        )

    def newest_multipliers(self) -> DataFrame:
        """Return the latest model row for each customer."""
        return latest_per_key(self.current.read(), ["customer_id"], MESSAGE_ORDER)

    def _take_messages(self, validated_df: DataFrame, is_eligible: Column) -> None:
        validated_df = stage(
            validated_df.withColumn("visible_from", models.window_end())
        )

        def upsert_models(eligible_df: DataFrame) -> None:
            self.history.upsert(
                models.customer_models(eligible_df, "visible_from", *MESSAGE_ORDER)
            )
            self.current.append(self.history.last_added())

        run_concurrently(
            self.spark,
            lambda: write_if_nonempty(validated_df.filter(is_eligible), upsert_models),
            lambda: self._set_aside(validated_df.filter(~is_eligible)),
        )

    def _sales(self, ticks: DataFrame, first_day: str) -> DataFrame:
        tick_micros = unix_micros("tick_ts")
        last_scored_micros = (
            self.scored.read(self.scored.partitions()[-1:])
            .agg(F.max(tick_micros))
            .first()[0]
        )
        in_order = (
            last_scored_micros is None
            or ticks.filter(tick_micros < last_scored_micros).isEmpty()
        )
        if in_order and last_scored_micros is not None:
            future_visible_from = when(
                unix_micros("visible_from") > last_scored_micros, col("visible_from")
            )
            current_df = self.current.read().withColumn("turn", future_visible_from)
            self.current.replace(
                latest_per_key(current_df, ["customer_id", "turn"], MESSAGE_ORDER)
            )
        model_versions = (self.current if in_order else self.history).read()
        return score_customer_models(
            ticks, self.customers, self.products, model_versions, self.rules
        )
