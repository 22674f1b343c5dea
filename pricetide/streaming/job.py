"""Base classes and helpers for streaming jobs that store their state in tables.

A watermark bounds Spark's state by dropping late data. Most of the shop's streams must
not drop anything, so their state is stored in tables partitioned by day. Each micro-batch reads only the
affected partitions, and writes only the changed rows or a few daily aggregates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetide.sources.retention import delete_expired_folders
from pricetide.sources.scratch import passing_stages
from pricetide.sources.versioned import KeyedTable, VersionedTable


def create_clock_stream(spark: SparkSession) -> DataFrame:
    """Create a rate stream that emits one wall-clock `timestamp` per second."""
    return spark.readStream.format("rate").option("numPartitions", 1).load()


def write_if_nonempty(rows: DataFrame, write: Callable[[DataFrame], object]) -> None:
    """Call `write` only if `rows` is not empty, to avoid an unnecessary folder and commit."""
    if not rows.isEmpty():
        write(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for several writes and unpersist on exit. Lost blocks are recomputed from the batch's source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class TableJob(ABC):
    """A streaming job whose `process` is idempotent: it may be interrupted at any point and retried on the same batch.

    Table folders that the running job wrote and later superseded are deleted after `retention`, so
    other readers must finish reading a snapshot within that time.
    """

    retention = timedelta(hours=1)

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table(
        self, name: str, schema: str, partition: Column | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.location}/{name}", schema, partition)

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        **options,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.location}/{name}", schema, keys, order, **options
        )

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch. `label` is unique per batch and stable across replays."""

    @contextmanager
    def tidily(self) -> Iterator[None]:
        """On exit, free the block's scratch space and delete folders past the retention period."""
        with passing_stages():
            yield
        delete_expired_folders(self.location, self.retention)

    def _follow(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        checkpoint: str,
        trigger_seconds: int | None,
    ) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(handler).option(
            "checkpointLocation", f"{self.location}/{checkpoint}"
        )
        if trigger_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep the label unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with self.tidily():
            self.process(batch, f"{query_id}/{batch_id}")

    def start(self, stream: DataFrame, trigger_seconds: int) -> StreamingQuery:
        """Start the streaming query with a fixed trigger interval, resuming from the job's checkpoint."""
        return self._follow(stream, self._handle, "checkpoint", trigger_seconds)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, blocking until done."""
        self._follow(stream, self._handle, "checkpoint", None).awaitTermination()


class FinalizingJob(TableJob):
    """A job with a finalization step that cannot run per batch, because it may depend on files not yet read.

    It finalizes only after reading all available data, so results do not depend on a backlog's order or batching.
    """

    @abstractmethod
    def settle(self, processed_until: datetime) -> None:
        """Finalize the results that are ready, given that all data that arrived by `processed_until` is processed."""

    def catch_up(self, stream: DataFrame) -> None:
        started_at = datetime.now(UTC)
        super().catch_up(stream)
        with self.tidily():
            self.settle(started_at)

    def catch_up_on(
        self,
        trigger_stream: DataFrame,
        stream: DataFrame,
        trigger_seconds: int,
        on_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """At a fixed interval, pass the new rows of `trigger_stream` to `on_batch`, then catch up on `stream`."""

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            on_batch(batch)
            self.catch_up(stream)

        return self._follow(
            trigger_stream, handle_batch, "pulse_checkpoint", trigger_seconds
        )

    def start(self, stream: DataFrame, trigger_seconds: int) -> StreamingQuery:
        return self.catch_up_on(
            create_clock_stream(self.spark), stream, trigger_seconds, lambda _: None
        )
