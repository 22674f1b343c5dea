"""Message topics backed by a folder or by Kafka (addressed as `kafka://servers/topic`)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    from_json,
    inline,
    shiftleft,
    xxhash64,
)

from pricetide.session import PARQUET_TIMESTAMP_SETTINGS, get_shuffle_partitions, tuned
from pricetide.sources.folders import Folder
from pricetide.sources.inputs import SCHEMAS, get_batch_limit_options

_KAFKA_SCHEME = "kafka://"
_OFFSET_BITS = 48
_BATCH_RECORDS_PER_PARTITION = 100_000
# Each row group is read by one task, so small row groups let consumers decode a large file in parallel.
_ROW_GROUP_BYTES = 4 << 20
_MESSAGE_SCHEMA = SCHEMAS["model_messages"]


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish (`issue`, `key`, `payload`) rows, timestamped with `publish_ts` if present, else the current time.

        An issue is a batch of messages published as a unit. Keys are unique within an issue.
        """

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the topic from the start in bounded batches of (`msg_id`, `publish_ts`, `arrival_ts`, `payload`)."""


def _publish_time(messages: DataFrame) -> Column:
    return (
        col("publish_ts") if "publish_ts" in messages.columns else current_timestamp()
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet with the message table schema, partitioned by issue.

    Republishing an issue overwrites its partition. Message IDs are hashes of the issue, key and publish time, so
    consumers see a republished message as a redelivery.
    """

    spark: SparkSession
    path: str

    def publish(self, messages: DataFrame) -> None:
        timestamped_df = messages.withColumn("publish_ts", _publish_time(messages))
        msg_id = xxhash64("issue", "key", "publish_ts").alias("msg_id")
        with tuned(messages.sparkSession, PARQUET_TIMESTAMP_SETTINGS):
            (
                timestamped_df.select(
                    "issue",
                    msg_id,
                    "publish_ts",
                    col("publish_ts").alias("arrival_ts"),
                    "payload",
                )
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("parquet.block.size", _ROW_GROUP_BYTES)
                .partitionBy("issue")
                .parquet(self.path)
            )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        # Missing files are safe to ignore: only republishing an issue removes files, and the new ones are read later.
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": True,
            **get_batch_limit_options(self.spark, files_per_batch),
        }
        reader = self.spark.readStream.schema(_MESSAGE_SCHEMA).options(**options)
        return reader.parquet(Folder(self.spark, self.path).create().path)

    def read(self) -> DataFrame:
        """Read the `payload` of every message published so far."""
        reader = self.spark.read.schema("payload string")
        return reader.parquet(
            Folder(self.spark, self.path).create().path, recursiveFileLookup=True
        )

    def read_objects(self, schema: str) -> DataFrame:
        """Parse every published payload as a JSON object matching `schema`. A malformed payload fails the read."""
        return self.read().select(
            inline(array(from_json("payload", schema, {"mode": "FAILFAST"})))
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Republishing an issue after a failure produces duplicate messages with the same keys and payloads.
    """

    spark: SparkSession
    servers: str
    name: str

    @classmethod
    def at(cls, spark: SparkSession, address: str) -> KafkaTopic:
        """Build a `KafkaTopic` from a `kafka://servers/topic` address."""
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        if not (address.startswith(_KAFKA_SCHEME) and servers and name):
            raise ValueError(f"expected {_KAFKA_SCHEME}servers/topic, got {address}")
        return cls(spark, servers, name)

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            "key",
            col("payload").alias("value"),
            _publish_time(messages).alias("timestamp"),
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).option("topic", self.name).save()

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": _BATCH_RECORDS_PER_PARTITION
            * get_shuffle_partitions(self.spark),
        }
        return kafka_records_to_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message table schema.

    A Kafka record has a single timestamp, which is used for both `publish_ts` and `arrival_ts`.
    """
    return records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("msg_id"),
        col("timestamp").alias("publish_ts"),
        col("timestamp").alias("arrival_ts"),
        col("value").cast("string").alias("payload"),
    )


def open_topic(spark: SparkSession, address: str) -> FolderTopic | KafkaTopic:
    """Open the topic at a folder path or a `kafka://servers/topic` address."""
    return (
        KafkaTopic.at(spark, address)
        if address.startswith(_KAFKA_SCHEME)
        else FolderTopic(spark, address)
    )
