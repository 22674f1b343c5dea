"""Schemas and readers for the input tables, each a `<table>.parquet` file or folder in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.session import get_shuffle_partitions
from pricetide.sources.specs import CUSTOMERS, ORDERS, PRODUCTS, TableSpec

BATCH_BYTES_PER_PARTITION = 32 << 20


def spec_to_ddl(spec: TableSpec) -> str:
    """Return the spec's schema as a DDL string."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in spec.schema
    )


FIELD_LIST_TYPE = (
    "array<struct<name: string, type: string, mode: string, description: string>>"
)

SCHEMAS = {
    "customer_master": spec_to_ddl(CUSTOMERS),
    "product_catalog": spec_to_ddl(PRODUCTS),
    "order_lines": spec_to_ddl(ORDERS),
    "table_specs": f"spec_id bigint, dataset_name string, table_name string, field_specs {FIELD_LIST_TYPE}",
    "customer_feed": (
        "row_id bigint, load_date date, customer_id string, customer_name string, customer_email string, "
        "created_at string, seed string"
    ),
    "product_feed": "row_id bigint, load_date date, product_id string, product_name string, product_price string",
    "order_feed": "line_id bigint, load_date date, csv_line string",
    "campaign_ticks": "tick_id bigint, tick_ts timestamp, day_factor bigint",
    "campaign_model": "customer_id string, product_id string, multiplier double",
    "model_messages": "msg_id bigint, publish_ts timestamp, arrival_ts timestamp, payload string",
    "sale_messages": "msg_id bigint, publish_ts timestamp, payload string",
    "discount_offers": (
        "offer_id bigint, offer_date date, customer_id string, product_id string, randomized boolean, "
        "discounted boolean, order_quantity bigint"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def get_batch_limit_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict[str, int]:
    """Return file source options that limit each micro-batch by file count if given, otherwise by bytes."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and newly arriving files, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **get_batch_limit_options(spark, files_per_batch)
    )
    # Use a glob so the path can be either a single file or a folder.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")
