"""Determine which model is in effect at any time from the model topic's messages.

Messages are grouped into one-minute tumbling UTC windows on `publish_ts`. In each window, the latest valid
message by (`publish_ts`, `msg_id`) is selected; its model takes effect at the window end and fully replaces
the previous one. Rows with the same `msg_id` are redeliveries and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    posexplode,
    struct,
    unix_micros,
    when,
)

from pricetide.functions.binding import with_columns_once
from pricetide.functions.utc import (
    MINUTE,
    add_seconds,
    floor_time,
    seconds_between,
    utc_date,
)
from pricetide.operators.latest import latest_per_key
from pricetide.operators.ordered import as_of_join, with_previous
from pricetide.plans.model_format import (
    MODEL_PRODUCTS,
    customer_count,
    decode_model,
    model_fault,
)
from pricetide.sources.local import array_literal
from pricetide.sources.scratch import stage
from pricetide.sources.versioned import VersionedTable
from pricetide.sources.warehouse import Warehouse

MESSAGE_ORDER = ["publish_ts", "msg_id"]

_HISTORY_SCHEMA = "valid_from timestamp, customer_id string, product_id string, valid_to timestamp, msg_id bigint, multiplier double"


def window_start() -> Column:
    return floor_time("publish_ts", MINUTE)


def window_end() -> Column:
    return add_seconds(window_start(), MINUTE)


def is_late() -> Column:
    """Check whether a message arrived at or after the end of its window."""
    return col("arrival_ts") >= window_end()


def filter_valid_messages(messages_df: DataFrame) -> DataFrame:
    """Return the valid messages, including redeliveries. Also works on streaming DataFrames."""
    return messages_df.filter(model_fault().isNull())


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Add a `reason` column with each message's validation error, or null if it is valid."""
    return with_columns_once(messages_df, reason=model_fault())


def deduplicate_valid_messages(messages_df: DataFrame) -> DataFrame:
    """Return `msg_id`, `publish_ts` and `payload` of each valid message, deduplicating before validation."""
    validated_df = validate_messages(
        messages_df.select("msg_id", "publish_ts", "payload").distinct()
    )
    return validated_df.filter(col("reason").isNull()).drop("reason")


def get_quarantine_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table of invalid model messages, partitioned by UTC publish date."""
    schema = "msg_id bigint, publish_ts timestamp, reason string, payload string"
    return VersionedTable(
        spark, f"{location}/quarantine/model_messages", schema, utc_date("publish_ts")
    )


def quarantine_invalid_messages(
    location: str, validated_df: DataFrame
) -> VersionedTable:
    """Quarantine each invalid message from `validate_messages` once, so none silently falls back to a default."""
    table = get_quarantine_table(validated_df.sparkSession, location)
    table.append_new(validated_df.filter(col("reason").isNotNull()), ["msg_id"])
    return table


def customer_models(valid_df: DataFrame, *columns: str) -> DataFrame:
    """Decode each valid message into one row per customer with `columns`, `customer_id` and ten `multipliers`."""
    return valid_df.select(*columns, inline(decode_model()))


def explode_by_product(
    df: DataFrame, array_column: str = "multipliers", output_column: str = "multiplier"
) -> DataFrame:
    """Explode an array of ten values into ten rows, each with its `product_id`."""
    other_columns = [column for column in df.columns if column != array_column]
    product_id = array_literal(MODEL_PRODUCTS, "string")[col("_position")].alias(
        "product_id"
    )
    return df.select(
        *other_columns, posexplode(array_column).alias("_position", output_column)
    ).select(*other_columns, product_id, output_column)


def explode_models(messages_df: DataFrame) -> DataFrame:
    """Return one row per valid message, customer and product."""
    multipliers_df = explode_by_product(
        customer_models(deduplicate_valid_messages(messages_df), "msg_id", "publish_ts")
    )
    return multipliers_df.select(
        "msg_id", "customer_id", "product_id", "publish_ts", "multiplier"
    )


def get_latest_per_window(valid_df: DataFrame, *columns: str) -> DataFrame:
    """Return `window_start`, `publish_ts`, `msg_id` and `columns` for the latest valid message in each window."""
    windowed_df = valid_df.select(
        window_start().alias("window_start"), *MESSAGE_ORDER, *columns
    )
    return latest_per_key(windowed_df, ["window_start"], MESSAGE_ORDER)


def split_latest_and_excluded(
    validated_df: DataFrame, is_eligible: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the latest eligible message per window and the deduplicated ineligible messages.

    Both come from a single scan of the topic, which also drops superseded payloads.
    """
    keys = {
        "window_start": window_start(),
        "_left_out": when(~is_eligible, col("msg_id")),
    }
    deduplicated_df = stage(
        latest_per_key(validated_df.withColumns(keys), list(keys), MESSAGE_ORDER).drop(
            "_left_out"
        )
    )
    return deduplicated_df.filter(is_eligible), deduplicated_df.filter(~is_eligible)


def get_latest_models(messages_df: DataFrame) -> DataFrame:
    """Return each window's latest valid message, its `customers` count and the window's valid `messages` count.

    Customers are counted during the scan to avoid shuffling payloads.
    """
    return (
        filter_valid_messages(messages_df)
        .select(*MESSAGE_ORDER, customer_count().alias("customers"))
        .distinct()
        .groupBy(window_start().alias("window_start"))
        .agg(
            F.max(struct(*MESSAGE_ORDER, "customers")).alias("winner"),
            count("*").alias("messages"),
        )
        .select(
            "window_start",
            "winner.msg_id",
            "winner.publish_ts",
            "messages",
            "winner.customers",
        )
    )


def join_models_asof(ticks_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Add the `msg_id`, `visible_from` and `age_seconds` of the model in effect at each tick, or nulls if none."""
    models_df = latest_df.select(*MESSAGE_ORDER, window_end().alias("visible_from"))
    joined_df = as_of_join(ticks_df, models_df, [], col("tick_ts"), col("visible_from"))
    return joined_df.select(
        *ticks_df.columns,
        "msg_id",
        "visible_from",
        seconds_between("publish_ts", "tick_ts").alias("age_seconds"),
    )


def write_model_history(warehouse: Warehouse, messages_df: DataFrame) -> DataFrame:
    """Write and return every multiplier that took effect, with its `valid_from` and `valid_to`."""
    latest_df = stage(
        get_latest_per_window(filter_valid_messages(messages_df), "payload")
    )
    period_starts_df = latest_df.select(
        "msg_id",
        window_end().alias("valid_from"),
        (-unix_micros("window_start")).alias("age"),
    )
    periods_df = with_previous(
        period_starts_df, [], ["age"], col("valid_from"), "valid_to"
    )
    table = warehouse.versioned(
        "campaign", "model_history", _HISTORY_SCHEMA, utc_date("valid_from")
    )
    table.replace(
        explode_by_product(
            customer_models(
                latest_df.join(periods_df, "msg_id"), "valid_from", "valid_to", "msg_id"
            )
        )
    )
    return table.read()
