"""The sale topic's message format: one JSON object per sale."""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    get,
    length,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from pricetide.functions.binding import bind, with_columns_once
from pricetide.functions.json_text import parse_json_members, string_value
from pricetide.functions.text_forms import parse_float, parse_integer, parse_text
from pricetide.sources.topics import FolderTopic

SALE_FIELDS = ["customer_id", "product_id", "product_price", "order_quantity"]
SALE_SCHEMA = (
    "customer_id string, product_id string, product_price double, order_quantity bigint"
)
_CAMPAIGN_SALE_SCHEMA = (
    "tick_id bigint, customer_id string, product_id string, model_msg_id bigint, "
    "product_price double, order_quantity bigint"
)

# The fast path covers nearly all traffic: standard fields in standard order, with no escapes or long numbers.
# Any match is a valid sale, and the capture groups are the four sale fields.
# A price written as the integer -0 must parse as positive zero, so its sign is not captured.
_ID_PATTERN = r'"([^"\\\x00-\x1f]++)"'
_INTEGER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,14}+)"
_PRICE_PATTERN = rf"(?:-(?=0,))?+({_INTEGER_PATTERN}(?:\.[0-9]{{1,99}}+)?+)"
_FAST_PATH_SALE_PATTERN = (
    rf'\{{(?:"tick_id":{_INTEGER_PATTERN},)?+"customer_id": ?{_ID_PATTERN}, ?"product_id": ?{_ID_PATTERN}, ?'
    r'(?:"model_msg_id":(?:null|0|-?+[1-9][0-9]{0,18}+),)?+'
    rf'"product_price": ?{_PRICE_PATTERN}, ?"order_quantity": ?({_INTEGER_PATTERN})\}}'
)


def _get_unique_member(members: Column, key: str) -> Column:
    """Return the value for `key`, or null if the key is missing or duplicated."""
    matching_members = F.filter(
        members, lambda member: string_value(member["key"]) == key
    )
    return bind(
        matching_members,
        lambda matches: when(size(matches) == 1, get(matches, 0)["value"]),
    )


@cache
def decode_sale() -> Column:
    """Parse the `payload` column into a struct of the four sale fields, or null if it is invalid.

    A valid payload is a strict JSON object with each field exactly once: the ids as non-empty strings, the price as
    a finite number and the quantity as an integer. Quoted numbers are rejected, and other keys are ignored.
    """

    def parse_fields(members: Column) -> Column:
        return struct(
            bind(
                string_value(_get_unique_member(members, "customer_id")), parse_text
            ).alias("customer_id"),
            bind(
                string_value(_get_unique_member(members, "product_id")), parse_text
            ).alias("product_id"),
            bind(_get_unique_member(members, "product_price"), parse_float).alias(
                "product_price"
            ),
            bind(_get_unique_member(members, "order_quantity"), parse_integer).alias(
                "order_quantity"
            ),
        )

    def null_if_incomplete(sale: Column) -> Column:
        return when(
            reduce(and_, (sale[name].isNotNull() for name in SALE_FIELDS)), sale
        )

    return bind(
        bind(parse_json_members(col("payload")), parse_fields), null_if_incomplete
    )


def decode_sale_messages(messages: DataFrame) -> DataFrame:
    """Add a decoded `sale` column, which is null for invalid messages.

    On the fast path, one regex match validates the payload and extracts its fields; other payloads fall back to the
    full parser. These are separate steps because Spark cannot generate code for the parser and would use interpreted
    evaluation for every expression that shares a generator with it.
    """
    delimited_fields = regexp_replace(
        "payload", rf"\A(?:{_FAST_PATH_SALE_PATTERN}\z|(?s:.*))", '$1"$2"$3"$4'
    )
    raw_values = col("_texts")
    schema_fields = enumerate(StructType.fromDDL(SALE_SCHEMA))
    fast_path_sale = struct(
        *[
            raw_values[index].cast(field.dataType).alias(field.name)
            for index, field in schema_fields
        ]
    )
    sale = when(raw_values[0] != "", fast_path_sale).otherwise(decode_sale())
    decoded = with_columns_once(
        messages, _texts=split(delimited_fields, '"')
    ).withColumn("_sale", sale)
    return with_columns_once(decoded, sale=col("_sale")).drop("_texts", "_sale")


def filter_valid_sales(decoded: DataFrame) -> DataFrame:
    """Return `msg_id`, `publish_ts` and the sale fields of valid messages, including redeliveries."""
    return decoded.filter(col("sale").isNotNull()).select(
        "msg_id", "publish_ts", "sale.*"
    )


def encode_campaign_sales(sales: DataFrame, ticks: DataFrame) -> DataFrame:
    """Encode campaign sales as messages with one `issue` per tick, the tick's timestamp and a deduplication key."""
    fields = [
        name
        for name in StructType.fromDDL(_CAMPAIGN_SALE_SCHEMA).names
        if name in sales.columns
    ]
    # Safe to broadcast: two numbers per scored tick, under 2 MB for a full year.
    tick_timestamps = broadcast(
        ticks.select("tick_id", col("tick_ts").alias("publish_ts"))
    )
    # Output is written sequentially by `issue`, so sort before serialization, while rows are still small.
    sorted_sales = sales.join(tick_timestamps, "tick_id").sortWithinPartitions(
        "tick_id"
    )
    return sorted_sales.select(
        col("tick_id").alias("issue"),
        concat_ws(
            "/", "tick_id", length("customer_id"), "customer_id", "product_id"
        ).alias("key"),
        "publish_ts",
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("payload"),
    )


def read_campaign_sales(topic: FolderTopic, with_model: bool = False) -> DataFrame:
    """Read sales encoded by `encode_campaign_sales` from a topic.

    If `with_model` is true, include `model_msg_id`, the model message used to price each sale.
    """
    sales = topic.read_objects(_CAMPAIGN_SALE_SCHEMA)
    return sales if with_model else sales.drop("model_msg_id")
