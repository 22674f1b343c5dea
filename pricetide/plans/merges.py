"""Upsert incoming batches into the customer, product and order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from pricetide.functions.utc import DAY, floor_time, utc_date
from pricetide.operators.hot_keys import lookup_join
from pricetide.operators.latest import latest_per_key
from pricetide.operators.membership import probably_among
from pricetide.plans.feeds import (
    ORDER_FEED,
    Feed,
    quarantine_invalid_records,
    get_valid_records,
)
from pricetide.session import run_concurrently
from pricetide.sources.inputs import SCHEMAS, spec_to_ddl
from pricetide.sources.scratch import stage
from pricetide.sources.specs import ORDERS
from pricetide.sources.versioned import KeyedTable, VersionedTable
from pricetide.sources.warehouse import Warehouse

MAX_BROADCAST_IDS = 2_000_000
_LINE_KEY = ["order_id", "product_id"]


def with_null_load_metadata(feed: Feed, df: DataFrame) -> DataFrame:
    """Add a null `load_date` and record id so existing rows match the feed schema and any record supersedes them."""
    return df.withColumns(
        {"load_date": lit(None).cast("date"), feed.record_id: lit(None).cast("bigint")}
    )


def get_current_table(warehouse: Warehouse, feed: Feed) -> KeyedTable:
    """Return the current table for a customer or product feed: one row per id, with its latest load metadata."""
    schema = f"{spec_to_ddl(feed.spec)}, load_date date, {feed.record_id} bigint"
    path = warehouse.path("current", feed.spec.name)
    return KeyedTable(
        warehouse.spark, path, schema, feed.spec.columns[:1], feed.delivery_order
    )


def upsert_records(
    warehouse: Warehouse, feed: Feed, initial_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Upsert the latest valid record for each id and return the table's contents.

    A missing table is initialized from `initial_df`. Rows keep their load metadata, so batches can be
    merged in any order, combined or replayed. Only the changes are written.
    """
    table = get_current_table(warehouse, feed)
    changes_df = get_valid_records(feed, incoming_df)
    if not table.exists():
        changes_df = changes_df.unionByName(with_null_load_metadata(feed, initial_df))
    run_concurrently(
        warehouse.spark,
        lambda: table.upsert(changes_df),
        lambda: quarantine_invalid_records(warehouse.location, feed, incoming_df),
    )
    return table.read()


def get_order_table(warehouse: Warehouse) -> VersionedTable:
    """Return the order lines table, partitioned by UTC order date."""
    return warehouse.versioned(
        "current", "orders", SCHEMAS["order_lines"], utc_date("order_date")
    )


def _drop_stale_records(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Drop records whose key already has a later record merged, and log the rest in the ledger."""
    schema = "order_id string, product_id string, load_date date, line_id bigint"
    ledger = warehouse.versioned(
        "current", "order_deliveries", schema, col("load_date")
    )
    if ledger.exists():
        first_partition = ledger.partitions_of(updates_df)[:1]
        recent_entries_df = ledger.read(
            partition
            for partition in ledger.partitions()
            if [partition] >= first_partition
        )
        load_order = struct(*ORDER_FEED.delivery_order)
        entries_by_key = probably_among(
            recent_entries_df, updates_df, "order_id"
        ).groupBy(_LINE_KEY)
        joined_df = updates_df.join(
            entries_by_key.agg(F.max(load_order).alias("merged")), _LINE_KEY, "left"
        )
        updates_df = stage(
            joined_df.filter(
                col("merged").isNull() | (load_order >= col("merged"))
            ).drop("merged")
        )
    ledger.append_new(updates_df, ledger.columns)
    return updates_df


def upsert_orders(
    warehouse: Warehouse, initial_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Upsert the latest valid record for each (`order_id`, `product_id`) into the order table.

    A record identical to an existing row is a no-op. Any other replaces all existing rows with its
    key, or is inserted. Only the affected date partitions are rewritten, in a single commit. A ledger
    tracks the records merged for each key, so batches can be merged in any order or replayed.
    Returns the records that changed the table, with `action` and `rows_replaced`.
    """
    table = get_order_table(warehouse)
    latest_df = latest_per_key(
        get_valid_records(ORDER_FEED, incoming_df), _LINE_KEY, ORDER_FEED.delivery_order
    )
    updates_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: _drop_stale_records(warehouse, stage(latest_df)),
        lambda: quarantine_invalid_records(warehouse.location, ORDER_FEED, incoming_df),
        lambda: table.start_from(initial_df),
    )
    changes_df = stage(
        _detect_changes(
            stage(prefilter_lines_by_order_ids(table, updates_df)), updates_df
        )
    )

    affected_partitions = table.partitions_of(
        changes_df.select(explode("dates_touched").alias("order_date"))
    )
    if affected_partitions:
        unchanged_df = lookup_join(
            table.read(affected_partitions),
            changes_df.filter(col("rows_replaced") > 0),
            _LINE_KEY,
            "left_anti",
        )
        table.replace(
            unchanged_df.unionByName(changes_df.select(ORDERS.columns)),
            affected_partitions,
        )
    return changes_df.select(
        *_LINE_KEY,
        *[name for name in ORDERS.columns if name not in _LINE_KEY],
        when(col("rows_replaced") > 0, "updated").otherwise("inserted").alias("action"),
        "rows_replaced",
    )


def prefilter_lines_by_order_ids(
    table: VersionedTable,
    orders_df: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return a small superset of the stored lines for the `order_id`s in `orders_df`, shuffling ids, not lines.

    The scan filters out nearly all other ids. Resent lines cluster in the last few date partitions, which are read
    in full. Partitions with few matches use a broadcast semi join on at most `max_broadcast_ids` ids in total.
    """
    order_days_df = table.read().select("order_id", utc_date("order_date").alias("day"))
    candidate_ids_df = probably_among(order_days_df, orders_df, "order_id").distinct()
    matched_ids_df = stage(
        candidate_ids_df.join(
            orders_df.select("order_id").distinct(), "order_id", "left_semi"
        )
    )
    id_counts_by_day = dict(matched_ids_df.groupBy("day").count().collect())
    sparse_days = [
        day
        for day, id_count in id_counts_by_day.items()
        if id_count * len(id_counts_by_day) <= max_broadcast_ids
    ]
    broadcast_ids_df = broadcast(matched_ids_df.filter(col("day").isin(sparse_days)))
    matched_lines_df = table.read(map(str, sparse_days)).join(
        broadcast_ids_df, "order_id", "left_semi"
    )
    return matched_lines_df.unionByName(
        table.read(map(str, id_counts_by_day.keys() - sparse_days))
    )


def _detect_changes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the updates with no identical existing row, with their replaced row count and affected dates."""
    line_struct = struct(*ORDERS.columns)
    incoming_df = updates_df.select(*_LINE_KEY, line_struct.alias("offered"))
    matches_df = (
        lookup_join(existing_df, incoming_df, _LINE_KEY)
        .groupBy(_LINE_KEY)
        .agg(
            count("*").alias("stored_rows"),
            bool_or(line_struct == col("offered")).alias("unchanged"),
            collect_set(floor_time("order_date", DAY)).alias("stored_days"),
        )
    )
    return (
        updates_df.join(matches_df, _LINE_KEY, "left")
        .filter(~coalesce("unchanged", lit(False)))
        .select(
            *ORDERS.columns,
            coalesce("stored_rows", lit(0)).alias("rows_replaced"),
            array_append(coalesce("stored_days", array()), col("order_date")).alias(
                "dates_touched"
            ),
        )
    )


def compact_orders(warehouse: Warehouse, order_lines_df: DataFrame) -> DataFrame:
    """Deduplicate order lines with a `copies` count, rewrite them partitioned by UTC date, and return them."""
    schema = f"{SCHEMAS['order_lines']}, order_day date, copies bigint"
    table = warehouse.versioned("current", "compacted_orders", schema, col("order_day"))
    deduplicated_df = order_lines_df.groupBy(ORDERS.columns).agg(
        count("*").alias("copies")
    )
    table.replace(deduplicated_df.withColumn("order_day", utc_date("order_date")))
    return table.read()
