"""Build SCD Type 2 histories from daily batches and run point-in-time lookups.

Every window here runs over one row per id and load date, so its size is bounded by the number of days
rather than the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, unix_date

from pricetide.functions.text_forms import parse_text
from pricetide.operators.latest import latest_per_key
from pricetide.operators.membership import probably_among
from pricetide.operators.ordered import as_of_join
from pricetide.plans.feeds import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    quarantine_invalid_records,
    get_valid_records,
)
from pricetide.plans.merges import with_null_load_metadata
from pricetide.session import run_concurrently
from pricetide.sources.versioned import KeyedTable
from pricetide.sources.warehouse import Warehouse

_TRACKED_COLUMNS = ["customer_name", "customer_email", "seed"]
_STATE_SCHEMA = "customer_id string, load_date date, row_id bigint, customer_name string, customer_email string, seed bigint"
_HISTORY_SCHEMA = (
    "customer_id string, version int, customer_name string, customer_email string, seed bigint, "
    "valid_from date, valid_to date, revision int, stands boolean"
)


def _build_validity_periods(
    states_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive identical states into validity periods. Expects one row per key and `load_date`."""
    window_spec = Window.partitionBy(key).orderBy("load_date")
    state = struct(*tracked_columns)
    changes_df = states_df.withColumn("previous", lag(state).over(window_spec)).filter(
        ~state.eqNullSafe(col("previous"))
    )
    return changes_df.withColumns(
        {
            "version": row_number().over(window_spec),
            "valid_from": col("load_date"),
            "valid_to": lead("load_date").over(window_spec),
        }
    )


def get_daily_prices(product_feed_df: DataFrame) -> DataFrame:
    """Return the price from the latest valid record per product and load date."""
    prices_df = get_valid_records(PRODUCT_FEED, product_feed_df).drop("product_name")
    return latest_per_key(prices_df, ["product_id", "load_date"], ["row_id"]).drop(
        "row_id"
    )


def build_price_history(product_feed_df: DataFrame) -> DataFrame:
    """Build the validity periods of each list price. `valid_to` is exclusive, and null for the current price."""
    return _build_validity_periods(
        get_daily_prices(product_feed_df), "product_id", ["product_price"]
    ).select(
        "product_id",
        "valid_from",
        "valid_to",
        "product_price",
        col("previous.product_price").alias("previous_price"),
    )


def with_list_price(
    product_days_df: DataFrame, product_feed_df: DataFrame
) -> DataFrame:
    """Add the `list_price` in effect for each (`product_id`, `order_day`) row, or null if there is none."""
    prices_df = get_daily_prices(product_feed_df).withColumnRenamed(
        "product_price", "list_price"
    )
    return as_of_join(
        product_days_df,
        prices_df,
        ["product_id"],
        unix_date("order_day"),
        unix_date("load_date"),
    ).drop("load_date")


def update_customer_history(
    warehouse: Warehouse, initial_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Merge incoming records into the history of each customer's name, email and seed, and return it.

    The history is initialized from `initial_df`, whose versions have a null `valid_from`. A separate table
    stores each customer's state per load date. Affected customers' versions are rebuilt from it, which
    makes late-arriving and replayed batches safe. Other customers' versions are not rewritten.
    """
    state_table = KeyedTable(
        warehouse.spark,
        warehouse.path("history", "customer_states"),
        _STATE_SCHEMA,
        ["customer_id", "load_date"],
        ["row_id"],
    )
    path = warehouse.path("history", "customers")
    key_columns = ["customer_id", "version"]
    history_table = KeyedTable(
        warehouse.spark,
        path,
        _HISTORY_SCHEMA,
        key_columns,
        ["revision", "stands"],
        alive="stands",
    )

    # The history's batch id is the state table version it was built from. If a run fails between the two
    # commits they differ, which triggers a full rebuild.
    is_in_sync = history_table.last_batch() == str(state_table.version())
    changes_df = get_valid_records(CUSTOMER_FEED, incoming_df)
    if not state_table.exists():
        baseline_df = with_null_load_metadata(CUSTOMER_FEED, initial_df).withColumn(
            "customer_email", parse_text(col("customer_email"))
        )
        changes_df = changes_df.unionByName(baseline_df)
    run_concurrently(
        warehouse.spark,
        lambda: state_table.upsert(changes_df),
        lambda: quarantine_invalid_records(
            warehouse.location, CUSTOMER_FEED, incoming_df
        ),
    )

    def with_revision(versions_df: DataFrame, is_live: bool) -> DataFrame:
        metadata = {"revision": lit(state_table.version()), "stands": lit(is_live)}
        return versions_df.withColumns(metadata).select(history_table.columns)

    if is_in_sync:
        # Both tables use the same approximate filter, so a false positive is just rebuilt unchanged.
        filter_affected = partial(
            probably_among, wanted=state_table.last_added(), key="customer_id"
        )
        rebuilt_df = _build_validity_periods(
            state_table.read(narrowed=filter_affected), "customer_id", _TRACKED_COLUMNS
        )
        tombstones_df = with_revision(
            history_table.read(narrowed=filter_affected), False
        )
        history_table.upsert(
            with_revision(rebuilt_df, True).unionByName(tombstones_df),
            str(state_table.version()),
        )
    else:
        history_table.replace(
            with_revision(
                _build_validity_periods(
                    state_table.read(), "customer_id", _TRACKED_COLUMNS
                ),
                True,
            ),
            batch=str(state_table.version()),
        )
    return history_table.read().drop("revision", "stands")
