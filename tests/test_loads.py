"""Test that loads and merges are lossless, idempotent, crash-safe and independent of load date order."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetide.plans import (
    declared_loads,
    experiments,
    histories,
    loads,
    merges,
    order_checks,
)
from pricetide.plans.feeds import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    get_invalid_records,
    get_quarantine_table,
)
from pricetide.queries.reference_sql import build_reference_sql
from pricetide.sources.inputs import read_table, read_tables
from pricetide.sources.specs import REQUIRED, FieldSpec, TableSpec
from pricetide.sources.versioned import open_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    checked_writes,
    crash_before_commit,
    make_input_df,
    collect_rows,
)


def july_dates(*days: int) -> list[date]:
    return [date(2024, 7, day) for day in days]


def read_quarantine(warehouse, feed):
    return get_quarantine_table(warehouse.spark, warehouse.location, feed).read()


def test_reject_reason_lists_all_validation_errors(spark):
    # Synthetic corrupt lines.
    lines = [
        "1,,07,1.5.0,2,2024-07-01T24:00:00Z",
        '1,"2',
        "1,2,07,1.5,2,2024-07-01T00:00:00Z",
    ]
    feed_df = make_input_df(
        spark,
        "order_feed",
        [(line_id, *july_dates(1), line) for line_id, line in enumerate(lines)],
    )
    assert collect_rows(
        get_invalid_records(ORDER_FEED, feed_df), "line_id", "csv_line", "reason"
    ) == [
        (
            0,
            lines[0],
            "missing:customer_id ill_typed:product_price ill_typed:order_date",
        ),
        (1, lines[1], "misshapen"),
    ]


@pytest.mark.parametrize(
    "feed", [CUSTOMER_FEED, PRODUCT_FEED], ids=lambda feed: feed.source
)
def test_each_record_is_loaded_or_quarantined_exactly_once_across_reruns(
    spark, warehouse, awkward, feed
):
    feed_df = read_table(spark, awkward, feed.source)
    loads.load_valid_records(warehouse, feed, feed_df, july_dates(1))
    loaded_df = loads.load_valid_records(warehouse, feed, feed_df)
    quarantined_df = read_quarantine(warehouse, feed)
    assert_rows_equal(
        collect_rows(loaded_df, "row_id") + collect_rows(quarantined_df, "row_id"),
        collect_rows(feed_df, "row_id"),
    )
    assert set(collect_rows(quarantined_df.drop("reason"))) <= set(
        collect_rows(feed_df)
    )


def test_reloading_one_date_preserves_other_dates(spark, warehouse, awkward):
    feed_df = read_table(spark, awkward, "order_feed")
    counts = {
        day: loads.load_valid_records(warehouse, ORDER_FEED, feed_df, [day]).count()
        for day in july_dates(3, 4, 3)
    }
    staged_df = warehouse.read_deliveries(loads.get_staging_spec(ORDER_FEED))
    assert dict(staged_df.groupBy("load_date").count().collect()) == counts


def test_strict_batch_load_recovers_from_crash(spark, warehouse, awkward):
    feed_dfs = {feed: read_table(spark, awkward, feed.source) for feed in FEEDS}
    with crash_before_commit("order_feed"):
        loads.load_batches_strict(warehouse, feed_dfs, july_dates(1, 3))
    report = loads.load_batches_strict(warehouse, feed_dfs)
    assert_matches_sql(report, awkward, build_reference_sql("raw_daily_load"))
    totals = {
        row[0]: row[1:]
        for row in report.groupBy("table_name").sum("loaded", "faulty").collect()
    }
    for feed in FEEDS:
        loaded_df = warehouse.table("raw_data", feed.spec.name)
        assert loaded_df.columns == feed.spec.columns
        assert (loaded_df.count(), read_quarantine(warehouse, feed).count()) == totals[
            feed.spec.name
        ]


def test_loaded_batch_is_removed_when_reload_fails_validation(spark, warehouse):
    first_day, second_day = july_dates(1, 2)
    valid_records = [
        (1, first_day, "00", "Soap", "2.5"),
        (2, second_day, "01", "Comb", "1.5"),
    ]
    for records in (
        valid_records,
        [*valid_records, (3, first_day, "02", "Brush", "free")],
    ):
        report = loads.load_batches_strict(
            warehouse, {PRODUCT_FEED: make_input_df(spark, "product_feed", records)}
        )
    assert collect_rows(report, "load_date", "loaded", "status") == [
        (first_day, 0, "failed"),
        (second_day, 1, "loaded"),
    ]
    assert collect_rows(warehouse.table("raw_data", "products")) == [
        ("01", "Comb", 1.5)
    ]


def test_declared_table_loads_csv_and_json_idempotently(spark, warehouse, tmp_path):
    fields = (
        FieldSpec("raw", "STRING", REQUIRED),
        FieldSpec("record_id", "INTEGER"),
        FieldSpec("seen", "TIMESTAMP"),
    )
    spec = TableSpec("shop", "stock", fields)
    # Synthetic corrupt records.
    (tmp_path / "a.csv").write_text(
        'other,record_id,raw\nx,1,"two\nlines"\nx,1.0,b\nx,2,\nx,3\n'
    )
    json_lines = [
        '{"raw":"07","record_id":"","seen":"2024-07-01T00:00:00Z"}',
        '{"raw":7,"record_id":"7"}',
    ]
    (tmp_path / "b.json").write_text(
        "\n".join([*json_lines, '{"raw":"a","x":1,"x":1}', "[]"])
    )
    readers = [
        ("a.csv", declared_loads.csv_files_delivery),
        ("b.json", declared_loads.json_files_delivery),
    ]
    for name, reader in 2 * readers:
        declared_loads.load_declared(
            warehouse, spec, reader(spark, name, f"{tmp_path}/{name}")
        )
    assert collect_rows(warehouse.table("shop", "stock")) == [
        ("07", None, at("2024-07-01")),
        ("two\nlines", 1, None),
    ]
    assert collect_rows(
        declared_loads.get_rejects_table(warehouse, spec).read(),
        "delivery",
        "record_id",
        "reason",
    ) == [
        ("a.csv", 1, "ill_typed:record_id"),
        ("a.csv", 2, "missing:raw"),
        ("a.csv", 3, "misshapen"),
        ("b.json", 1, "ill_typed:raw ill_typed:record_id"),
        ("b.json", 2, "misshapen"),
        ("b.json", 3, "misshapen"),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_files_load_atomically_per_table(warehouse, tmp_path, ending):
    # The customer data and corrupt records are synthetic.
    files = {
        CUSTOMER_FEED: ['000001,"Two\nLines, ""quoted""",,2025-05-01T00:00:00Z,80'],
        PRODUCT_FEED: ["00,Soap,2.5", "01,Comb,1,5", "02,Brush,free"],
        ORDER_FEED: ["000000007,000001,00,2.5,3,2025-05-01T09:07:00Z", ""],
    }
    for feed, lines in files.items():
        (tmp_path / f"{feed.spec.name}.csv").write_text(
            ending.join([",".join(feed.spec.columns), *lines, ""])
        )
    for _ in range(2):
        report = loads.load_files(warehouse, str(tmp_path), date(2025, 5, 1))
    assert collect_rows(report, "table_name", "records", "faulty", "loaded") == [
        ("customers", 1, 0, 1),
        ("orders", 1, 0, 1),
        ("products", 3, 2, 0),
    ]
    customer = ("000001", 'Two\nLines, "quoted"', None, at("2025-05-01"), 80)
    assert collect_rows(warehouse.table("raw_data", "customers")) == [customer]
    assert collect_rows(
        read_quarantine(warehouse, PRODUCT_FEED), "row_id", "product_id"
    ) == [(1, "01,Comb,1,5"), (2, "02")]


def test_trial_warehouse_matches_generated_data(spark, warehouse, small):
    customers, products = read_tables(
        spark, small, "customer_master", "product_catalog"
    )
    report = experiments.populate_trial_warehouse(warehouse, customers, products)
    assert collect_rows(report, "status") == [("loaded",)] * 3
    masked_df = experiments.mask_customers(customers)
    expected_tables = {
        "customers": masked_df,
        "products": products,
        "orders": experiments.generate_trial_orders(masked_df, products),
    }
    for name, expected in expected_tables.items():
        assert collect_rows(warehouse.table("raw_data", name)) == collect_rows(expected)


def test_customer_upsert_handles_out_of_order_batches_replays_and_crashes(
    spark, warehouse, awkward
):
    master_df, feed_df = read_tables(spark, awkward, "customer_master", "customer_feed")
    rows_before_crash = collect_rows(
        merges.upsert_records(
            warehouse,
            CUSTOMER_FEED,
            master_df,
            loads.filter_by_load_dates(feed_df, july_dates(4, 5)),
        )
    )
    next_batch_df = loads.filter_by_load_dates(feed_df, july_dates(1, 2, 3, 4, 9))
    with crash_before_commit("current/customers"):
        merges.upsert_records(warehouse, CUSTOMER_FEED, master_df, next_batch_df)
    assert (
        collect_rows(merges.get_current_table(warehouse, CUSTOMER_FEED).read())
        == rows_before_crash
    )
    merged_df = merges.upsert_records(
        warehouse, CUSTOMER_FEED, master_df, next_batch_df
    )
    assert_matches_sql(merged_df, awkward, build_reference_sql("customers_upsert"))


def test_customer_history_handles_out_of_order_batches_replays_and_crashes(
    spark, warehouse, awkward
):
    master_df, feed_df = read_tables(spark, awkward, "customer_master", "customer_feed")

    def update_history(*days: int):
        return histories.update_customer_history(
            warehouse, master_df, loads.filter_by_load_dates(feed_df, july_dates(*days))
        )

    update_history(5, 1)
    with crash_before_commit("history/customers"):
        update_history(2, 4)
    update_history(9)
    assert_matches_sql(
        update_history(3, 1), awkward, build_reference_sql("customer_history")
    )


def test_single_row_batch_writes_only_the_affected_customer(spark, warehouse, small):
    master_df = read_table(spark, small, "customer_master")
    record = (
        1,
        *july_dates(1),
        master_df.first().customer_id,
        "New Name",
        None,
        "2024-01-01T00:00:00Z",
        "1",
    )
    for records in ([], [record]):
        feed_df = make_input_df(spark, "customer_feed", records)
        merged_df = merges.upsert_records(warehouse, CUSTOMER_FEED, master_df, feed_df)
        history_df = histories.update_customer_history(warehouse, master_df, feed_df)
    assert (merged_df.count(), history_df.count()) == (
        master_df.count(),
        master_df.count() + 1,
    )
    written_dfs = [
        open_table(spark, warehouse.path(kind, "customers")).last_added()
        for kind in ("current", "history")
    ]
    assert [df.count() for df in written_dfs] == [1, 2]


def test_replaying_earlier_order_batch_does_not_revert_correction(spark, warehouse):
    lines = [
        (day, *july_dates(day), f"1,000001,00,{price},1,2024-07-01T00:00:00Z")
        for day, price in ((1, 10), (2, 12))
    ]
    existing_df = make_input_df(spark, "order_lines", [])
    feed_df = make_input_df(spark, "order_feed", lines)
    changes = [
        merges.upsert_orders(
            warehouse, existing_df, loads.filter_by_load_dates(feed_df, [day])
        )
        for day in july_dates(1, 2, 1)
    ]
    assert [collect_rows(df, "action") for df in changes] == [
        [("inserted",)],
        [("updated",)],
        [],
    ]
    assert collect_rows(merges.get_order_table(warehouse).read(), "product_price") == [
        (12.0,)
    ]


def test_corrected_line_moves_partition_without_rewriting_other_partitions(
    spark, warehouse
):
    untouched = ("1", "000001", "00", 1.0, 1, at("2024-05-01"))
    resent = ("2", "000001", "00", 2.0, 1, at("2024-06-01"))
    outdated = ("3", "000001", "00", 3.0, 1, at("2024-06-02"))
    existing_df = make_input_df(
        spark, "order_lines", [untouched, resent, resent, outdated, outdated]
    )
    lines = [
        "2,000001,00,2.00,1,2024-06-01T00:00:00Z",
        "3,000001,00,3.5,1,2024-06-03T00:00:00Z",
    ]
    feed_df = make_input_df(
        spark,
        "order_feed",
        [(line_id, *july_dates(1), line) for line_id, line in enumerate(lines)],
    )
    table = merges.get_order_table(warehouse)
    table.start_from(existing_df)
    unaffected_files = table.read(["2024-05-01", "2024-06-01"]).inputFiles()

    with crash_before_commit("current/orders"):
        merges.upsert_orders(warehouse, existing_df, feed_df)
    changes = merges.upsert_orders(warehouse, existing_df, feed_df)
    assert collect_rows(changes, "order_id", "action", "rows_replaced") == [
        ("3", "updated", 2)
    ]
    assert merges.upsert_orders(warehouse, existing_df, feed_df).isEmpty()
    assert collect_rows(table.read()) == [
        untouched,
        resent,
        resent,
        ("3", "000001", "00", 3.5, 1, at("2024-06-03")),
    ]
    assert set(unaffected_files) < set(table.read().inputFiles())


def test_merge_prefilter_keeps_hot_partitions_and_filters_others_by_order_id(
    spark, warehouse
):
    order_days = {
        "stray": "01-05",
        "beside it": "01-05",
        "far": "03-01",
        "a": "06-30",
        "b": "06-30",
        "beside them": "06-30",
    }
    lines = make_input_df(
        spark,
        "order_lines",
        [
            (order, "1", "00", 1.0, 1, at(f"2024-{day}"))
            for order, day in order_days.items()
        ],
    )
    table = merges.get_order_table(warehouse)
    table.start_from(lines)
    incoming_df = lines.filter(col("order_id").isin("stray", "a", "b"))
    plans = []
    with checked_writes(plans.append):
        candidates_df = merges.prefilter_lines_by_order_ids(
            table, incoming_df, max_broadcast_ids=2
        )
    plan_above_scan = plans[0].partition("FileScan")[0]
    assert plan_above_scan.rindex("_bits") > plan_above_scan.rindex("HashAggregate")
    assert collect_rows(candidates_df, "order_id") == [
        ("a",),
        ("b",),
        ("beside them",),
        ("stray",),
    ]


def test_compaction_rerun_overwrites_previous_output(spark, warehouse, awkward):
    lines = read_table(spark, awkward, "order_lines")
    merges.compact_orders(warehouse, lines)
    june_lines = lines.filter(col("order_date") >= at("2024-06-01"))
    assert (
        merges.compact_orders(warehouse, june_lines).agg(F.sum("copies")).first()[0]
        == june_lines.count()
    )


def test_each_line_is_enriched_or_quarantined(spark, warehouse, awkward):
    lines, products = read_tables(spark, awkward, "order_lines", "product_catalog")
    enriched_df = order_checks.enrich_with_catalog(warehouse, lines, products)
    unmatched_rows = collect_rows(
        order_checks.get_unknown_product_table(warehouse).read()
    )
    assert unmatched_rows
    assert_rows_equal(
        collect_rows(enriched_df, *lines.columns) + unmatched_rows, collect_rows(lines)
    )
