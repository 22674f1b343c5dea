"""Tests for table storage, CSV exports, topics and scratch space."""

from __future__ import annotations

import json
import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetide.plans import table_setup
from pricetide.session import run_concurrently
from pricetide.sources import csv_files, scratch, topics
from pricetide.sources.inputs import read_table
from pricetide.sources.local import create_local_dataframe
from pricetide.sources.specs import PRODUCTS, FieldSpec, TableSpec
from pricetide.sources.versioned import KeyedTable, VersionedTable, open_table
from tests.support import at, crash_before_commit, make_input_df, collect_rows

SCHEMA = "day int, key string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(
        spark, f"{tmp_path}/amounts", SCHEMA, col("day"), max_folders=2
    )


def test_replace_overwrites_only_given_partitions_with_snapshot_isolation(table, rows):
    table.replace(rows((1, "a", 1), (2, "b", 2), (3, "c", 3)))
    snapshot_df = table.read()
    table.replace(rows((1, "z", 9)), ["1", "2"])
    assert collect_rows(table.read()) == [(1, "z", 9), (3, "c", 3)]
    assert collect_rows(table.read(["3", "4"])) == [(3, "c", 3)]
    assert snapshot_df.count() == 3


def test_crash_before_commit_keeps_previous_version_and_leaves_orphan_folder(
    table, rows
):
    table.replace(rows((1, "a", 1)))
    with crash_before_commit("amounts"):
        table.replace(rows((1, "b", 2), (2, "b", 2)))
    assert collect_rows(table.read()) == [(1, "a", 1)]
    (orphan_folder,) = table.unused_folders()
    assert not any(orphan_folder in file for file in table.read().inputFiles())


def test_accumulate_is_idempotent_on_batch_replay(table, rows):
    for batch_label in ("first", "first", "second", "second"):
        table.accumulate(rows((1, "a", 1), (1, "a", 2)), {"amount": F.sum}, batch_label)
    assert collect_rows(table.read()) == [(1, "a", 6)]


def test_append_new_deduplicates_by_key_and_compacts_files(table, rows):
    for amount, key in enumerate("abacd"):
        table.append_new(rows((1, key, amount), (1, key, amount)), ["key"])
    assert collect_rows(table.read()) == [
        (1, "a", 0),
        (1, "b", 1),
        (1, "c", 3),
        (1, "d", 4),
    ]
    assert len(table.read().inputFiles()) <= 2


def test_reopened_keyed_table_returns_latest_row_per_key(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["day"], max_folders=2)
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path))
    for change in [(2, "a", 20), (1, "b", 1), (3, "b", 30), (1, "a", 1)]:
        table.upsert(rows(change))
    assert collect_rows(open_table(spark, str(tmp_path)).read()) == [
        (2, "a", 20),
        (3, "b", 30),
    ]


def test_existing_table_keeps_its_schema_and_rows(spark, warehouse):
    delivery_df = make_input_df(
        spark, "product_catalog", [("07", "Soap", 2.5)]
    ).withColumn("load_date", lit(date(2024, 7, 1)))
    warehouse.write_deliveries(PRODUCTS, delivery_df)
    conflicting_spec = TableSpec(
        PRODUCTS.dataset, PRODUCTS.name, (FieldSpec("product_id", "STRING"),)
    )
    assert not warehouse.create_table(conflicting_spec)
    with pytest.raises(ValueError, match="exists with other columns"):
        warehouse.write_deliveries(conflicting_spec, delivery_df)
    assert collect_rows(warehouse.table(PRODUCTS.dataset, PRODUCTS.name)) == [
        ("07", "Soap", 2.5)
    ]


def test_table_setup_reports_rejected_requests_and_is_idempotent(
    spark, warehouse, awkward, caplog
):
    requests_df = read_table(spark, awkward, "table_specs")
    first_result = table_setup.set_up_tables(warehouse, requests_df)
    columns = collect_rows(table_setup.describe_tables(warehouse, first_result.tables))
    assert sorted(first_result.refused) == [0, 4, 5, 6, 7, 8, 9]
    assert caplog.text.count("refused") == 7
    assert table_setup.set_up_tables(warehouse, requests_df) == first_result
    assert (
        collect_rows(table_setup.describe_tables(warehouse, first_result.tables))
        == columns
    )


def test_creates_tables_from_schema_files(spark, warehouse, tmp_path):
    fields = [
        {"name": "id", "type": "STRING", "mode": "REQUIRED", "description": "Id"},
        {"name": "n", "type": "FLOAT"},
    ]
    (tmp_path / "stock.json").write_text(json.dumps(fields, indent=2))
    (tmp_path / "broken.json").write_text("[{")
    result = table_setup.set_up_tables(
        warehouse, table_setup.read_table_requests(spark, str(tmp_path), "shop")
    )
    assert len(result.refused) == 1
    assert collect_rows(table_setup.describe_tables(warehouse, result.tables)) == [
        ("shop", "stock", 1, "id", "string", True, "Id"),
        ("shop", "stock", 2, "n", "double", False, None),
    ]


def test_csv_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    for product in [("07", "first", 0.1), ("007", ' "second",\r\n', 1e-300)]:
        csv_files.write_csv(
            make_input_df(spark, "product_catalog", [product]), PRODUCTS, str(tmp_path)
        )
        assert collect_rows(csv_files.read_csv(spark, PRODUCTS, str(tmp_path))) == [
            product
        ]
    unrelated_file = tmp_path / "products" / "notes.txt"
    unrelated_file.write_text("mine")
    with pytest.raises(FileExistsError):
        csv_files.write_csv(
            make_input_df(spark, "product_catalog", []), PRODUCTS, str(tmp_path)
        )
    assert unrelated_file.exists()


def test_csv_round_trip_preserves_arbitrary_strings_and_doubles(spark, tmp_path):
    # Synthetic names that fuzz special-character handling.
    rng, tokens = random.Random(6), [
        *'",\\\n\r\t #a\x00\x1a\ufeff\u2028\uffff\U0001f600',
        "null",
        "NaN",
    ]
    prices = [
        math.nan,
        math.inf,
        -math.inf,
        5e-324,
        2e23,
        *[rng.uniform(-100, 100) for _ in range(50)],
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(6_000)]
    products = [
        (product_id, name, rng.choice(prices))
        for product_id, name in zip(texts[::2], texts[1::2])
    ]
    csv_files.write_csv(
        make_input_df(spark, "product_catalog", products), PRODUCTS, str(tmp_path)
    )
    actual_rows = collect_rows(csv_files.read_csv(spark, PRODUCTS, str(tmp_path)))
    assert sorted(map(repr, actual_rows)) == sorted(map(repr, products))


def test_republishing_an_issue_overwrites_its_messages(spark, tmp_path):
    topic = topics.open_topic(spark, str(tmp_path))
    for messages in ([(1, "k", "é"), (2, "k", "old")], [(2, "k", "new")]):
        topic.publish(
            create_local_dataframe(
                spark, messages, "issue int, key string, payload string"
            )
        )
    assert collect_rows(topic.read()) == [("new",), ("é",)]


def test_parses_kafka_uris_and_converts_records_to_messages(spark):
    assert topics.open_topic(spark, "kafka://a:1,b:2/sales") == topics.KafkaTopic(
        spark, "a:1,b:2", "sales"
    )
    with pytest.raises(ValueError):
        topics.open_topic(spark, "kafka://a:1")
    records = [(partition, 5, at("2024-07-15"), "é".encode()) for partition in (0, 1)]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = topics.kafka_records_to_messages(
        create_local_dataframe(spark, records, schema)
    )
    assert messages_df.dtypes == make_input_df(spark, "model_messages", []).dtypes
    assert collect_rows(messages_df, "msg_id", "payload") == [
        (5, "é"),
        (2**48 + 5, "é"),
    ]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    assert all(
        str(shared_folder) in file
        for file in scratch.stage(spark.range(3)).inputFiles()
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert list(shared_folder.glob("*/rdd-*")) and materialized_df.count() == 3


def test_staging_context_cleans_up_only_its_own_data_across_threads(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    retained_df = scratch.stage(spark.range(3))
    paths_before = set(shared_folder.iterdir())
    with scratch.passing_stages():
        run_concurrently(
            spark,
            lambda: scratch.stage(retained_df),
            lambda: scratch.stage(retained_df),
        )
        assert len(set(shared_folder.iterdir()) - paths_before) == 2
    assert set(shared_folder.iterdir()) == paths_before and retained_df.count() == 3


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stepwise_keeps_only_final_result_and_restores_session_conf(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    original_conf = spark.conf.getAll
    paths_before = set(shared_folder.glob("stage-*"))
    with scratch.stepwise(spark) as persist_result:
        result_df = persist_result(
            scratch.stage(spark.range(9).repartition(2)).distinct()
        )
    assert (
        len(set(shared_folder.glob("stage-*")) - paths_before) == 1
        and result_df.count() == 9
    )
    assert all(
        value == original_conf.get(name, "false")
        for name, value in spark.conf.getAll.items()
    )
