"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import pytest

from pricetide import cli
from pricetide.plans.stored_model import read_published_rows
from pricetide.queries.reference_sql import build_reference_sql
from pricetide.sources.inputs import read_table
from pricetide.sources.topics import FolderTopic
from pricetide.sources.versioned import open_table
from tests.support import assert_matches_sql, collect_rows


@pytest.fixture
def run(spark, monkeypatch, awkward, warehouse, tmp_path):
    """Return a CLI runner that uses the test Spark session.

    DATA and WAREHOUSE expand to the standard options, and TMP to the temporary directory.
    """
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command: str) -> int:
        command = command.replace("DATA", f"--data {awkward}").replace(
            "TMP", str(tmp_path)
        )
        command = command.replace(
            "WAREHOUSE", f"--warehouse {tmp_path} --database-prefix {warehouse.prefix}"
        )
        return cli.main(command.split())

    return run_command


def test_query_prints_results(run, capsys):
    assert run("query order_feed_lateness DATA") == 0
    assert "share_by_then" in capsys.readouterr().out


def test_exit_code_reports_rejected_specs_and_failed_deliveries(run, capsys):
    assert run("setup-tables DATA WAREHOUSE") == 1
    assert run("load-raw DATA WAREHOUSE --dates 2024-07-09") == 0
    assert capsys.readouterr().out == "customers\t2024-07-09\t1\t0\t1\tloaded\n"
    assert run("load-raw DATA WAREHOUSE --dates 2024-07-03") == 1


def test_run_timestamp_determines_load_date(run, warehouse, awkward):
    assert (
        run("load-staging orders DATA WAREHOUSE --run-timestamp 2024-07-03T02:15:00Z")
        == 0
    )
    assert_matches_sql(
        warehouse.table("staging", "orders"),
        awkward,
        build_reference_sql("orders_day_load"),
    )


def test_exported_files_are_validated_on_load(run, capsys):
    assert run("export DATA --output TMP/files") == 0
    assert (
        run(
            "load-files WAREHOUSE --files TMP/files --run-timestamp 2024-07-20T00:00:00Z"
        )
        == 1
    )
    assert "customers\t2024-07-20\t13\t2\t0\tfailed" in capsys.readouterr().out


def test_chain_rerun_leaves_one_unreferenced_directory(spark, tmp_path, run, capsys):
    assert (
        run("chain DATA WAREHOUSE")
        == run("chain DATA WAREHOUSE --activity-threshold inf")
        == 0
    )
    assert open_table(spark, f"{tmp_path}/campaign/stored_model_sales").read().isEmpty()
    assert run("table TMP/campaign/stored_model_sales --unused") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_orders_are_merged(spark, awkward, tmp_path, run):
    assert run("merge orders DATA WAREHOUSE --dates 2024-07-01") == 0
    orders_table = open_table(spark, f"{tmp_path}/current/orders")
    assert orders_table.read(["2024-07-01"]).count() == 1
    assert (
        orders_table.read().count()
        == read_table(spark, awkward, "order_lines").count() + 1
    )


def test_learned_model_is_published_for_every_customer(spark, awkward, tmp_path, run):
    assert (
        run(
            "publish-model DATA WAREHOUSE --output-topic TMP/models --learn-before 2024-06-03"
        )
        == 0
    )
    published_df = read_published_rows(FolderTopic(spark, f"{tmp_path}/models"))
    assert collect_rows(published_df, "customer_id") == collect_rows(
        read_table(spark, awkward, "customer_master"), "customer_id"
    )


def test_stream_consumes_published_model(spark, awkward, tmp_path, run):
    assert run("publish-model DATA WAREHOUSE --output-topic TMP/models") == 0
    assert run("stream customer-models DATA --topic TMP/models --location TMP/job") == 0
    received_df = open_table(spark, f"{tmp_path}/job/customer_models").read()
    assert_matches_sql(received_df, awkward, build_reference_sql("model_publish"))


def test_loads_table_defined_by_schema_file(warehouse, tmp_path, run):
    (tmp_path / "stock.json").write_text('[{"name": "units", "type": "INTEGER"}]')
    (tmp_path / "monday.csv").write_text("units\n3\nmany\n")
    assert (
        run(
            "load-table stock WAREHOUSE --schema-files TMP --csv TMP/monday.csv --delivery monday"
        )
        == 0
    )
    assert collect_rows(warehouse.table("raw_data", "stock")) == [(3,)]
    assert (
        run(
            "load-table other WAREHOUSE --schema-files TMP --csv TMP/monday.csv --delivery monday"
        )
        == 1
    )


def test_order_files_are_enriched_on_arrival(spark, tmp_path, run):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders/monday.csv").write_text(
        "1,nobody,none,2.5,1,2024-07-01T10:00:00Z\r\n"
    )
    assert (
        run(
            "enrich-orders DATA --customers TMP/c --products TMP/p --orders TMP/orders --location TMP/job"
        )
        == 0
    )
    assert collect_rows(
        open_table(spark, f"{tmp_path}/job/lines").read(), "order_id", "list_price"
    ) == [("1", None)]
