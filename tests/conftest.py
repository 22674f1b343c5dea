"""Shared fixtures for the local Spark session and the sample data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from pricetide.session import build_session
from pricetide.sources.warehouse import Warehouse
from tests.awkward_shop import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.getbasetemp() / "spark"
    session = build_session(
        "pricetide-tests",
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, so favor fast JIT compilation and process startup over throughput.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-Djdk.lang.Process.launchMechanism=VFORK"
            ),
            "spark.sql.shuffle.partitions": "3",
            "spark.stage.maxConsecutiveAttempts": "30",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def deserted(tmp_path_factory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    data_dir = tmp_path_factory.mktemp("deserted")
    write_edge_case_tables(data_dir, empty=True)
    return str(data_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
