"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from pricetide.sources.folders import Folder
from pricetide.sources.inputs import SCHEMAS
from pricetide.sources.local import create_local_dataframe


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_input_df(
    spark: SparkSession, table: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return create_local_dataframe(spark, rows, SCHEMAS[table])


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted in a canonical order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return _sort_rows(zip(*values))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with float columns last in the sort key, since floating-point sums can differ between engines."""

    def sort_key(value):
        return (1, 0) if value is None else (2, 0) if value != value else (0, value)

    rows = list(rows)
    float_columns = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    column_order = (
        sorted(range(len(rows[0])), key=float_columns.__contains__) if rows else []
    )
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, in any order and within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str, **named_dfs: DataFrame) -> list[tuple]:
    """Run `sql` in DuckDB over the input tables and any named DataFrames, and return the rows."""
    connection = connect_duckdb(data_dir)
    for name, df in named_dfs.items():
        connection.register(name, df.toArrow())
    return collect_rows(connection.sql(sql).to_arrow_table())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` matches the DuckDB result of `sql` on the columns the query returns."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert_rows_equal(collect_rows(df, *expected.column_names), collect_rows(expected))


def append_input_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Add a Parquet file to a table's directory to simulate new streaming input."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet")


@contextmanager
def crash_before_commit(table: str) -> Iterator[None]:
    """Inject a failure between writing the table's data files and its commit, and expect the block to raise."""
    original_write_new = Folder.write_new

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}/_commits"):
            raise RuntimeError("the machine went down")
        original_write_new(folder, name, text)

    with patch.object(Folder, "write_new", fail_on_commit), pytest.raises(
        Exception, match="the machine went down"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as formatted text."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def checked_writes(check: Callable[[str], None]) -> Iterator[None]:
    """Call `check` on the physical plan before each DataFrame write or checkpoint in the block, on any thread."""
    original_write = ClassicDataFrame.write.fget
    original_checkpoint = ClassicDataFrame.checkpoint

    def check_plan(df: DataFrame) -> DataFrame:
        check(df._jdf.queryExecution().sparkPlan().toString())
        return df

    with (
        patch.object(
            ClassicDataFrame,
            "write",
            property(lambda df: original_write(check_plan(df))),
        ),
        patch.object(
            ClassicDataFrame,
            "checkpoint",
            lambda df: original_checkpoint(check_plan(df)),
        ),
    ):
        yield


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Override Spark session config values within the block and restore them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
