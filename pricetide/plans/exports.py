"""Export tables as raw CSV files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricetide.session import run_concurrently
from pricetide.sources.csv_files import read_csv, write_csv
from pricetide.sources.specs import TableSpec


def export_tables(
    spark: SparkSession, tables: Mapping[TableSpec, DataFrame], export_dir: str
) -> None:
    """Write one directory of CSV files per table."""
    run_concurrently(
        spark,
        *[partial(write_csv, df, spec, export_dir) for spec, df in tables.items()],
    )


def read_exported_tables(
    spark: SparkSession, specs: Iterable[TableSpec], export_dir: str
) -> DataFrame:
    """Read and union the exported tables, adding a `table_name` column and filling missing columns with null."""
    dfs = [
        read_csv(spark, spec, export_dir).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in specs
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
