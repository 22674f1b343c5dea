"""Helpers for building DataFrames and literals from small Python collections."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending its values to the JVM in one call rather than one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
