"""Create warehouse databases and tables from table spec requests."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from pricetide.sources.inputs import FIELD_LIST_TYPE
from pricetide.sources.local import create_local_dataframe
from pricetide.sources.specs import REQUIRED, SpecError, TableSpec
from pricetide.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_COLUMN_REPORT_SCHEMA = (
    "dataset_name string, table_name string, position int, column_name string, data_type string, "
    "required boolean, description string"
)


@dataclass
class SetupResult:
    """Accepted specs keyed by (dataset, table), and error messages for rejected requests keyed by `spec_id`."""

    tables: dict[tuple[str, str], TableSpec] = field(default_factory=dict)
    refused: dict[int, str] = field(default_factory=dict)


def read_table_requests(
    spark: SparkSession, schema_dir: str, dataset: str
) -> DataFrame:
    """Read one request per `<table>.json` schema file, which lists fields as `{name, type, mode, description}`."""
    return spark.read.text(f"{schema_dir}/*.json", wholetext=True).select(
        monotonically_increasing_id().alias("spec_id"),
        lit(dataset).alias("dataset_name"),
        regexp_replace("_metadata.file_name", r"\.json$", "").alias("table_name"),
        from_json("value", FIELD_LIST_TYPE).alias("field_specs"),
    )


def set_up_tables(warehouse: Warehouse, requests: DataFrame) -> SetupResult:
    """Apply requests in `spec_id` order. The first valid request for a table creates it if it does not exist.

    Rejected requests are logged as errors and do not block the others. Requests are processed
    sequentially because the catalog accepts one change at a time.
    """
    result = SetupResult()
    for request in requests.orderBy("spec_id").toLocalIterator():
        fields = request.asDict(recursive=True)["field_specs"]
        try:
            spec = TableSpec.from_mappings(
                request.dataset_name, request.table_name, fields
            )
            if (spec.dataset, spec.name) not in result.tables:
                warehouse.create_table(spec)
        except (SpecError, AnalysisException) as error:
            result.refused[request.spec_id] = str(error)
            _log.error("table spec %s refused: %s", request.spec_id, error)
        else:
            result.tables.setdefault((spec.dataset, spec.name), spec)
    return result


def describe_tables(
    warehouse: Warehouse, tables: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return catalog metadata for the given (dataset, table) pairs, one row per column."""
    rows = [
        (
            dataset,
            table,
            position,
            column.name,
            column.dataType.simpleString(),
            column.metadata.get("mode") == REQUIRED,
            column.metadata.get("comment"),
        )
        for dataset, table in sorted(tables)
        for position, column in enumerate(
            warehouse.table(dataset, table).schema, start=1
        )
    ]
    return create_local_dataframe(warehouse.spark, rows, _COLUMN_REPORT_SCHEMA)
