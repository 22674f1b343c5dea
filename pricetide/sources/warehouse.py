"""A warehouse that stores catalog tables and job tables under one root location."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType

from pricetide.sources.folders import Folder
from pricetide.sources.scratch import new_scratch_path
from pricetide.sources.specs import TableSpec
from pricetide.sources.versioned import VersionedTable

# Internal column stored in the data files. Declared columns cannot start with an underscore, so it never collides.
RECORD_ID = "_record_id"


class Warehouse:
    """Manages tables at `<location>/<dataset>/<table>`.

    `prefix` is prepended to every database name, so several warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.location = Folder(spark, location).qualified()
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the cluster's shared scratch folder."""
        location = new_scratch_path(spark, "warehouse")
        return cls(spark, location, prefix=f"scratch_{location[-12:]}_")

    def path(self, dataset: str, table: str) -> str:
        return f"{self.location}/{dataset}/{table}"

    def catalog_name(self, dataset: str, table: str) -> str:
        return f"`{self.prefix}{dataset}`.`{table}`"

    def versioned(
        self, dataset: str, table: str, schema: str, partition: Column | None = None
    ) -> VersionedTable:
        """Return a versioned table that jobs can overwrite or append to atomically."""
        return VersionedTable(self.spark, self.path(dataset, table), schema, partition)

    def create_table(self, spec: TableSpec) -> bool:
        """Create the spec's database and table if they do not exist, and return whether the table was created.

        An existing table keeps its schema and its rows, even if the spec differs.
        """
        name = self.catalog_name(spec.dataset, spec.name)
        location = f"{self.location}/{spec.dataset}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{spec.dataset}` LOCATION '{location}'"
        )
        if self.spark.catalog.tableExists(name):
            return False
        path = Folder(self.spark, self.path(spec.dataset, spec.name)).create().path
        # Each delivery has its own folder; recursive lookup stops Spark from inferring a partition column from it.
        self.spark.catalog.createTable(
            name, path, "parquet", spec.schema, recursiveFileLookup="true"
        )
        return True

    def table(self, dataset: str, table: str) -> DataFrame:
        """Read a table using the schema registered in the catalog."""
        return self.spark.table(self.catalog_name(dataset, table))

    def _prepare(self, spec: TableSpec, df: DataFrame) -> None:
        self.create_table(spec)
        existing_dtypes = self.table(spec.dataset, spec.name).dtypes
        if existing_dtypes != df.select(spec.columns).dtypes:
            raise ValueError(
                f"{spec.dataset}.{spec.name} exists with other columns: {existing_dtypes}"
            )

    def write_deliveries(self, spec: TableSpec, df: DataFrame) -> None:
        """Write complete deliveries to the spec's table, partitioned by `load_date`, creating the table if needed.

        Each partition becomes visible when the job commits and overwrites any earlier load of
        that date, so reruns are idempotent and other dates are unaffected.
        """
        self._prepare(spec, df)
        (
            df.select(*spec.columns, "load_date")
            .hint("rebalance", "load_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(self.path(spec.dataset, spec.name))
        )
        self.spark.catalog.refreshTable(self.catalog_name(spec.dataset, spec.name))

    def withdraw_deliveries(self, spec: TableSpec, load_dates: Iterable[date]) -> None:
        """Truncate any existing partitions for the given load dates."""
        table_folder = Folder(self.spark, self.path(spec.dataset, spec.name))
        for name in {f"load_date={day}" for day in load_dates}.intersection(
            table_folder.names()
        ):
            empty_df = self.spark.createDataFrame([], spec.schema).limit(0)
            empty_df.write.mode("overwrite").parquet(f"{table_folder.path}/{name}")
            self.spark.catalog.refreshTable(self.catalog_name(spec.dataset, spec.name))

    def append_records(self, spec: TableSpec, delivery: str, df: DataFrame) -> None:
        """Append the rows whose `RECORD_ID` has not already been stored for the named delivery."""
        self._prepare(spec, df)
        path = f"{self.path(spec.dataset, spec.name)}/delivery-{quote(delivery, safe='').replace('%', '+')}"
        existing_ids = self.spark.read.schema(f"{RECORD_ID} bigint").parquet(
            Folder(self.spark, path).create().path
        )
        df.join(existing_ids, RECORD_ID, "left_anti").select(
            *spec.columns, RECORD_ID
        ).write.mode("append").parquet(path)
        self.spark.catalog.refreshTable(self.catalog_name(spec.dataset, spec.name))

    def read_records(self, spec: TableSpec) -> DataFrame:
        """Read the table, including the `RECORD_ID` column written by `append_records`."""
        reader = self.spark.read.schema(spec.schema.add(RECORD_ID, LongType()))
        return reader.parquet(
            self.path(spec.dataset, spec.name), recursiveFileLookup=True
        )

    def read_deliveries(self, spec: TableSpec) -> DataFrame:
        """Read the table, including the `load_date` column. Filtering on it prunes partitions."""
        schema = spec.schema.add("load_date", DateType())
        df = self.spark.read.schema(schema).parquet(self.path(spec.dataset, spec.name))
        return df.select(*[col(name).alias(name, metadata={}) for name in schema.names])
