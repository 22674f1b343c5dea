"""Streaming ingestion of customer, product and order CSV files, with point-in-time enrichment of order lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    lit,
    struct,
    to_json,
    when,
)

from pricetide.functions.text_forms import parse_integer
from pricetide.functions.utc import utc_date
from pricetide.operators.hot_keys import lookup_join
from pricetide.operators.membership import probably_among
from pricetide.plans.feeds import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PRODUCT_FEED,
    Feed,
    get_quarantine_table,
    filter_records,
    parse_typed_records,
)
from pricetide.plans.merges import with_null_load_metadata
from pricetide.session import run_concurrently
from pricetide.sources import csv_files
from pricetide.sources.inputs import SCHEMAS
from pricetide.sources.scratch import stage
from pricetide.sources.specs import ORDERS
from pricetide.streaming.job import TableJob, write_if_nonempty

# Columns each feed adds to an order line: source column -> (output name, data type).
_ENRICHMENT_COLUMNS = {
    CUSTOMER_FEED: {
        "customer_name": ("customer_name", "string"),
        "seed": ("seed", "bigint"),
    },
    PRODUCT_FEED: {"product_price": ("list_price", "double")},
}


def land_feeds(
    feed_dfs: Mapping[Feed, DataFrame], landing_dirs: Mapping[Feed, str], location: str
) -> None:
    """Append each feed to its landing directory as CSV files with a header, partitioned by load date.

    Order lines are written verbatim. A line containing a line break would split into several, so it is quarantined
    under `location` instead. Customer and product records keep `row_id` and `load_date` as extra columns.
    """

    def land_feed(feed: Feed, df: DataFrame) -> None:
        if not feed.line_column:
            csv_files.land_records(
                df.select(*feed.delivery_order, *feed.spec.columns), landing_dirs[feed]
            )
            return
        lines_df = filter_records(feed, df)
        has_line_break = col(feed.line_column).rlike(r"[\r\n]")
        multiline_df = lines_df.filter(has_line_break).withColumn(
            "reason", lit("line_break")
        )
        get_quarantine_table(df.sparkSession, location, feed).append_new(
            multiline_df, [*feed.delivery_order, "reason"]
        )
        csv_files.land_lines(
            lines_df.filter(~has_line_break),
            feed.line_column,
            feed.spec,
            landing_dirs[feed],
        )

    for feed, df in feed_dfs.items():
        land_feed(feed, df)


def stream_landed_files(
    spark: SparkSession,
    landing_dirs: Mapping[Feed, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the three landing directories as one stream for `OrderEnrichmentJob`, with a struct column per feed."""

    def read_feed_stream(feed: Feed) -> DataFrame:
        if feed.line_column:
            stream_df = csv_files.stream_lines(
                spark, landing_dirs[feed], feed.line_column, files_per_batch
            )
        else:
            columns = [*feed.delivery_order, *feed.spec.columns]
            stream_df = csv_files.stream_fields(
                spark, landing_dirs[feed], columns, files_per_batch
            )
        return stream_df.select(struct("*").alias(feed.source))

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_feed_stream, FEEDS),
    )


class OrderEnrichmentJob(TableJob):
    """Enriches valid, deduplicated order lines with the customer's name and seed and the product's list price.

    Values come from the latest record loaded on or before the line's UTC order date, falling back to the initial
    tables and then to null. A late-arriving record corrects the stored lines for its key from its load date onward;
    earlier partitions are not read. Invalid records are stored in `rejects` with their raw values and a reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        customers: DataFrame,
        products: DataFrame,
    ):
        super().__init__(spark, location)
        self.rejects = self.table(
            "quarantine/landed_records", "feed string, raw string, reason string"
        )
        enrichment_ddl = ", ".join(
            " ".join(column)
            for attributes in _ENRICHMENT_COLUMNS.values()
            for column in attributes.values()
        )
        schema = f"{SCHEMAS['order_lines']}, {enrichment_ddl}, revision int"
        self.lines = self.keyed_table(
            "lines",
            schema,
            ORDERS.columns,
            ["revision"],
            partition=utc_date("order_date"),
        )
        self.states = {}
        for (feed, attributes), initial_df in zip(
            _ENRICHMENT_COLUMNS.items(), (customers, products)
        ):
            key = feed.spec.columns[0]
            attribute_ddl = ", ".join(
                f"{name} {dtype}" for name, (_, dtype) in attributes.items()
            )
            schema = f"{key} string, load_date date, row_id bigint, {attribute_ddl}"
            self.states[feed] = self.keyed_table(
                feed.spec.name, schema, [key, "load_date"], ["row_id"]
            )
            self.states[feed].start_from(with_null_load_metadata(feed, initial_df))

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        validated_dfs = dict(
            zip(
                FEEDS,
                run_concurrently(
                    self.spark,
                    *[partial(self._judged, batch_df, feed) for feed in FEEDS],
                ),
            )
        )
        valid_dfs = {
            feed: df.filter(col("reason").isNull())
            for feed, df in validated_dfs.items()
        }
        invalid_df = reduce(
            DataFrame.union,
            (df.select(self.rejects.columns) for df in validated_dfs.values()),
        ).dropna()
        *affected_dfs, _ = run_concurrently(
            self.spark,
            *[
                partial(self._take_records, feed, valid_dfs[feed])
                for feed in _ENRICHMENT_COLUMNS
            ],
            lambda: write_if_nonempty(
                invalid_df, lambda df: self.rejects.append(df, batch_label)
            ),
        )
        lines_df = stage(
            reduce(
                DataFrame.union,
                affected_dfs,
                valid_dfs[ORDER_FEED].select(ORDERS.columns),
            ).distinct()
        )
        if not lines_df.isEmpty():
            enriched_df = reduce(
                lambda df, feed: self._with_details(df, feed, lines_df),
                _ENRICHMENT_COLUMNS,
                lines_df,
            )
            self.lines.append(
                enriched_df.withColumn("revision", lit(self.lines.version())),
                batch_label,
            )

    @staticmethod
    def _judged(batch_df: DataFrame, feed: Feed) -> DataFrame:
        """Parse and validate one feed's records in the batch, setting `raw` and `reason` on invalid records."""
        feed_df = batch_df.filter(col(feed.source).isNotNull()).select(
            f"{feed.source}.*"
        )
        reason = when(~feed.is_sound, feed.reason)
        metadata_cols = []
        if not feed.line_column:
            load_date = col("load_date").try_cast("date")
            row_id = parse_integer(col("row_id"))
            reason = when(load_date.isNull() | row_id.isNull(), "misshapen").otherwise(
                reason
            )
            metadata_cols = [load_date.alias("load_date"), row_id.alias("row_id")]
        raw_json = when(reason.isNotNull(), to_json(struct(*feed_df.columns)))
        quarantine_cols = [
            lit(feed.source).alias("feed"),
            raw_json.alias("raw"),
            reason.alias("reason"),
        ]
        return stage(
            parse_typed_records(feed, feed_df).select(
                "typed.*", *metadata_cols, *quarantine_cols
            )
        )

    def _take_records(self, feed: Feed, valid_df: DataFrame) -> DataFrame:
        """Upsert customer or product records and return the stored order lines they may affect."""
        min_load_date = valid_df.agg(F.min("load_date")).first()[0]
        if min_load_date:
            self.states[feed].upsert(valid_df)
        partitions = [
            day
            for day in self.lines.partitions()
            if min_load_date and day >= min_load_date.isoformat()
        ]
        affected_df = self.lines.read(
            partitions,
            partial(probably_among, wanted=valid_df, key=feed.spec.columns[0]),
        )
        return affected_df.select(ORDERS.columns)

    def _with_details(
        self, lines_df: DataFrame, feed: Feed, wanted: DataFrame
    ) -> DataFrame:
        """Add the feed's attributes as of each line's order date.

        Each key's versions (at most one per load date) are collected into an array so a line joins a single row.
        """
        join_key = feed.spec.columns[0]
        attributes = _ENRICHMENT_COLUMNS[feed]
        versions_by_key = (
            self.states[feed]
            .read(narrowed=partial(probably_among, wanted=wanted, key=join_key))
            .groupBy(join_key)
        )
        history_df = stage(
            versions_by_key.agg(
                collect_list(struct("load_date", *attributes)).alias("states")
            )
        )
        eligible_versions = F.filter(
            "states",
            lambda version: ~(version["load_date"] > utc_date("order_date")).eqNullSafe(
                True
            ),
        )
        as_of_cols = {
            name: array_max(eligible_versions)[column]
            for column, (name, _) in attributes.items()
        }
        return (
            lookup_join(lines_df, history_df, [join_key], "left")
            .withColumns(as_of_cols)
            .drop("states")
        )

    def result(self) -> DataFrame:
        return self.lines.read().drop("revision")
