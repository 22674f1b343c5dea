"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pricetide.learning.propensity import predict_purchase_propensity
from pricetide.plans import (
    campaign_runs,
    declared_loads,
    exports,
    histories,
    loads,
    merges,
    stored_model,
    table_setup,
)
from pricetide.plans.campaign_rules import TICK_SECONDS, CampaignRules
from pricetide.plans.feeds import CUSTOMER_FEED, FEEDS, ORDER_FEED, PRODUCT_FEED
from pricetide.queries.by_name import discover_queries
from pricetide.session import build_session
from pricetide.sources import specs
from pricetide.sources.inputs import read_table, read_tables, stream_table
from pricetide.sources.topics import open_topic
from pricetide.sources.versioned import open_table
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming import model_topic, sale_topic
from pricetide.streaming.job import TableJob
from pricetide.streaming.live_campaign import (
    LiveCampaign,
    MergedModelCampaign,
    create_tick_stream,
)
from pricetide.streaming.order_enrichment import OrderEnrichmentJob, stream_landed_files
from pricetide.streaming.order_feed import OrderFeedLoadJob
from pricetide.streaming.rollout import roll_out_model

_FEEDS = {feed.spec.name: feed for feed in FEEDS}

# Maps each streaming job name to its class and source tables.
_STREAM_JOBS = {
    "minute-models": (model_topic.MinuteModelJob, ["model_messages"]),
    "late-models": (model_topic.LateModelJob, ["model_messages"]),
    "customer-models": (model_topic.CustomerModelJob, ["model_messages"]),
    "model-silences": (model_topic.ModelGapJob, ["model_messages"]),
    "order-feed": (OrderFeedLoadJob, ["order_feed"]),
    "sale-ingest": (sale_topic.SaleIngestJob, ["sale_messages"]),
    "sale-windows": (sale_topic.SaleWindowJob, ["sale_messages"]),
    "sale-orders": (sale_topic.SaleSessionizationJob, ["sale_messages"]),
    "booking-match": (sale_topic.BookingMatchJob, ["sale_messages", "order_lines"]),
}


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database_prefix)


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def _print_load_report(report_df: DataFrame) -> int:
    deliveries = sorted(report_df.collect())
    for delivery in deliveries:
        print(*delivery, sep="\t")
    return 1 if any(delivery.faulty for delivery in deliveries) else 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query, and show its first rows or write all of them to a new Parquet folder."""
    _show_or_write(discover_queries()[args.name](spark, args.data), args.output)


def _inspect_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or copy a table that a job wrote, or with --unused list the folders that it no longer needs."""
    table = open_table(spark, args.path)
    if args.unused:
        for folder in table.unused_folders():
            print(folder)
    else:
        _show_or_write(table.read(args.partitions), args.output)


def _read_table_specs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.schema_files:
        return table_setup.read_table_requests(spark, args.schema_files, args.dataset)
    return read_table(spark, args.data, "table_specs")


def _setup_tables(spark: SparkSession, args: argparse.Namespace) -> int:
    """Create the tables defined in table_specs or in JSON schema files. Exits with 1 if any spec is rejected."""
    return (
        1
        if table_setup.set_up_tables(
            _get_warehouse(spark, args), _read_table_specs(spark, args)
        ).refused
        else 0
    )


def _load_table(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load CSV or JSON files into a table, quarantining invalid records. Exits with 1 if it has no valid spec."""
    warehouse = _get_warehouse(spark, args)
    specs_df = _read_table_specs(spark, args)
    matching_specs_df = specs_df.filter(
        (specs_df.dataset_name == args.dataset) & (specs_df.table_name == args.table)
    )
    spec = table_setup.set_up_tables(warehouse, matching_specs_df).tables.get(
        (args.dataset, args.table)
    )
    if spec is None:
        logging.error("no acceptable spec declares %s.%s", args.dataset, args.table)
        return 1
    read_delivery = (
        declared_loads.csv_files_delivery
        if args.csv
        else declared_loads.json_files_delivery
    )
    declared_loads.load_declared(
        warehouse, spec, read_delivery(spark, args.delivery, args.csv or args.json)
    )
    return 0


def _load_raw(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load each delivery into the raw tables as an all-or-nothing batch. Exits with 1 if any delivery fails."""
    deliveries = {feed: read_table(spark, args.data, feed.source) for feed in FEEDS}
    return _print_load_report(
        loads.load_batches_strict(_get_warehouse(spark, args), deliveries, args.dates)
    )


def _load_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load customers, products and orders CSV files into the raw tables. Exits with 1 if any table fails to load."""
    load_date = loads.parse_load_date(args.run_timestamp)
    return _print_load_report(
        loads.load_files(_get_warehouse(spark, args), args.files, load_date)
    )


def _load_staging(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one feed's valid records into staging and quarantine the invalid ones."""
    feed = _FEEDS[args.feed]
    load_dates = (
        [loads.parse_load_date(args.run_timestamp)] if args.run_timestamp else None
    )
    loads.load_valid_records(
        _get_warehouse(spark, args),
        feed,
        read_table(spark, args.data, feed.source),
        load_dates,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert feed records into the current customers, products or orders, or update the customer history."""
    warehouse = _get_warehouse(spark, args)
    feed, base_table = {
        "customers": (CUSTOMER_FEED, "customer_master"),
        "customer-history": (CUSTOMER_FEED, "customer_master"),
        "products": (PRODUCT_FEED, "product_catalog"),
        "orders": (ORDER_FEED, "order_lines"),
    }[args.table]
    base_df, updates_df = read_tables(spark, args.data, base_table, feed.source)
    updates_df = loads.filter_by_load_dates(updates_df, args.dates)
    if args.table == "orders":
        merges.upsert_orders(warehouse, base_df, updates_df)
    elif args.table == "customer-history":
        histories.update_customer_history(warehouse, base_df, updates_df)
    else:
        merges.upsert_records(warehouse, feed, base_df, updates_df)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write customers, products and orders as folders of CSV files, overwriting any previous export."""
    tables = read_tables(
        spark, args.data, "customer_master", "product_catalog", "order_lines"
    )
    exports.export_tables(
        spark,
        dict(zip((specs.CUSTOMERS, specs.PRODUCTS, specs.ORDERS), tables)),
        args.output,
    )


def _publish_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the stored model, or one trained on orders before a cutoff date, to a topic."""
    topic = open_topic(spark, args.output_topic)
    if args.learn_before:
        inputs = read_tables(spark, args.data, "order_lines", "customer_master")
        stored_model.publish_rows(
            predict_purchase_propensity(*inputs, args.learn_before),
            topic,
            str(args.learn_before),
        )
    else:
        stored_model.publish_model(
            _get_warehouse(spark, args),
            read_table(spark, args.data, "campaign_model"),
            topic,
        )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a sales table by replaying the campaign over the stored model topic."""
    inputs = read_tables(
        spark,
        args.data,
        "model_messages",
        "campaign_ticks",
        "customer_master",
        "product_catalog",
    )
    rules = CampaignRules(args.activity_threshold)
    campaign_runs.backfill_sales(
        _get_warehouse(spark, args),
        args.table,
        *inputs,
        tick_range=args.ticks,
        rules=rules,
    )


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update customers and products from their feeds, then score the stored model into a sales table."""
    names = (
        "customer_master",
        "customer_feed",
        "product_catalog",
        "product_feed",
        "campaign_ticks",
        "campaign_model",
    )
    rules = CampaignRules(args.activity_threshold)
    campaign_runs.run_campaign_from_feeds(
        _get_warehouse(spark, args), *read_tables(spark, args.data, *names), rules=rules
    )


def _run_rollout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and publish a model, score the stored ticks from the model topic, and aggregate the resulting sales."""
    inputs = read_tables(
        spark,
        args.data,
        "order_lines",
        "customer_master",
        "product_catalog",
        "campaign_ticks",
    )
    rules = CampaignRules(args.activity_threshold)
    _show_or_write(
        roll_out_model(args.location, *inputs, args.learn_before, rules), args.output
    )


def _follow(spark: SparkSession, args: argparse.Namespace, table: str) -> DataFrame:
    """Read an input table as a stream. For message tables, read from --topic instead if it is set."""
    if args.topic and table.endswith("_messages"):
        return open_topic(spark, args.topic).stream(args.files_per_batch)
    return stream_table(spark, args.data, table, args.files_per_batch)


def _run_campaign(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the model topic and publish sales for each stored tick, or for each wall-clock tick with --live."""
    job = (MergedModelCampaign if args.merge_models else LiveCampaign)(
        spark,
        args.location,
        *read_tables(spark, args.data, "customer_master", "product_catalog"),
        open_topic(spark, args.output_topic),
        CampaignRules(args.activity_threshold),
        patience=timedelta(seconds=args.patience) if args.live else None,
    )
    job.retention = timedelta(seconds=args.retention)
    messages_df = _follow(spark, args, "model_messages")
    if args.live:
        job.run_live(
            messages_df, create_tick_stream(spark), args.every
        ).awaitTermination()
    else:
        job.catch_up(job.combine(messages_df, _follow(spark, args, "campaign_ticks")))
        job.finish()
        print(f"{job.late_count()} model messages were dropped as late")


def _run_stream(job: TableJob, stream_df: DataFrame, args: argparse.Namespace) -> None:
    job.retention = timedelta(seconds=args.retention)
    if args.every is None:
        job.catch_up(stream_df)
    else:
        job.start(stream_df, args.every).awaitTermination()


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the available data, or with --every keep it running until stopped."""
    job_class, sources = _STREAM_JOBS[args.job]
    lookups = (
        read_tables(spark, args.data, "product_catalog")
        if job_class is sale_topic.SaleIngestJob
        else []
    )
    is_minute_model_job = job_class is model_topic.MinuteModelJob
    job = job_class(
        spark, args.location, *([args.delay] if is_minute_model_job else lookups)
    )
    inputs = [_follow(spark, args, name) for name in sources]
    _run_stream(job, job.combine(*inputs) if len(inputs) > 1 else inputs[0], args)
    if is_minute_model_job:
        print(
            f"{job.overdue.read().count()} on-time messages came after their minute was emitted"
        )


def _enrich_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream CSV folders and enrich each order line with the customer details and list price as of its order date."""
    job = OrderEnrichmentJob(
        spark,
        args.location,
        *read_tables(spark, args.data, "customer_master", "product_catalog"),
    )
    folders = {feed: getattr(args, name) for name, feed in _FEEDS.items()}
    _run_stream(job, stream_landed_files(spark, folders, args.files_per_batch), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricetide",
        description="Retail feeds, price campaigns and order analytics.",
    )
    parser.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        data: bool = True,
        warehouse: bool = False,
        rules: bool = False,
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if data:
            sub.add_argument("--data", required=True, help="folder of the input tables")
        if warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="location of the warehouse"
            )
            sub.add_argument(
                "--database-prefix",
                default="",
                help="put before the catalog's database names",
            )
        if rules:
            sub.add_argument(
                "--activity-threshold",
                type=float,
                default=CampaignRules.activity_threshold,
            )
        return sub

    dates_kwargs = {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "load dates to run; default all",
    }
    topic_kwargs = {"required": True, "help": "a folder, or kafka://servers/topic"}

    sub = add_command("query", _run_query)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in discover_queries().items()
    )
    sub.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    sub.add_argument("--output")

    sub = add_command("table", _inspect_table, data=False)
    sub.add_argument("path")
    sub.add_argument("--partitions", nargs="+", metavar="DAY_OR_TICK")
    sub.add_argument("--output")
    sub.add_argument("--unused", action="store_true")

    load_table_parser = add_command(
        "load-table", _load_table, data=False, warehouse=True
    )
    load_table_parser.add_argument("table")
    load_table_parser.add_argument(
        "--delivery",
        required=True,
        help="name of these files; loading it again adds nothing",
    )
    format_group = load_table_parser.add_mutually_exclusive_group(required=True)
    format_group.add_argument("--csv", help="file or folder of CSV files with a header")
    format_group.add_argument(
        "--json", help="file or folder of JSON objects, one per line"
    )

    for sub in (
        add_command("setup-tables", _setup_tables, data=False, warehouse=True),
        load_table_parser,
    ):
        source_group = sub.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help="folder of the input tables")
        source_group.add_argument("--schema-files", help="folder of <table>.json files")
        sub.add_argument(
            "--dataset",
            default=specs.ORDERS.dataset,
            help="database of the table or schema files",
        )

    add_command("load-raw", _load_raw, warehouse=True).add_argument(
        "--dates", **dates_kwargs
    )

    sub = add_command("load-files", _load_files, data=False, warehouse=True)
    sub.add_argument(
        "--files",
        required=True,
        help="folder with <table>.csv or <table>/ for each of the three",
    )
    sub.add_argument(
        "--run-timestamp",
        required=True,
        help="ISO timestamp that starts with the load date",
    )

    sub = add_command("load-staging", _load_staging, warehouse=True)
    sub.add_argument("feed", choices=sorted(_FEEDS))
    sub.add_argument(
        "--run-timestamp", help="load only the day that this ISO timestamp starts with"
    )

    sub = add_command("merge", _merge, warehouse=True)
    sub.add_argument(
        "table", choices=["customers", "products", "orders", "customer-history"]
    )
    sub.add_argument("--dates", **dates_kwargs)

    add_command("export", _export).add_argument("--output", required=True)

    sub = add_command("publish-model", _publish_model, warehouse=True)
    sub.add_argument("--output-topic", **topic_kwargs)
    sub.add_argument("--learn-before", type=date.fromisoformat, metavar="DATE")

    sub = add_command("backfill", _backfill, warehouse=True, rules=True)
    sub.add_argument("--table", default="sales")
    sub.add_argument("--ticks", nargs=2, type=int, metavar=("FIRST", "LAST"))

    add_command("chain", _run_pipeline, warehouse=True, rules=True)

    sub = add_command("rollout", _run_rollout, rules=True)
    sub.add_argument(
        "--location",
        required=True,
        help="folder for the model, both topics and their followers",
    )
    sub.add_argument(
        "--learn-before", required=True, type=date.fromisoformat, metavar="DATE"
    )
    sub.add_argument("--output")

    campaign_parser = add_command("campaign", _run_campaign, rules=True)
    campaign_parser.add_argument("--output-topic", **topic_kwargs)
    campaign_parser.add_argument(
        "--merge-models",
        action="store_true",
        help="keep each customer's newest multipliers",
    )
    campaign_parser.add_argument("--live", action="store_true")
    campaign_parser.add_argument(
        "--every", type=int, default=TICK_SECONDS, help="seconds between live batches"
    )
    campaign_parser.add_argument(
        "--patience",
        type=int,
        default=0,
        help="seconds that a live tick waits for its models",
    )

    stream_parser = add_command("stream", _run_streaming_job)
    stream_parser.add_argument("job", choices=sorted(_STREAM_JOBS))
    stream_parser.add_argument(
        "--delay",
        type=int,
        default=0,
        help="seconds that minute-models keeps a minute open",
    )

    enrich_parser = add_command("enrich-orders", _enrich_orders)
    for name in _FEEDS:
        enrich_parser.add_argument(
            f"--{name}", required=True, help=f"folder where CSV files of {name} land"
        )

    for sub in (stream_parser, enrich_parser):
        sub.add_argument("--every", type=int, metavar="SECONDS")
    for sub in (campaign_parser, stream_parser):
        sub.add_argument(
            "--topic",
            help="folder or kafka://servers/topic to follow in place of the message table",
        )
    for sub in (campaign_parser, stream_parser, enrich_parser):
        sub.add_argument(
            "--location",
            required=True,
            help="folder for the job's tables and checkpoint",
        )
        sub.add_argument("--files-per-batch", type=int)
        default_retention = TableJob.retention.total_seconds()
        sub.add_argument(
            "--retention",
            type=float,
            default=default_retention,
            help="seconds that replaced table folders stay",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return args.run(build_session(master=args.master), args) or 0
