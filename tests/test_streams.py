"""Tests that streaming results are independent of batch boundaries, arrival order, failures and replays."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricetide.learning.propensity import predict_purchase_propensity
from pricetide.plans import models
from pricetide.plans.feeds import CUSTOMER_FEED, FEEDS, ORDER_FEED, get_quarantine_table
from pricetide.plans.sale_format import read_campaign_sales
from pricetide.plans.scoring import score_stored_model
from pricetide.queries.learning import CUTOFF
from pricetide.queries.reference_sql import build_reference_sql
from pricetide.sources import inputs
from pricetide.sources.inputs import read_table, read_tables, stream_table
from pricetide.sources.local import create_local_dataframe
from pricetide.sources.scratch import materialize, get_shared_folder
from pricetide.sources.topics import FolderTopic
from pricetide.streaming.job import TableJob
from pricetide.streaming.live_campaign import (
    LiveCampaign,
    MergedModelCampaign,
    timestamps_to_ticks,
    create_tick_stream,
)
from pricetide.streaming.model_topic import (
    CustomerModelJob,
    LateModelJob,
    MinuteModelJob,
    ModelGapJob,
)
from pricetide.streaming.order_enrichment import (
    OrderEnrichmentJob,
    land_feeds,
    stream_landed_files,
)
from pricetide.streaming.order_feed import OrderFeedLoadJob
from pricetide.streaming.rollout import roll_out_model
from pricetide.streaming.sale_topic import (
    BookingMatchJob,
    SaleIngestJob,
    SaleSessionizationJob,
    SaleWindowJob,
)
from tests.awkward_shop import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_before_commit,
    make_input_df,
    append_input_file,
    collect_rows,
    settings,
    fetch_sql_rows,
)


def split_into_three_batches(
    table_name: str, sort_column: str | None = None
) -> list[pa.Table]:
    """Split an edge-case table into three batches, sorted by `sort_column` if given and shuffled otherwise."""
    table = build_edge_case_tables()[table_name]
    table = (
        table.sort_by(sort_column)
        if sort_column
        else table.take(random.Random(9).sample(range(len(table)), len(table)))
    )
    batch_size = -(-len(table) // 3)
    return [
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    ]


def append_partitioned_files(
    input_dir: Path, table_name: str, key: str, num_partitions: int
) -> None:
    """Write an edge-case table as files partitioned by `key`, simulating a multi-partition topic."""
    table = build_edge_case_tables()[table_name]
    for partition in range(num_partitions):
        append_input_file(
            input_dir,
            table_name,
            table.filter(
                [
                    value % num_partitions == partition
                    for value in table[key].to_pylist()
                ]
            ),
        )


def run_until(query, is_done) -> None:
    """Run a streaming query until `is_done()` returns true, with a two-minute timeout."""
    try:
        for _ in range(120):
            if is_done() or query.awaitTermination(1):
                break
    finally:
        query.stop()


def run_with_injected_failures(
    job_factory,
    stream_factory,
    input_dir,
    batches_by_source: dict[str, list[pa.Table]],
    last_table: str,
):
    """Process three batches, restarting after each injected failure, and return the job.

    The second batch fails before its last table commit. The third is fully processed but fails
    before it is committed to the checkpoint.
    """

    def append_batch(batch_index: int) -> None:
        for source, batches in batches_by_source.items():
            append_input_file(input_dir, source, batches[batch_index])

    append_batch(0)
    job_factory().catch_up(stream_factory())

    append_batch(1)
    with crash_before_commit(last_table):
        job_factory().catch_up(stream_factory())
    job_factory().catch_up(stream_factory())

    append_batch(2)
    job = job_factory()
    original_process = job.process

    def process_and_fail(batch_df, batch_label):
        original_process(batch_df, batch_label)
        raise RuntimeError("the machine went down")

    with patch.object(job, "process", process_and_fail), pytest.raises(
        StreamingQueryException, match="went down"
    ):
        job.catch_up(stream_factory())
    job.catch_up(stream_factory())
    return job


@pytest.mark.parametrize(
    ("query", "job_class", "source", "last_table"),
    [
        ("stream_late_models", LateModelJob, "model_messages", "minutes"),
        ("stream_model_upsert", CustomerModelJob, "model_messages", "customer_models"),
        ("stream_model_silences", ModelGapJob, "model_messages", "silences"),
        ("stream_order_feed_load", OrderFeedLoadJob, "order_feed", "orders"),
        ("stream_sale_windows", SaleWindowJob, "sale_messages", "window_totals"),
        ("stream_sale_orders", SaleSessionizationJob, "sale_messages", "orders"),
    ],
)
def test_jobs_handle_out_of_order_rows(
    spark, awkward, tmp_path, query, job_class, source, last_table
):
    job = run_with_injected_failures(
        lambda: job_class(spark, f"{tmp_path}/job"),
        lambda: stream_table(spark, str(tmp_path), source),
        tmp_path,
        {source: split_into_three_batches(source)},
        last_table,
    )
    assert_matches_sql(job.result(), awkward, build_reference_sql(query))


def test_each_sale_message_is_stored_or_quarantined_exactly_once(
    spark, awkward, tmp_path
):
    job = run_with_injected_failures(
        lambda: SaleIngestJob(
            spark, f"{tmp_path}/job", read_table(spark, awkward, "product_catalog")
        ),
        lambda: stream_table(spark, str(tmp_path), "sale_messages"),
        tmp_path,
        {"sale_messages": split_into_three_batches("sale_messages")},
        "sales",
    )
    assert_matches_sql(job.result(), awkward, build_reference_sql("stream_sale_ingest"))
    processed_ids = sorted(
        collect_rows(job.result(), "msg_id")
        + collect_rows(job.quarantine.read(), "msg_id")
    )
    assert processed_ids == fetch_sql_rows(
        awkward, "SELECT DISTINCT msg_id FROM sale_messages"
    )


def sale_messages(spark, publish_times: dict[int, str]):
    payload = json.dumps(
        {
            "customer_id": "7",
            "product_id": "00",
            "product_price": 2.5,
            "order_quantity": 1,
        }
    )
    return make_input_df(
        spark,
        "sale_messages",
        [(msg_id, at(time), payload) for msg_id, time in publish_times.items()],
    )


def count_rows_read(spark, action) -> int:
    """Run `action` and return the number of rows its Spark tasks read from files and caches."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().nextJobId()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("job_class", [SaleIngestJob, SaleWindowJob])
def test_sale_batch_avoids_full_scan_of_its_day(spark, tmp_path, job_class):
    lookup_dfs = (
        [make_input_df(spark, "product_catalog", [])]
        if job_class is SaleIngestJob
        else []
    )
    job = job_class(spark, f"{tmp_path}/job", *lookup_dfs)

    def ingest_and_count_rows_read(publish_times: dict[int, str]) -> int:
        append_input_file(
            tmp_path, "sale_messages", sale_messages(spark, publish_times).toArrow()
        )
        return count_rows_read(
            spark,
            lambda: job.catch_up(stream_table(spark, str(tmp_path), "sale_messages")),
        )

    with settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        original_conf = spark.conf.getAll
        ingest_and_count_rows_read({-1: "2024-07-15 08:00"})
        ingest_and_count_rows_read(dict.fromkeys(range(5_000), "2024-07-15 12:00"))
        assert (
            ingest_and_count_rows_read({-1: "2024-07-15 08:00", -2: "2024-07-15 19:00"})
            < 500
        )
        assert spark.conf.getAll == original_conf
    assert (
        job.sales if job_class is SaleIngestJob else job.ledger
    ).read().count() == 5_002


@pytest.mark.parametrize("as_large_batches", [False, True])
def test_deduplicates_redeliveries_across_many_timestamps_and_days(
    spark, tmp_path, monkeypatch, as_large_batches
):
    if as_large_batches:
        monkeypatch.setattr("pricetide.streaming.message_table.LEAST_ROWS_PER_FILE", 0)
    publish_times = {
        msg_id: f"2024-07-{15 + msg_id // 24} {msg_id % 24:02d}:59:59.999999"
        for msg_id in range(100)
    }
    job = SaleIngestJob(
        spark, f"{tmp_path}/job", make_input_df(spark, "product_catalog", [])
    )
    for batch_times in (
        {msg_id: time for msg_id, time in publish_times.items() if msg_id % 5},
        publish_times,
    ):
        append_input_file(
            tmp_path,
            "sale_messages",
            pa.concat_tables([sale_messages(spark, batch_times).toArrow()] * 2),
        )
        job.catch_up(stream_table(spark, str(tmp_path), "sale_messages"))
    assert collect_rows(job.result(), "msg_id", "publish_ts") == [
        (msg_id, at(time)) for msg_id, time in publish_times.items()
    ]


def test_matches_sales_to_bookings_in_either_arrival_order(spark, awkward, tmp_path):
    sources = ("sale_messages", "order_lines")
    job = run_with_injected_failures(
        lambda: BookingMatchJob(spark, f"{tmp_path}/job"),
        lambda: BookingMatchJob.combine(
            *[stream_table(spark, str(tmp_path), name) for name in sources]
        ),
        tmp_path,
        {name: split_into_three_batches(name) for name in sources},
        "matches",
    )
    assert not job.result().dropna().isEmpty()
    assert_matches_sql(
        job.result(), awkward, build_reference_sql("stream_sale_booking_match")
    )


@pytest.mark.parametrize(("delay", "winner", "overdue"), [(0, 1, [(3,)]), (120, 3, [])])
def test_late_message_is_stored_as_overdue_unless_within_watermark_delay(
    spark, tmp_path, delay, winner, overdue
):
    job = MinuteModelJob(spark, f"{tmp_path}/job", delay)
    for batch_times in ({1: "19:00:10", 2: "19:01:10"}, {3: "19:00:50", 4: "19:09:00"}):
        messages = [
            (msg_id, *[at(f"2024-07-15 {time}")] * 2, "[]")
            for msg_id, time in batch_times.items()
        ]
        append_input_file(
            tmp_path,
            "model_messages",
            make_input_df(spark, "model_messages", messages).toArrow(),
        )
        job.catch_up(stream_table(spark, str(tmp_path), "model_messages"))
    assert [row[1] for row in collect_rows(job.result())] == [winner, 2]
    assert collect_rows(job.overdue.read(), "msg_id") == overdue


class RunningTotalJob(TableJob):
    retention = timedelta(0)

    def process(self, batch_df, batch_label):
        self.table("total", "msg_id bigint").accumulate(
            materialize(batch_df), {"msg_id": F.sum}, batch_label
        )


def test_large_backlog_is_processed_with_bounded_batch_size_and_storage(
    spark, tmp_path, monkeypatch
):
    messages = make_input_df(
        spark,
        "sale_messages",
        [(msg_id, at("2024-06-01"), "{}") for msg_id in range(50)],
    ).toArrow()
    for msg_id in range(50):
        append_input_file(tmp_path, "sale_messages", messages.slice(msg_id, 1))
    previous_run_folder = tmp_path / "job/total/0000000000-earlier"
    previous_run_folder.mkdir(parents=True)
    checkpoints_before = set(Path(get_shared_folder(spark)).glob("*/rdd-*"))
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_PARTITION", 1)
    job = RunningTotalJob(spark, f"{tmp_path}/job")
    job.catch_up(stream_table(spark, str(tmp_path), "sale_messages"))
    total_table = job.table("total", "msg_id bigint")
    assert (total_table.version(), collect_rows(total_table.read())) == (
        50,
        [(sum(range(50)),)],
    )
    assert total_table.unused_folders() == [str(previous_run_folder)]
    assert set(Path(get_shared_folder(spark)).glob("*/rdd-*")) <= checkpoints_before


@pytest.fixture
def landing(tmp_path):
    return {feed: f"{tmp_path}/{feed.spec.name}" for feed in FEEDS}


def test_enrichment_handles_out_of_order_csv_files_across_restarts(
    spark, awkward, tmp_path, landing
):
    feed_dfs = {feed: read_table(spark, awkward, feed.source) for feed in FEEDS}

    def run_enrichment() -> OrderEnrichmentJob:
        dimension_dfs = read_tables(
            spark, awkward, "customer_master", "product_catalog"
        )
        job = OrderEnrichmentJob(spark, f"{tmp_path}/job", *dimension_dfs)
        job.catch_up(stream_landed_files(spark, landing))
        return job

    land_feeds({ORDER_FEED: feed_dfs[ORDER_FEED]}, landing, str(tmp_path))
    uncorrected_rows = collect_rows(run_enrichment().result())
    land_feeds(
        {feed: df for feed, df in feed_dfs.items() if feed != ORDER_FEED},
        landing,
        str(tmp_path),
    )
    with crash_before_commit("lines"):
        run_enrichment()
    corrected_df = run_enrichment().result()
    assert collect_rows(corrected_df) != uncorrected_rows
    assert_matches_sql(
        corrected_df, awkward, build_reference_sql("stream_csv_order_enrichment")
    )
    land_feeds(feed_dfs, landing, str(tmp_path))
    assert collect_rows(run_enrichment().result()) == collect_rows(corrected_df)


def test_landing_preserves_special_characters_and_quarantines_malformed_lines(
    spark, tmp_path, landing
):
    # Synthetic records with special characters and malformed CSV.
    customer_name, load_date, line_suffix = (
        ' "Zoë",\\\r\n# ',
        date(2024, 7, 1),
        ",7,00,2.5,1,2024-07-01T10:00:00Z",
    )
    order_ids = {"#1": "#1", '"2,""a"""': '2,"a"', " 3\\\x00\t": " 3\\\x00\t"}
    csv_lines = [
        *(encoded_id + line_suffix for encoded_id in order_ids),
        '4"' + line_suffix,
        '"5\n"' + line_suffix,
    ]
    feed_dfs = {
        CUSTOMER_FEED: make_input_df(
            spark,
            "customer_feed",
            [(1, load_date, "7", customer_name, None, "2024-01-01T00:00:00Z", "5")],
        ),
        ORDER_FEED: make_input_df(
            spark,
            "order_feed",
            [
                (line_number, load_date, line)
                for line_number, line in enumerate(csv_lines)
            ],
        ),
    }
    land_feeds(feed_dfs, landing, str(tmp_path))
    empty_customers_df = make_input_df(spark, "customer_master", [])
    empty_products_df = make_input_df(spark, "product_catalog", [])
    job = OrderEnrichmentJob(
        spark, f"{tmp_path}/job", empty_customers_df, empty_products_df
    )
    job.catch_up(stream_landed_files(spark, landing))
    enriched_rows = collect_rows(
        job.result(), "order_id", "customer_name", "list_price"
    )
    assert enriched_rows == [
        (order_id, customer_name, None) for order_id in sorted(order_ids.values())
    ]
    ((raw, reason),) = collect_rows(job.rejects.read(), "raw", "reason")
    assert (json.loads(raw), reason) == ({"csv_line": csv_lines[3]}, "misshapen")
    assert collect_rows(
        get_quarantine_table(spark, str(tmp_path), ORDER_FEED).read(), "csv_line"
    ) == [(csv_lines[4],)]


def test_multi_message_model_rollout_matches_stored_model_scoring(
    spark, medium, tmp_path
):
    order_lines_df, customers_df, products_df, ticks_df = read_tables(
        spark,
        medium,
        "order_lines",
        "customer_master",
        "product_catalog",
        "campaign_ticks",
    )
    for table_name in ("scored_ticks", "received/sales"):
        with crash_before_commit(table_name):
            roll_out_model(
                str(tmp_path),
                order_lines_df,
                customers_df,
                products_df,
                ticks_df,
                CUTOFF,
            )
    report_df = roll_out_model(
        str(tmp_path), order_lines_df, customers_df, products_df, ticks_df, CUTOFF
    )
    assert FolderTopic(spark, f"{tmp_path}/model_topic").read().count() > 1
    assert report_df.count() == customers_df.count() * products_df.count()
    model_df = models.explode_by_product(
        predict_purchase_propensity(order_lines_df, customers_df, CUTOFF)
    )
    assert collect_rows(
        report_df.filter("product_id < '10'"), *model_df.columns
    ) == collect_rows(model_df)
    grouped_sales = score_stored_model(
        ticks_df, customers_df, products_df, model_df
    ).groupBy("customer_id", "product_id", "multiplier")
    assert_rows_equal(
        collect_rows(report_df.filter("sales > 0")),
        collect_rows(grouped_sales.agg(count("*"), F.sum("product_price"))),
    )


@pytest.fixture
def new_campaign(spark, awkward, tmp_path):
    dimension_dfs = read_tables(spark, awkward, "customer_master", "product_catalog")
    topic = FolderTopic(spark, f"{tmp_path}/sales")
    return lambda job_class=LiveCampaign, **options: job_class(
        spark, f"{tmp_path}/job", *dimension_dfs, topic, **options
    )


def test_merged_model_campaign_handles_incremental_late_and_duplicate_ticks(
    spark, awkward, new_campaign
):
    job = new_campaign(MergedModelCampaign)
    job.catch_up(stream_table(spark, awkward, "model_messages"))
    ticks = sorted(
        collect_rows(read_table(spark, awkward, "campaign_ticks")),
        key=lambda tick: tick[1],
    )
    for tick_batch in (ticks[:1], ticks[-3:-1], ticks[-1:], ticks):
        job.add_ticks(make_input_df(spark, "campaign_ticks", tick_batch))
        job.finish()
    assert job.current.read().count() < job.history.read().count()
    sales_df = read_campaign_sales(job.destination, with_model=True)
    assert_matches_sql(
        sales_df, awkward, build_reference_sql("campaign_merged_model_stream")
    )


@pytest.mark.parametrize(
    ("patience", "scored"),
    [(None, 0), (timedelta(days=99_999), 0), (timedelta(minutes=1), 1)],
)
def test_tick_is_scored_only_after_timeout_when_topic_is_idle(
    spark, tmp_path, new_campaign, patience, scored
):
    job = new_campaign(patience=patience)
    job.add_ticks(
        make_input_df(spark, "campaign_ticks", [(1, at("2024-07-15 19:00"), 10)])
    )
    job.catch_up(FolderTopic(spark, f"{tmp_path}/models").stream())
    assert job.scored.read().count() == scored


def test_live_ticks_are_scored_on_arrival(spark, awkward, new_campaign):
    job = new_campaign(patience=timedelta(0))
    query = job.run_live(
        stream_table(spark, awkward, "model_messages"), create_tick_stream(spark, 2), 1
    )
    run_until(query, job.scored.exists)
    tick_ids = collect_rows(job.scored.read())
    assert tick_ids and len(set(tick_ids)) == len(tick_ids)


def test_timestamps_map_to_tick_at_end_of_period(spark):
    timestamps = [
        (at(f"2024-07-15 {time}"),) for time in ("19:00", "19:05:59.999", "19:06")
    ]
    first_tick, duplicate_tick, second_tick = collect_rows(
        timestamps_to_ticks(
            create_local_dataframe(spark, timestamps, "timestamp timestamp")
        )
    )
    assert first_tick == duplicate_tick and first_tick[1] == at("2024-07-15 19:06")
    assert second_tick[:2] == (first_tick[0] + 1, at("2024-07-15 19:12"))
