"""Tests for campaign rules, batch runs and model publishing."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pricetide.plans import campaign_runs, models, scoring, stored_model
from pricetide.plans.campaign_rules import CampaignRules
from pricetide.queries.reference_sql import build_reference_sql
from pricetide.sources.inputs import read_table, read_tables
from pricetide.sources.scratch import stage
from pricetide.sources.topics import FolderTopic
from pricetide.sources.versioned import open_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_before_commit,
    make_input_df,
    get_physical_plan,
    collect_rows,
    settings,
)

STORED_MODEL_INPUTS = (
    "campaign_ticks",
    "customer_master",
    "product_catalog",
    "campaign_model",
)


def simulate_customer_sales(
    spark, seed: int, model: dict, rules: CampaignRules = CampaignRules()
) -> list[tuple]:
    """Return (day factor, price) for each simulated sale of product 03, whose list price is 40."""
    sales_df = scoring.score_stored_model(
        make_input_df(
            spark,
            "campaign_ticks",
            [(factor, at("2024-07-15"), factor) for factor in range(1, 11)],
        ),
        make_input_df(
            spark, "customer_master", [("000001", "Name", None, at("2024-01-01"), seed)]
        ),
        make_input_df(spark, "product_catalog", [("03", "Soap", 40.0)]),
        make_input_df(
            spark, "campaign_model", [("000001", *entry) for entry in model.items()]
        ),
        rules,
    )
    return collect_rows(sales_df, "tick_id", "product_price")


@pytest.mark.parametrize(
    ("seed", "model", "expected"),
    [
        pytest.param(100, {"03": 0.5}, [], id="a seed of 100 is never active"),
        pytest.param(
            125,
            {"03": 0.5},
            [(9, 30.0), (10, 30.0)],
            id="activity must exceed the threshold",
        ),
        pytest.param(
            999,
            {"03": 0.0125},
            [(8, 39.75), (9, 39.75), (10, 39.75)],
            id="impact may equal its minimum",
        ),
        pytest.param(
            999,
            {"product_03": 0.5},
            [(10, 39.8)],
            id="another spelling of the id gets the default",
        ),
        pytest.param(
            999, {"03": None}, [], id="an unusable multiplier does not get the default"
        ),
        pytest.param(101, {"03": 3.0}, [(10, -20.0)], id="prices are not clamped"),
    ],
)
def test_applies_campaign_rules(spark, seed, model, expected):
    assert_rows_equal(simulate_customer_sales(spark, seed, model), expected)


def test_lower_threshold_activates_customers_with_lower_seeds(spark):
    assert simulate_customer_sales(
        spark, 51, {"03": 1.0}, CampaignRules(activity_threshold=50.0)
    ) == [(10, 20.0)]


def test_quantities_are_uniform_and_independent_of_partitioning(spark, small):
    inputs = read_tables(spark, small, *STORED_MODEL_INPUTS)
    sales = collect_rows(scoring.score_stored_model(*inputs))
    assert (
        collect_rows(scoring.score_stored_model(*[df.repartition(5) for df in inputs]))
        == sales
    )
    counts = Counter(sale[-1] for sale in sales)
    assert sorted(counts) == [1, 2, 3]
    assert all(
        abs(count - len(sales) / 3) < 5 * (len(sales) * 2 / 9) ** 0.5
        for count in counts.values()
    )


def test_no_shuffle_after_exploding_customers_by_product_and_tick(spark, small):
    plan = get_physical_plan(
        scoring.score_stored_model(*read_tables(spark, small, *STORED_MODEL_INPUTS))
    )
    assert plan.partition("Exchange")[0].count("Generate") == 3
    assert "ReadSchema: struct<customer_id:string,seed:bigint>" in plan


def test_customer_tick_pairs_are_not_shuffled_when_models_are_too_large_to_broadcast(
    spark, small
):
    messages_df, *inputs = read_tables(
        spark, small, "model_messages", *STORED_MODEL_INPUTS[:3]
    )
    latest_df = models.get_latest_per_window(
        models.filter_valid_messages(messages_df), "payload"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            campaign_runs.score_ticks_from_topic(
                inputs[0], latest_df, *inputs[1:], CampaignRules()
            )
        )
    plan_tree = plan.partition("\n\n")[0]
    assert (
        plan_tree.partition("Exchange")[0].count("Generate") == 2
        and plan_tree.count("Generate") == 3
    )


def test_small_campaign_writes_one_file_per_tick_regardless_of_shuffle_partitions(
    spark, warehouse, small
):
    inputs = read_tables(spark, small, "model_messages", *STORED_MODEL_INPUTS[:3])
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        table = campaign_runs.backfill_sales(warehouse, "sales", *inputs)
    assert len(table.read().inputFiles()) == len(table.partitions())


@pytest.mark.parametrize(
    ("tick", "read"), [("2024-07-15 19:01", [3]), ("2024-07-15 19:00:59", [1, 2])]
)
def test_single_tick_scans_topic_only_back_to_its_effective_model(spark, tick, read):
    published = [
        ("2020-01-01", "[]"),
        ("2024-07-15 12:00", "{"),
        ("2024-07-15 19:00", "[]"),
        ("2024-07-16", "[]"),
    ]
    messages = [
        (msg_id, at(ts), at(ts), payload)
        for msg_id, (ts, payload) in enumerate(published, 1)
    ]
    ticks_df = make_input_df(spark, "campaign_ticks", [(1, at(tick), 10)])
    filtered_df = campaign_runs.filter_messages_for_ticks(
        stage(make_input_df(spark, "model_messages", messages)), ticks_df
    )
    assert collect_rows(filtered_df, "msg_id") == [(msg_id,) for msg_id in read]
    assert re.search(
        r"PushedFilters: .*LessThan\(publish_ts", get_physical_plan(filtered_df)
    )


def test_backfill_overwrites_only_selected_ticks_even_with_no_sales(
    spark, warehouse, awkward
):
    inputs = read_tables(
        spark,
        awkward,
        "model_messages",
        "campaign_ticks",
        "customer_master",
        "product_catalog",
    )
    all_sales = collect_rows(
        campaign_runs.backfill_sales(warehouse, "sales", *inputs).read()
    )
    no_sales_rules = CampaignRules(activity_threshold=float("inf"))
    remaining = collect_rows(
        campaign_runs.backfill_sales(
            warehouse, "sales", *inputs, (0, 2), no_sales_rules
        ).read()
    )
    assert (
        remaining == [sale for sale in all_sales if not 0 <= sale[0] <= 2] != all_sales
    )
    assert (
        collect_rows(
            campaign_runs.backfill_sales(warehouse, "sales", *inputs, (0, 5)).read()
        )
        == all_sales
    )
    quarantine_df = models.get_quarantine_table(spark, warehouse.location).read()
    assert_matches_sql(quarantine_df, awkward, build_reference_sql("model_quarantine"))


def test_pipeline_can_restart_at_any_stage(spark, warehouse, awkward):
    names = (
        "customer_master",
        "customer_feed",
        "product_catalog",
        "product_feed",
        "campaign_ticks",
        "campaign_model",
    )
    inputs = read_tables(spark, awkward, *names)
    for table in ("current/products", "stored_model_sales"):
        with crash_before_commit(table):
            campaign_runs.run_campaign_from_feeds(warehouse, *inputs)
    totals_df = campaign_runs.aggregate_sales_by_tick_and_product(
        campaign_runs.run_campaign_from_feeds(warehouse, *inputs).read()
    )
    assert_matches_sql(
        totals_df, awkward, build_reference_sql("feeds_to_campaign_sales")
    )


def test_day_factors_depend_only_on_tick_timestamp(spark, awkward):
    messages_df = read_table(spark, awkward, "model_messages")
    ticks = collect_rows(
        campaign_runs.generate_replay_ticks(messages_df), "tick_ts", "day_factor"
    )
    second_day_df = campaign_runs.generate_replay_ticks(
        messages_df.filter(col("publish_ts") >= at("2024-07-16"))
    )
    assert collect_rows(second_day_df, "tick_ts", "day_factor") == ticks[240:]
    assert {factor for _, factor in ticks} == set(range(1, 11))


def test_invalid_multiplier_quarantines_entire_customer(spark, warehouse, tmp_path):
    entries = [
        ('q"\\', "03", 0.1 + 0.2),
        ('q"\\', "product_04", None),
        ("b", "00", 0.5),
        ("b", "09", float("nan")),
    ]
    topic = FolderTopic(spark, str(tmp_path))
    stored_model.publish_model(
        warehouse, make_input_df(spark, "campaign_model", entries), topic
    )
    assert json.loads(topic.read().first().payload) == [
        ['q"\\', 0.01, 0.01, 0.01, 0.1 + 0.2, *[0.01] * 6]
    ]
    assert collect_rows(
        open_table(spark, warehouse.path("quarantine", "model_customers")).read()
    ) == [("b",)]


def test_large_model_is_split_into_messages_of_bounded_size(spark, tmp_path):
    model_df = spark.range(3_000).selectExpr(
        "string(id) AS customer_id", "array_repeat(id / 7, 10) AS multipliers"
    )
    topic = FolderTopic(spark, str(tmp_path))
    stored_model.publish_rows(model_df, topic, "issue", rows_per_message=100)
    sizes = [len(json.loads(payload)) for (payload,) in topic.read().collect()]
    assert len(sizes) == 30 and max(sizes) < 160
    assert collect_rows(stored_model.read_published_rows(topic)) == collect_rows(
        model_df
    )
