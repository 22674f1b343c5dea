"""Tests that sketch estimates stay within their stated error bounds."""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, when

from pricetide.plans import order_sketches
from pricetide.queries import models, orders
from pricetide.queries.reference_sql import build_reference_sql
from pricetide.sources.inputs import read_table
from tests.support import collect_rows, fetch_sql_rows


def assert_quantiles(
    estimates: list[tuple],
    exact: list[tuple],
    quantiles: list[float],
    rank_error: float,
) -> None:
    """Assert that each quantile estimate is within `rank_error` of its target rank.

    Rows are (key, count, three quantiles) in `estimates` and (key, sorted values) in `exact`.
    """
    for (*key, count, low, middle, high), (*exact_key, values) in zip(
        estimates, exact, strict=True
    ):
        assert (key, count) == (exact_key, len(values))
        for estimate, quantile in zip((low, middle, high), quantiles):
            min_rank = max(floor((quantile - rank_error) * count), 1)
            max_rank = min(ceil((quantile + rank_error) * count), count)
            assert (
                values[min_rank - 1] - 1e-7 <= estimate <= values[max_rank - 1] + 1e-7
            )


def test_order_value_quantiles(spark, medium):
    exact = fetch_sql_rows(
        medium,
        f"""SELECT date_trunc('month', order_date)::DATE, list(order_value ORDER BY order_value)
            FROM ({build_reference_sql("order_totals")}) GROUP BY ALL""",
    )
    assert_quantiles(
        collect_rows(orders.approx_order_value_quantiles(spark, medium)),
        exact,
        [0.5, 0.9, 0.99],
        0.005,
    )


def test_multiplier_quantiles(spark, medium):
    exact = fetch_sql_rows(
        medium,
        f"""SELECT date_trunc('hour', publish_ts), product_id, list(multiplier ORDER BY multiplier)
            FROM ({build_reference_sql("model_explode")}) GROUP BY ALL""",
    )
    assert_quantiles(
        collect_rows(models.approx_multiplier_quantiles(spark, medium)),
        exact,
        [0.05, 0.5, 0.95],
        0.01,
    )


def test_buyer_sketches_can_be_built_from_overlapping_batches(spark, warehouse, large):
    lines_df = read_table(spark, large, "order_lines")
    order_sketches.store_buyer_sketches(
        warehouse, lines_df.filter(col("order_quantity") <= 2)
    )
    sketches_df = order_sketches.store_buyer_sketches(
        warehouse, lines_df.filter(col("order_quantity") >= 2)
    ).read()
    exact = fetch_sql_rows(
        large,
        """SELECT product_id, week, count(*), sum(count_if(is_first)) OVER (PARTITION BY product_id ORDER BY week)::INT
           FROM (SELECT *, week = min(week) OVER (PARTITION BY product_id, customer_id) AS is_first
                 FROM (SELECT DISTINCT product_id, customer_id, date_trunc('week', order_date)::DATE AS week
                       FROM order_lines))
           GROUP BY product_id, week""",
    )
    for approx_row, exact_row in zip(
        collect_rows(order_sketches.estimate_weekly_buyers(sketches_df)),
        exact,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[2:], exact_row[2:])
        )
    assert sketches_df.agg(F.max(octet_length("sketch"))).first()[0] < 17_000


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counter_capacity(spark):
    account = when(col("id") % 3 == 0, "walk-in").when(
        col("id").between(30_000, 30_180), "just enough"
    )
    lines_df = spark.range(60_000).select(
        coalesce(account, col("id").cast("string")).alias("customer_id")
    )
    assert collect_rows(order_sketches.find_heavy_hitters(lines_df)) == [
        ("just enough", 120, 60_000),
        ("walk-in", 20_000, 60_000),
    ]
