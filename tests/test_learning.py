"""Evaluate the ML models on holdout orders and on synthetic orders with known effects."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from pricetide.learning.anomalies import rank_anomalous_orders
from pricetide.learning.discounts import estimate_uplift
from pricetide.learning.forecast import forecast_demand
from pricetide.learning.history import filter_lines_before
from pricetide.learning.propensity import (
    predict_churn_risk,
    predict_purchase_propensity,
)
from pricetide.learning.recommendations import recommend
from pricetide.learning.segments import segment_customers
from pricetide.plans.models import explode_by_product
from pricetide.queries import learning
from pricetide.queries.learning import CUTOFF
from pricetide.sources.inputs import read_tables
from tests.support import (
    assert_rows_equal,
    at,
    make_input_df,
    collect_rows,
    fetch_sql_rows,
)

SHOP_TABLES = ("order_lines", "customer_master", "product_catalog")
TRAIN_LINES_SQL = "(SELECT DISTINCT * FROM order_lines WHERE order_date < '2024-06-03')"
HOLDOUT_LINES_SQL = "(SELECT DISTINCT * FROM order_lines WHERE order_date >= '2024-06-03' AND order_date < '2024-07-01')"
KNOWN_KEYS_JOIN_SQL = "SEMI JOIN customer_master USING (customer_id) SEMI JOIN product_catalog USING (product_id)"
PURCHASED_PAIRS_SQL = f"(SELECT DISTINCT customer_id, product_id FROM {TRAIN_LINES_SQL} {KNOWN_KEYS_JOIN_SQL})"

PREDICTIONS = {
    "purchases": lambda lines, customers, _: explode_by_product(
        predict_purchase_propensity(lines, customers, CUTOFF)
    ),
    "lapses": lambda lines, customers, _: predict_churn_risk(lines, customers, CUTOFF),
    "recommendations": lambda lines, customers, products: recommend(
        lines, customers, products, CUTOFF
    ),
    "demand": lambda lines, _, products: forecast_demand(lines, products, CUTOFF),
}


@pytest.mark.parametrize("name", PREDICTIONS)
def test_predictions_are_finite_and_ignore_future_data_duplicates_and_partitioning(
    spark, awkward, name
):
    lines, customers, products = read_tables(spark, awkward, *SHOP_TABLES)
    predictions = collect_rows(PREDICTIONS[name](lines, customers, products))
    assert predictions and all(math.isfinite(row[-1]) for row in predictions)
    train_df = filter_lines_before(lines, CUTOFF)
    assert_rows_equal(
        collect_rows(
            PREDICTIONS[name](
                train_df.union(train_df).repartition(5), customers, products
            )
        ),
        predictions,
    )


@pytest.mark.parametrize("shop", ["medium", "large"])
def test_purchase_propensity_beats_product_base_rate(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    ((missing_count, min_propensity, max_propensity, error_ratio),) = fetch_sql_rows(
        data_dir,
        f"""SELECT 10 * (SELECT count(*) FROM customer_master) - count(*), min(multiplier), max(multiplier),
                   sum((multiplier - bought) ^ 2) / sum((share - bought) ^ 2)
            FROM (SELECT multiplier, coalesce(hit, 0) AS bought, avg(bought) OVER (PARTITION BY product_id) AS share
                  FROM model LEFT JOIN (SELECT DISTINCT customer_id, product_id, 1 AS hit FROM {HOLDOUT_LINES_SQL})
                  USING (customer_id, product_id))""",
        model=learning.campaign_model_train(spark, data_dir),
    )
    assert missing_count == 0 and 0 <= min_propensity <= max_propensity <= 1
    assert error_ratio < 0.88


def test_churn_risk_auc_exceeds_threshold(spark, medium):
    ((auc,),) = fetch_sql_rows(
        medium,
        f"""SELECT (avg(place) FILTER (lapsed) - (count(*) FILTER (lapsed) + 1) / 2) / count(*) FILTER (NOT lapsed)
            FROM (SELECT customer_id NOT IN (SELECT customer_id FROM {HOLDOUT_LINES_SQL}) AS lapsed,
                         rank() OVER (ORDER BY lapse_risk) + (count(*) OVER (PARTITION BY lapse_risk) - 1) / 2 AS place
                  FROM risks)""",
        risks=learning.customer_lapse_prediction(spark, medium),
    )
    assert auc > 0.70


def test_recommendations_beat_popularity_baseline(spark, large):
    ((hits, baseline_hits),) = fetch_sql_rows(
        large,
        f"""WITH baseline AS (
                SELECT customer_id, product_id
                FROM (SELECT DISTINCT customer_id FROM {PURCHASED_PAIRS_SQL})
                JOIN (SELECT product_id, count(*) AS buyers FROM {PURCHASED_PAIRS_SQL} GROUP BY ALL) ON true
                ANTI JOIN {PURCHASED_PAIRS_SQL} USING (customer_id, product_id)
                QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) <= 3)
            SELECT (SELECT count(*) FROM picks SEMI JOIN {HOLDOUT_LINES_SQL} USING (customer_id, product_id)) AS hits,
                   (SELECT count(*) FROM baseline SEMI JOIN {HOLDOUT_LINES_SQL} USING (customer_id, product_id)) AS usual""",
        picks=learning.product_recommendations(spark, large),
    )
    assert hits > baseline_hits


def test_recommends_rare_copurchased_product_in_large_catalog(spark):
    rng = random.Random(3)
    product_ids = [f"{i:03d}" for i in range(300)]
    baskets = {f"c{i}": rng.sample(product_ids[:298], 10) for i in range(1_500)}
    baskets |= {f"pair{i}": ["298", "299"] for i in range(30)} | {"new": ["298"]}
    lines = [
        ("1", customer, product, 1.0, 1, at("2024-05-01"))
        for customer in baskets
        for product in baskets[customer]
    ]
    customers = make_input_df(
        spark,
        "customer_master",
        [(customer, "", None, at("2024-01-01"), 1) for customer in baskets],
    )
    products = make_input_df(
        spark, "product_catalog", [(product, "", 1.0) for product in product_ids]
    )
    recommendations = recommend(
        make_input_df(spark, "order_lines", lines), customers, products, CUTOFF
    )
    assert collect_rows(
        recommendations.filter("customer_id = 'new' AND pick = 1"), "product_id"
    ) == [("299",)]


def test_recommends_unpurchased_products_to_every_buyer(spark, awkward):
    catalog = {
        product
        for (product,) in fetch_sql_rows(
            awkward, "SELECT product_id FROM product_catalog"
        )
    }
    unpurchased = defaultdict(catalog.copy)
    for customer, product in fetch_sql_rows(awkward, f"FROM {PURCHASED_PAIRS_SQL}"):
        unpurchased[customer].remove(product)
    recommendations = collect_rows(
        recommend(*read_tables(spark, awkward, *SHOP_TABLES), CUTOFF)
    )
    assert {row[0] for row in recommendations} <= set(unpurchased)
    for customer, candidates in unpurchased.items():
        customer_rows = [row for row in recommendations if row[0] == customer]
        assert [row[1] for row in customer_rows] == [1, 2, 3][: len(candidates)]
        assert len({row[2] for row in customer_rows} & candidates) == len(customer_rows)
        assert customer_rows == sorted(customer_rows, key=lambda row: -row[3])


def test_year_old_sales_affect_forecast_level_and_weekly_seasonality(spark):
    saturday_lines = [("1", "1", "00", 1.0, 1_000_000, at("2023-06-03"))]
    products = make_input_df(spark, "product_catalog", [("00", "Soap", 1.0)])
    forecast = collect_rows(
        forecast_demand(
            make_input_df(spark, "order_lines", saturday_lines),
            products,
            CUTOFF,
            days=7,
        )
    )
    assert (
        forecast[5][1] == date(2024, 6, 8)
        and forecast[5][2] > 1_000 * forecast[0][2] > 0
    )


def test_forecast_beats_trailing_four_week_mean(spark, medium):
    ((num_days, error_ratio),) = fetch_sql_rows(
        medium,
        f"""SELECT count(DISTINCT forecast_day),
                   sum(abs(units - coalesce(sold, 0))) / sum(abs(coalesce(mean, 0) - coalesce(sold, 0)))
            FROM forecast
            LEFT JOIN (SELECT product_id, order_date::DATE AS forecast_day, sum(order_quantity) AS sold
                       FROM {HOLDOUT_LINES_SQL} GROUP BY ALL) USING (product_id, forecast_day)
            LEFT JOIN (SELECT product_id, sum(order_quantity) / 28 AS mean
                       FROM {TRAIN_LINES_SQL} WHERE order_date >= '2024-05-06' GROUP BY ALL) USING (product_id)""",
        forecast=learning.daily_demand_forecast(spark, medium),
    )
    assert num_days == 28 and error_ratio < 0.9


@pytest.mark.parametrize("shop", ["awkward", "medium"])
def test_segment_distances_match_sql_and_beat_single_cluster_baseline(
    spark, request, shop
):
    data_dir = request.getfixturevalue(shop)
    segments = learning.customer_segments(spark, data_dir)
    expected = fetch_sql_rows(
        data_dir,
        f"""WITH counts AS (SELECT customer_id, product_id, count(*) AS n
                            FROM (SELECT DISTINCT * FROM order_lines) {KNOWN_KEYS_JOIN_SQL} GROUP BY ALL),
            profiles AS (SELECT customer_id, segment, coalesce(n, 0) / total AS share,
                                avg(share) OVER (PARTITION BY segment, product_id) AS centre,
                                avg(share) OVER (PARTITION BY product_id) AS overall
                         FROM (SELECT customer_id, sum(n) AS total FROM counts GROUP BY ALL)
                         LEFT JOIN segments USING (customer_id)
                         JOIN product_catalog ON true LEFT JOIN counts USING (customer_id, product_id))
            SELECT customer_id, segment, sum((share - centre) ^ 2), sum((share - overall) ^ 2)
            FROM profiles GROUP BY ALL""",
        segments=segments,
    )
    assert_rows_equal(collect_rows(segments), [row[:3] for row in expected])
    assert {row[1] for row in expected} == set(range(6))
    assert sum(row[2] for row in expected) < 0.9 * sum(row[3] for row in expected)
    repartitioned = [
        df.repartition(5) for df in read_tables(spark, data_dir, *SHOP_TABLES)
    ]
    assert_rows_equal(
        collect_rows(segment_customers(*repartitioned)), collect_rows(segments)
    )


def make_synthetic_shop(spark, lines: list[tuple]):
    """Build order line, customer and product DataFrames from `lines`, with every list price set to 100."""
    customers = [
        (customer, "Name", None, at("2024-01-01"), 50)
        for customer in {line[1] for line in lines}
    ]
    products = [(product, "Name", 100.0) for product in {line[2] for line in lines}]
    return [
        make_input_df(spark, name, rows)
        for name, rows in zip(SHOP_TABLES, (lines, customers, products))
    ]


@pytest.mark.parametrize("kinds", [1, 4, 6])
def test_few_distinct_profiles_get_separate_segments(spark, kinds):
    product_ids = [0] * 200 + list(range(kinds))
    lines = [
        (str(n), str(n), f"{product_id:02d}", 1.0, 1, at("2024-02-01"))
        for n, product_id in enumerate(product_ids)
    ]
    segments = collect_rows(segment_customers(*make_synthetic_shop(spark, lines)))
    assert len({segment for _, segment, _ in segments}) == kinds
    assert all(distance < 1e-12 for _, _, distance in segments)


def test_uplift_identifies_responders_despite_confounded_discounts(spark):
    rng = random.Random(2)
    lines = []
    for customer in range(40):
        # Customers with odd IDs buy more and get larger discounts, but only those with even IDs respond to discounts.
        base, slope, discounts = (
            (20, 0, [30, 40, 50]) if customer % 2 else (3, 10, [0, 10, 20, 30])
        )
        for i, discount in enumerate(rng.choices(discounts, k=60)):
            quantity = base + slope * discount // 100 + rng.choice([0, 0, 0, 0, 1, -1])
            lines.append(
                (
                    f"{customer}-{i}",
                    str(customer),
                    "00",
                    100.0 - discount,
                    quantity,
                    at("2024-02-01"),
                )
            )
    orders, customers, _ = make_synthetic_shop(spark, lines)
    prices = [
        (1, date(2024, 1, 1), "00", "Name", "100"),
        (2, date(2024, 3, 1), "00", "Name", "10"),
    ]
    uplift = estimate_uplift(
        orders, customers, make_input_df(spark, "product_feed", prices)
    )
    estimates = collect_rows(uplift, "customer_id", "uplift_units", "multiplier")
    assert len(estimates) == 40
    for customer, units, multiplier in estimates:
        assert units == pytest.approx(0 if int(customer) % 2 else 5, abs=1.5)
        assert 0 <= multiplier <= 1


def test_injected_anomalies_rank_above_routine_bulk_orders(spark):
    noon = at("2024-02-01 12:00")
    normal_lines = [
        (
            f"usual {n}",
            str(n % 30),
            "00",
            100.0 - n % 9,
            1 + n % 2,
            noon + timedelta(n % 50),
        )
        for n in range(900)
    ]
    bulk_lines = [(f"bulk {n}", "reseller", "00", 95.0, 500, noon) for n in range(12)]
    anomalies = [
        ("price", "1", "00", 1000.0, 1, noon),
        ("quantity", "2", "00", 95.0, 500, noon),
        ("timing", "3", "00", 95.0, 2, at("2024-02-01 03:00")),
    ]
    ranked = rank_anomalous_orders(
        *make_synthetic_shop(spark, normal_lines + bulk_lines + anomalies * 300)
    )
    assert collect_rows(ranked, "review_rank") == [(rank,) for rank in range(1, 916)]
    top_ranked = ranked.filter("review_rank <= 3")
    assert collect_rows(top_ranked, "order_id", "main_reason") == [
        (line[0], line[0]) for line in anomalies
    ]


def test_edge_case_values_produce_finite_scores(spark, awkward):
    anomalies = collect_rows(
        learning.order_anomalies(spark, awkward), "order_id", "score"
    )
    assert [row[:1] for row in anomalies] == fetch_sql_rows(
        awkward, "SELECT DISTINCT order_id FROM order_lines"
    )
    assert all(math.isfinite(score) for _, score in anomalies)
    multipliers = collect_rows(learning.campaign_uplift(spark, awkward), "multiplier")
    assert multipliers and all(0 <= multiplier <= 1 for (multiplier,) in multipliers)


def test_anomaly_frequencies_use_exact_counts_of_distinct_lines(spark):
    normal_lines = [
        (str(i), "usual", "00", 1.0, 1, at("2024-05-01")) for i in range(3_000)
    ]
    lines = make_input_df(
        spark,
        "order_lines",
        [
            *normal_lines,
            *normal_lines[:500],
            ("odd", "odd", "00", 10.0, 1, at("2024-05-01")),
        ],
    )
    ranked = rank_anomalous_orders(
        lines,
        make_input_df(spark, "customer_master", []),
        make_input_df(spark, "product_catalog", []),
    )
    assert_rows_equal(
        collect_rows(ranked.filter("review_rank = 1"), "order_id", "price_bits"),
        [("odd", math.log2(3_000.5 / 0.5))],
    )


def test_segmentation_warns_only_when_not_converged(spark, medium, caplog):
    tables = read_tables(spark, medium, *SHOP_TABLES)
    segment_customers(*tables)
    assert "still moving" not in caplog.text
    segment_customers(*tables, max_iterations=2)
    assert "still moving" in caplog.text
