"""Test that sampling is uniform and deterministic given the IDs and the salt."""

from __future__ import annotations

from collections import Counter
from math import sqrt
from statistics import correlation, mean

import pytest
from pyspark.sql.functions import col, format_string

from pricetide.plans import experiments
from pricetide.sources.inputs import read_table
from tests.support import at, collect_rows


@pytest.fixture
def customers(spark, medium):
    return read_table(spark, medium, "customer_master")


@pytest.fixture
def products(spark, medium):
    return read_table(spark, medium, "product_catalog")


def test_customer_sample_is_uniform_and_deterministic(customers):
    population = collect_rows(customers)
    sample = collect_rows(experiments.draw_customer_sample(customers))
    assert len(set(sample)) == 500
    quartile_counts = Counter(
        population.index(row) * 4 // len(population) for row in sample
    )
    assert all(80 <= quartile_counts[quartile] <= 170 for quartile in range(4))
    assert (
        collect_rows(experiments.draw_customer_sample(customers.repartition(7)))
        == sample
    )
    assert (
        collect_rows(experiments.draw_customer_sample(customers, salt="another"))
        != sample
    )
    assert (
        collect_rows(
            experiments.draw_customer_sample(customers, size=len(population) + 1)
        )
        == population
    )


def test_baskets_are_uniform_and_independent_of_other_customers(customers, products):
    customer_ids_df = customers.select("customer_id")
    num_customers = customers.count()
    prices = collect_rows(products.drop("product_name"))
    baskets = collect_rows(
        experiments.generate_random_baskets(customer_ids_df, products)
    )
    sizes = Counter(customer for customer, *_ in set(baskets))
    assert all(
        size == sizes[customer] and (product, price) in prices
        for customer, product, size, price in baskets
    )

    size_counts = Counter(sizes.values()) | Counter({0: num_customers - len(sizes)})
    assert all(
        abs(size_counts[size] - num_customers / 10) < 5 * sqrt(num_customers * 0.09)
        for size in range(10)
    )
    product_counts = Counter(product for _, product, *_ in baskets)
    probability = 4.5 / len(prices)
    assert all(
        abs(product_counts[product] - num_customers * probability)
        < 5 * sqrt(num_customers * probability * (1 - probability))
        for product, _ in prices
    )

    subset_baskets = experiments.generate_random_baskets(
        customer_ids_df.filter(col("customer_id") < "000100"), products.repartition(3)
    )
    assert collect_rows(subset_baskets) == [row for row in baskets if row[0] < "000100"]


def test_basket_size_is_capped_at_catalog_size(customers, products):
    baskets = experiments.generate_random_baskets(
        customers, products.filter(col("product_id") < "02")
    )
    assert collect_rows(baskets.select("basket_size").distinct()) == [(1,), (2,)]


def test_slots_are_assigned_randomly_and_roll_over_into_later_days(spark):
    customers = spark.range(40_019).select(
        format_string("%06d", "id").alias("customer_id")
    )
    slots = collect_rows(experiments.assign_order_slots(customers))
    assert [order_id for order_id, _, _ in slots] == [
        f"{slot:09d}" for slot in range(2_000)
    ]
    assert (slots[0][1], slots[900][1]) == (
        at("2025-05-01 09:00"),
        at("2025-05-02 00:00"),
    )
    customer_ids = [int(customer) for _, _, customer in slots]
    assert len(set(customer_ids)) == 2_000
    assert abs(correlation(range(2_000), customer_ids)) < 5 / sqrt(2_000)
    assert abs(mean(customer_ids) - 20_000) < 1.5 * 40_000 / sqrt(2_000)
    assert (
        collect_rows(experiments.assign_order_slots(customers.repartition(7))) == slots
    )


def test_trial_orders_fill_slots_with_distinct_products_at_list_price(
    customers, products
):
    lines = experiments.generate_trial_orders(customers, products)
    slots = collect_rows(experiments.assign_order_slots(customers))
    assert set(collect_rows(lines, "order_id", "order_date", "customer_id")) < set(
        slots
    )
    assert set(collect_rows(lines, "product_id", "product_price")) <= set(
        collect_rows(products, "product_id", "product_price")
    )
    assert len(set(collect_rows(lines, "order_id", "product_id"))) == lines.count()
    assert set(collect_rows(lines, "order_quantity")) == {(1,), (2,), (3,), (4,), (5,)}
