"""Tests for identity clusters and lookalike scores against pure Python reference implementations."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pricetide.plans.lookalikes import compute_lookalike_scores
from pricetide.queries.customers import customer_identity_clusters
from pricetide.queries.reference_sql import build_reference_sql
from pricetide.sources.inputs import read_tables
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows


@pytest.mark.parametrize("shop", ["awkward", "medium"])
def test_identity_clusters(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    account_emails = fetch_sql_rows(
        data_dir,
        f"""SELECT customer_id, customer_email FROM customer_master
            UNION SELECT customer_id, customer_email FROM ({build_reference_sql("customers_load")})""",
    )
    clusters = {account: {account} for account, _ in account_emails}
    first_account_by_email = {}
    for account, email in account_emails:
        if normalized_email := (email or "").strip(" ").encode().lower():
            merged = (
                clusters[account]
                | clusters[first_account_by_email.setdefault(normalized_email, account)]
            )
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (account, min(members), len(members)) for account, members in clusters.items()
    ]
    assert_rows_equal(
        collect_rows(customer_identity_clusters(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("shop", "max_products"), [("small", 1_024), ("awkward", 1_024), ("awkward", 2)]
)
def test_matrix_and_join_lookalike_scores_match_personalized_pagerank(
    spark, request, shop, max_products
):
    data_dir = request.getfixturevalue(shop)
    adjacency = defaultdict(list)
    for customer, product in fetch_sql_rows(
        data_dir, "SELECT DISTINCT customer_id, product_id FROM order_lines"
    ):
        adjacency["customer", customer].append(("product", product))
        adjacency["product", product].append(("customer", customer))
    high_seed_customers = fetch_sql_rows(
        data_dir, "SELECT 'customer', customer_id FROM customer_master WHERE seed > 100"
    )
    audience = set(high_seed_customers) & set(adjacency)
    scores = restart = {node: (node in audience) / len(audience) for node in adjacency}
    for _ in range(20):
        scores = {
            node: 0.15 * restart[node]
            + 0.85
            * sum(scores[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors)
            for node, neighbors in adjacency.items()
        }

    inputs = read_tables(spark, data_dir, "order_lines", "customer_master")
    assert collect_rows(
        compute_lookalike_scores(*inputs, max_products=max_products)
    ) == [
        (node_id, (node_type, node_id) in audience, pytest.approx(score, rel=1e-9))
        for (node_type, node_id), score in sorted(scores.items())
        if node_type == "customer"
    ]
