"""Test that results hold on dataset variants that exercise different code paths than the sample data."""

from __future__ import annotations

from pathlib import Path

import pytest

from pricetide.queries.by_name import discover_queries
from pricetide.queries.reference_sql import build_reference_sql
from pricetide.sources.inputs import SCHEMAS
from tests.support import connect_duckdb, collect_rows

# Each variant overrides some tables of the smallest sample dataset with synthetic rows.
DATASET_VARIANTS = {
    "long_catalog": {
        "product_catalog": """
            SELECT printf('%02d', n) AS product_id, 'Name' AS product_name,
                   CASE n WHEN 1 THEN 'inf' WHEN 2 THEN 'nan' ELSE n / 7 END AS product_price
            FROM range(4500) AS numbers(n)""",
        "order_lines": """
            FROM order_lines UNION ALL
            SELECT * REPLACE (printf('%02d', hash(order_id, product_id) % 5000) AS product_id) FROM order_lines""",
        "campaign_ticks": "SELECT DISTINCT ON (day_factor) * FROM campaign_ticks ORDER BY tick_id DESC",
    },
    "many_ticks": {
        "campaign_ticks": """
            SELECT n AS tick_id, TIMESTAMPTZ '2024-07-15 19:00' + to_seconds(7 * n) AS tick_ts,
                   if(n % 100 = 0, 10, 1 + n % 5) AS day_factor
            FROM range(4500) AS numbers(n)""",
    },
    "hot_keys": {
        "order_lines": """
            FROM order_lines UNION ALL
            SELECT '000000077', '000000', '03', if(n % 2 = 0, 9.5, n / 8), 1, TIMESTAMPTZ '2024-06-10 10:00'
            FROM range(30000) AS numbers(n)""",
        "order_feed": """
            FROM order_feed UNION ALL
            SELECT -1, DATE '2024-07-03', '000000077,000000,03,1.01,1,2024-06-11T10:00:00Z'""",
    },
}


@pytest.fixture(scope="module")
def shops(small, tmp_path_factory) -> dict[str, str]:
    data_dirs = {
        variant: str(tmp_path_factory.mktemp(variant)) for variant in DATASET_VARIANTS
    }
    connection = connect_duckdb(small)
    for variant, overrides in DATASET_VARIANTS.items():
        for table in SCHEMAS:
            relation = connection.sql(overrides.get(table, f"FROM {table}"))
            relation.write_parquet(str(Path(data_dirs[variant], f"{table}.parquet")))
    return data_dirs


def test_segmentation_and_recommendations_handle_large_catalog(spark, shops):
    segments = discover_queries()["customer_segments"](spark, shops["long_catalog"])
    assert set(collect_rows(segments, "segment")) == {
        (segment,) for segment in range(6)
    }
    recommendations = discover_queries()["product_recommendations"](
        spark, shops["long_catalog"]
    )
    assert set(
        collect_rows(recommendations.groupBy("customer_id").count(), "count")
    ) == {(3,)}
