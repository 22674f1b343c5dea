"""Filters that select the order history available for model training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetide.functions.utc import day_start

HORIZON_DAYS = 28


def filter_lines_before(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return the order lines placed before the start of the cutoff date in UTC."""
    return lines.filter(col("order_date") < day_start(cutoff))


def filter_known_customers(
    customer_aggregates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Drop unknown customers. Call after aggregating lines per customer to avoid hot keys in the join."""
    return customer_aggregates.join(customers, "customer_id", "left_semi")
