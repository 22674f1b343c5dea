"""Identity resolution: cluster accounts that have shared an email address."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, translate, trim

from pricetide.operators.components import component_roots
from pricetide.operators.groups import with_group_min, with_group_size
from pricetide.plans.feeds import CUSTOMER_FEED, get_valid_records
from pricetide.sources.scratch import stage


def identity_clusters(
    customers_df: DataFrame, customer_feed_df: DataFrame
) -> DataFrame:
    """Return every account with the minimum id and the size of its connected component.

    Emails are compared ignoring surrounding spaces and ASCII case. Each account is linked only to the minimum
    id with the same email, so a placeholder shared by millions yields a star graph rather than all pairs.
    """
    columns = ["customer_id", "customer_email"]
    records_df = customers_df.select(columns).unionByName(
        get_valid_records(CUSTOMER_FEED, customer_feed_df).select(columns)
    )
    normalized_email = translate(
        trim("customer_email"), ascii_uppercase, ascii_lowercase
    )
    emails_df = stage(
        records_df.select("customer_id", normalized_email.alias("address")).distinct()
    )

    edges_df = with_group_min(
        emails_df.filter(col("address") != ""), "address", "customer_id", "least_holder"
    )
    roots_df = component_roots(
        edges_df, "customer_id", "least_holder"
    ).withColumnRenamed("node", "customer_id")
    accounts_df = (
        emails_df.select("customer_id")
        .distinct()
        .join(roots_df, "customer_id", "left")
        .select("customer_id", coalesce("root", "customer_id").alias("cluster_id"))
    )
    return with_group_size(accounts_df, "cluster_id", "customer_id", "cluster_size")
