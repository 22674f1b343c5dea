"""Cross join rows with a small table, such as the catalog or the campaign's ticks."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from pricetide.session import get_shuffle_partitions

PAGE_ENTRIES = 4_096
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def fan_out(
    df: DataFrame, entries: DataFrame, page_size: int = PAGE_ENTRIES
) -> DataFrame:
    """Cross join `df` with `entries`, which should have only a few small columns.

    If the entries fit in one page, they are inlined in the plan as a literal and `df` is not shuffled.
    Otherwise they are split into pages, which are equi-joined to `df`.
    """
    head = (
        entries.select(to_json(struct(*entries.columns), _LOSSLESS_TIMESTAMP_OPTIONS))
        .limit(page_size + 1)
        .collect()
    )
    if len(head) <= page_size:
        page = lit(f"[{','.join(row[0] for row in head)}]")
        return df.select(
            "*",
            inline(
                from_json(page, ArrayType(entries.schema), _LOSSLESS_TIMESTAMP_OPTIONS)
            ),
        )
    paged_df = _join_pages(df, entries, ceil(entries.count() / page_size))
    return paged_df.select(*df.columns, inline("_entries"))


def _join_pages(df: DataFrame, entries: DataFrame, num_pages: int) -> DataFrame:
    """Join every row to every page, salting the join key to spread rows across tasks even with few pages."""
    num_salts = get_shuffle_partitions(df.sparkSession)
    pages_df = (
        entries.groupBy(pmod(xxhash64(*entries.columns), lit(num_pages)).alias("_page"))
        .agg(collect_list(struct(*entries.columns)).alias("_entries"))
        .withColumn("_lane", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    salt = pmod(xxhash64(to_json(struct(*df.columns))), lit(num_salts))
    salted_df = df.withColumn("_lane", salt).withColumn(
        "_page", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    return salted_df.join(pages_df.hint("shuffle_hash"), ["_page", "_lane"])
