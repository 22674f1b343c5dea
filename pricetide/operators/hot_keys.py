"""Aggregates and joins that send the few hot keys another way than the many ordinary ones.

Hot keys are found in a small sample of the key column. The sample only picks a key's route: every row
is processed, and either route gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from pricetide.session import get_shuffle_partitions, repartition_by_key

SAMPLE_FRACTION = 0.002
# A key that the probe meets less often than this is too small to hold up a task, whatever its share.
_MIN_HITS = 8


def hot_keys(rows: DataFrame, key: str, probe_share: float = SAMPLE_FRACTION) -> list:
    """The keys that would fill half a shuffle partition or more; so at most two for each partition."""
    most = 2 * get_shuffle_partitions(rows.sparkSession)
    counts = rows.select(key).sample(probe_share, seed=0).rollup(key).count()
    hits = dict(
        counts.filter(col("count") >= _MIN_HITS)
        .orderBy(desc("count"))
        .limit(most + 1)
        .collect()
    )
    total = hits.pop(None, 0)
    return [value for value, count in hits.items() if count >= total / most]


def aggregate_by_key(
    rows: DataFrame,
    key: str,
    fold: Callable[[DataFrame], DataFrame],
    probe_share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """`fold(rows)`, where `fold` is a chain of aggregates that all group by `key`, among others.

    Left alone, Spark shuffles for each aggregate, and a leading `distinct` scatters the rows so that the
    next shuffle is just as large. Ordinary keys are instead shuffled once, by `key`. Hot keys keep
    Spark's own plan, which reduces them inside every task first.
    """
    hot = hot_keys(rows, key, probe_share)
    if not hot:
        return fold(repartition_by_key(rows, key))
    is_hot = col(key).isin(hot)
    ordinary = rows.filter(~is_hot | col(key).isNull())
    return fold(repartition_by_key(ordinary, key)).unionByName(
        fold(rows.filter(is_hot))
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe_share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """An inner, left, semi or anti join with a `lookup` that has at most one row per key.

    The rows of hot keys stay where they are, and their lookup rows, one per hot key, are broadcast.
    Spark's own skew handling goes by compressed bytes, and so overlooks a crowd of equal rows.
    """
    fingerprint = xxhash64(*keys)
    hot = hot_keys(rows.select(fingerprint.alias("key")), "key", probe_share)
    if not hot:
        return rows.join(lookup, list(keys), how)
    is_hot = fingerprint.isin(hot)
    in_place = rows.filter(is_hot).join(
        broadcast(lookup.filter(is_hot)), list(keys), how
    )
    return rows.filter(~is_hot).join(lookup, list(keys), how).unionByName(in_place)
