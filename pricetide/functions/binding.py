"""Helpers for reusing an expensive expression without re-evaluating it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return transform(array(value), func)[0]


def with_columns_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can read without recomputing them.

    Predicate pushdown through a projection inlines the projected expression at every reference.
    Spark cannot push such a filter below a generator, and this one yields exactly one row per input row.
    """
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )
