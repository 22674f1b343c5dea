"""Compare the operators with brute-force results on skewed data where one key has about half the rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    sort_array,
    timestamp_seconds,
    unix_seconds,
    when,
)

from pricetide.operators import ordered, sampling
from pricetide.operators.components import component_roots
from pricetide.operators.fan_out import fan_out
from pricetide.operators.groups import with_group_min, with_group_size
from pricetide.operators.hot_keys import aggregate_by_key, hot_keys, lookup_join
from pricetide.operators.item_sets import cooccurrence_weights
from pricetide.operators.latest import latest_per_key
from pricetide.operators.membership import probably_among, surely_not_among
from pricetide.operators.sessions import merge_spans
from pricetide.sources.local import create_local_dataframe
from tests.support import assert_rows_equal, at, get_physical_plan, collect_rows


def _generate_skewed_events() -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["a", "b", "c", "", "é", "zz", "hou"]
    # Keep non-null values sparse so they must be forward-filled across several range partitions.
    return [
        (rng.choice(keys), time, time if rng.random() < 0.06 else None)
        for time in rng.sample(range(900), 300)
    ]


EVENTS = _generate_skewed_events()


@pytest.fixture
def events(spark):
    return create_local_dataframe(
        spark, EVENTS, "key string, time bigint, value bigint"
    )


def last_value_before(key: str, cutoff: int) -> int | None:
    return max(
        (
            value
            for event_key, time, value in EVENTS
            if event_key == key and time < cutoff and value is not None
        ),
        default=None,
    )


@pytest.mark.parametrize("slices", [None, 23])
def test_row_number_and_exclusive_prefix_sum(events, slices):
    times = sorted((time for _, time, _ in EVENTS), reverse=True)
    order_by = [desc("time")]
    assert_rows_equal(
        collect_rows(
            ordered.with_row_number(events, order_by, "n", slices), "n", "time"
        ),
        enumerate(times),
    )
    totals = ordered.with_exclusive_prefix_sum(
        events, order_by, "time", "total", slices
    )
    assert_rows_equal(
        collect_rows(totals, "time", "total"), zip(times, accumulate(times, initial=0))
    )


@pytest.mark.parametrize("slices", [None, 23])
def test_previous_values_carry_across_partitions_but_not_keys(events, slices):
    result = ordered.with_previous(
        events, ["key"], ["time"], col("value"), "previous", slices
    )
    assert_rows_equal(
        collect_rows(result),
        [
            (key, time, value, last_value_before(key, time))
            for key, time, value in EVENTS
        ],
    )


@pytest.mark.parametrize("slices", [None, 23])
def test_as_of_join_includes_equal_times_and_preserves_duplicates(
    spark, events, slices
):
    left_rows = (
        [(key, time) for key, time, _ in EVENTS]
        + [("hot", 500)] * 50
        + [("absent", 500)]
    )
    left_df = create_local_dataframe(spark, left_rows, "key string, asked bigint")
    result = ordered.as_of_join(
        left_df, events.dropna(), ["key"], col("asked"), col("time"), slices
    )
    expected = [
        (key, time, last_value_before(key, time + 1)) for key, time in left_rows
    ]
    assert_rows_equal(collect_rows(result, "key", "asked", "value"), expected)


def test_group_minimum_and_size(events):
    sizes = Counter(key for key, _, _ in EVENTS)
    min_times = {
        key: min(time for event_key, time, _ in EVENTS if event_key == key)
        for key in sizes
    }
    result = with_group_size(
        with_group_min(events, "key", "time", "least"), "key", "time", "size"
    )
    assert_rows_equal(
        collect_rows(result),
        [(*event, min_times[event[0]], sizes[event[0]]) for event in EVENTS],
    )


def test_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(spark):
    versions = [
        ("a", None, "stored"),
        ("a", 2, None),
        ("a", 1, "old"),
        ("b", None, "stored"),
    ]
    df = create_local_dataframe(spark, versions, "key string, day int, text string")
    assert collect_rows(latest_per_key(df, ["key"], ["day"])) == [
        ("a", 2, None),
        ("b", None, "stored"),
    ]


def distinct_times(rows):
    return (
        rows.distinct()
        .groupBy("key")
        .agg(F.count("*").alias("rows"), F.sum("time").alias("total"))
    )


@pytest.mark.parametrize("probe_share", [0.0, 1.0])
def test_aggregate_by_key_matches_with_and_without_hot_key_detection(
    spark, events, probe_share
):
    df = events.union(events).union(
        create_local_dataframe(
            spark, [(None, 1, 1)], "key string, time bigint, value bigint"
        )
    )
    assert hot_keys(events, "key", probe_share) == (["hot"] if probe_share else [])
    assert collect_rows(
        aggregate_by_key(df, "key", distinct_times, probe_share)
    ) == collect_rows(distinct_times(df))


def test_detects_hot_key_and_shuffles_unskewed_data_once(spark):
    df = spark.range(90_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000), "id"
    )
    df = df.toDF("key", "time")
    assert hot_keys(df, "key") == [-1]
    assert (
        get_physical_plan(
            aggregate_by_key(df.filter("key >= 0"), "key", distinct_times)
        ).count("hashpartitioning")
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("listed", [["hot", "a"], ["b"]])
def test_lookup_join_matches_plain_join_with_and_without_hot_key_in_lookup(
    spark, events, how, listed
):
    lookup_df = create_local_dataframe(
        spark, [(key, key.upper()) for key in listed], "key string, name string"
    )
    joined_df = lookup_join(events, lookup_df, ["key"], how, probe_share=1.0)
    assert collect_rows(joined_df) == collect_rows(events.join(lookup_df, "key", how))


@pytest.mark.parametrize("page_entries", [100, 2])
def test_fan_out_preserves_values_with_single_or_multiple_pages(
    spark, events, page_entries
):
    values = [
        ('q"\\', 0.1),
        ("", math.nan),
        (None, -math.inf),
        ("é", None),
        ("é", None),
        ("07", 5e-324),
    ]
    entries = [
        (text, number, at("2024-03-10 05:30:00.000001")) for text, number in values
    ]
    entries_df = create_local_dataframe(
        spark, entries, "text string, number double, since timestamp"
    )
    result = fan_out(events, entries_df, page_entries)
    assert_rows_equal(
        collect_rows(result),
        [event + entry for event, entry in product(EVENTS, entries)],
    )
    assert ("Exchange" in get_physical_plan(result)) == (page_entries < len(entries))


def test_cooccurrence_weights_span_item_blocks(spark):
    rng = random.Random(4)
    items = [0, 1, 31, 32, 63, 64, 5_000, 2**40]
    item_sets = [
        (rng.sample(items, rng.randint(0, 6)), rng.randint(1, 9)) for _ in range(60)
    ]
    expected = Counter()
    for members, weight in item_sets:
        expected.update(dict.fromkeys(product(members, members), weight))
    result = cooccurrence_weights(
        create_local_dataframe(spark, item_sets, "members array<bigint>, n bigint"),
        "members",
        col("n"),
    )
    assert_rows_equal(
        collect_rows(result), [(*pair, weight) for pair, weight in expected.items()]
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 700)],
        (1_000, 1_000),
        (900, 500),
    ]
    roots = component_roots(
        create_local_dataframe(spark, edges, "one int, other int"), "one", "other"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in [*range(501, 700), 900]
    ]
    assert collect_rows(roots) == expected


def test_batch_and_incremental_sessionization_match(events):
    expected = []
    for key, time in sorted(event[:2] for event in EVENTS):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= 10:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))

    event_ts = timestamp_seconds("time")
    spans = events.select(
        "key",
        event_ts.alias("first_ts"),
        event_ts.alias("last_ts"),
        lit(1).cast("bigint").alias("n"),
    )
    in_first_batch = unix_seconds("first_ts") % 3 > 0
    partially_merged_df = merge_spans(
        spans.filter(in_first_batch), "key", 10, ["n"]
    ).unionByName(spans.filter(~in_first_batch))
    for df in (spans, partially_merged_df):
        merged_df = merge_spans(df, "key", 10, ["n"])
        assert (
            collect_rows(
                merged_df.select(
                    "key", unix_seconds("first_ts"), unix_seconds("last_ts"), "n"
                )
            )
            == expected
        )


def test_ordered_sample_fallback_matches_fast_path(spark):
    df = spark.range(1_019)
    expected = collect_rows(
        sampling.sample_in_order(df, "id", 20, "salt", "slot"), "slot", "id"
    )
    assert [slot for slot, _ in expected] == list(range(50))
    assert (
        collect_rows(
            sampling.sample_in_order(df, "id", 20, "salt", "slot", margin=-5.0),
            "slot",
            "id",
        )
        == expected
    )


def test_sample_positions_is_uniform_over_combinations(spark):
    samples_df = spark.range(10_000).select(
        sort_array(sampling.sample_positions(lit(3), 5, "salt", "id"))
    )
    counts = Counter(tuple(row[0]) for row in samples_df.collect())
    assert set(counts) == set(combinations(range(5), 3))
    assert all(abs(count - 1_000) < 150 for count in counts.values())


@pytest.mark.parametrize(
    ("words", "most_others"), [(1 << 22, 0), (64, 200), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_others):
    keys_df = spark.range(0, 10_000, 50)
    matches = set(
        collect_rows(probably_among(spark.range(10_000), keys_df, "id", words))
    )
    assert matches >= set(collect_rows(keys_df)) and len(matches) - 200 <= most_others


def test_bloom_filter_split_is_disjoint_and_complete(spark):
    df = create_local_dataframe(
        spark, [(None,), (1,), *((key,) for key in range(2_000))], "id long"
    )
    splits = [
        filter_fn(df, spark.range(0, 2_000, 10), "id", 16)
        for filter_fn in (probably_among, surely_not_among)
    ]
    assert (
        collect_rows(splits[0].union(splits[1])) == collect_rows(df)
        and splits[1].count() > 1_000
    )
