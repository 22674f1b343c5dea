"""Substring deduplication of a corpus using suffix automata built from reference shards.

Text is streamed through a shard's automaton, and maximal spans that match an earlier occurrence for at least
one full window are removed. Streaming all text through every shard would be quadratic in the corpus size, so
two steps first narrow down the comparisons:

1. Winnowing. Identical windows have the same minimum n-gram hash. A window whose minimum hash occurs only
   once in the corpus is unique, which filters out most text. The rest is split into short passages.
2. Routing. A passage is sent to the shards that hold an earlier passage with one of its window hashes. Each
   occurrence links to a nearby predecessor rather than the first occurrence, so a passage with millions of
   copies does not skew the shards.

Text is never removed on a hash match alone: the automata compare the actual words. A duplicate can be missed
only when two different windows have a 64-bit hash collision.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from pricetide.llm.batches import (
    position_weights,
    iter_rows,
    ngram_hashes,
    slice_batches,
    use_small_batches,
    with_computed_columns,
    word_hashes,
)
from pricetide.llm.corpus import deduplicate_by_id
from pricetide.llm.suffix_automaton import Automaton, build_automaton, repeated_spans
from pricetide.session import repartition_by_key
from pricetide.sources.scratch import stage, stepwise

WINDOW_WORDS = 20
# An automaton uses about 500 bytes per word in task memory, and 40 when serialized.
SHARD_WORDS = 100_000
MAX_BROADCAST_WORDS = 2_000_000
_PASSAGE_WINDOWS = 256
_ROWS_PER_BATCH = 4096

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SPANS_SCHEMA = "doc_id long, start long, end long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_true_runs(flags: np.ndarray) -> list[list[int]]:
    """Return the maximal [start, end) runs of true flags."""
    return (
        np.flatnonzero(np.diff(flags, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _coverage_mask(length: int, spans: pa.ListScalar) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by any (start, end) span."""
    if not spans.is_valid:
        return np.zeros(length, bool)
    starts, ends = (
        np.bincount(bounds.to_numpy(), minlength=length + 1)
        for bounds in spans.values.flatten()
    )
    return np.cumsum(starts - ends)[:length] > 0


def _as_batches(rows: Iterator[tuple], *column_names: str) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], list(column_names)
        )


def _unique_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return, per `doc_id`, the spans of window start positions proven `unique` by their minimum hash."""
    ngram_size = max(2 * window // 5, 1)

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = position_weights(ngram_size)
        for batch in slice_batches(batches):
            doc_hashes = [
                ngram_hashes(word_hashes(text), weights)
                for text in batch["text"].to_pylist()
            ]
            minima = [
                _sliding_minimum(hashes, window - ngram_size + 1)
                for hashes in doc_hashes
            ]
            sizes = np.array([len(hashes) for hashes in minima])
            minima, leading_hashes = np.concatenate(minima), np.concatenate(
                [hashes[:size] for hashes, size in zip(doc_hashes, sizes)]
            )
            positions = np.arange(len(minima)) - np.repeat(
                np.cumsum(sizes) - sizes, sizes
            )
            # Group consecutive windows whose minimum comes from the same n-gram occurrence, not just an equal hash.
            group_starts = np.flatnonzero(
                (positions == 0)
                | (minima != np.roll(minima, 1))
                | np.roll(minima == leading_hashes, 1)
            )
            yield pa.record_batch(
                {
                    "anchor": minima[group_starts],
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes)[
                        group_starts
                    ],
                    "span": positions[group_starts] << 32
                    | np.diff(group_starts, append=len(minima)),
                }
            )

    start = shiftright("span", 32)
    length = col("span").bitwiseAND(0xFFFFFFFF)
    return (
        docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
        .dropna()
        .mapInArrow(compute_anchors, "anchor long, doc_id long, span long")
        .groupBy("anchor")
        .agg(
            count("*").alias("count"),
            F.min("doc_id").alias("doc_id"),
            F.min("span").alias("span"),
        )
        .filter("count = 1")
        .groupBy("doc_id")
        .agg(
            collect_list(
                struct(start.alias("start"), (start + length).alias("end"))
            ).alias("unique")
        )
    )


def _extract_candidate_passages(
    texts: DataFrame, unique_windows: DataFrame, window: int
) -> DataFrame:
    """Return passages (`doc_id`, `start`, `text`) covering each potentially duplicated window exactly once."""

    def iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            for doc_id, text, spans in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["unique"]
            ):
                words = text.split()
                for run_start, run_end in _find_true_runs(
                    ~_coverage_mask(max(len(words) - window + 1, 0), spans)
                ):
                    for start in range(run_start, run_end, _PASSAGE_WINDOWS):
                        yield doc_id, start, b" ".join(
                            words[
                                start : min(start + _PASSAGE_WINDOWS, run_end)
                                + window
                                - 1
                            ]
                        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(iter_passages(batches), "doc_id", "start", "text")

    # Ignore the spans of duplicate ids: they may come from a different text than the one deduplication kept.
    valid_spans = when(col("n_rows") == 1, col("unique")).alias("unique")
    return (
        texts.join(unique_windows, "doc_id", "left")
        .select("doc_id", col("text").cast("binary"), valid_spans)
        .mapInArrow(extract_passages, "doc_id long, start long, text binary")
    )


def _find_source_passages(passages: DataFrame, window: int) -> DataFrame:
    """Pair each passage with source passages that contain an earlier occurrence of one of its window hashes.

    Occurrences within a batch are linked locally, and only the first is shuffled by its hash.
    """

    def link_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = position_weights(window)
        for batch in slice_batches(batches):
            batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            hashes = [
                ngram_hashes(word_hashes(text), weights)
                for text in batch["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [len(row_hashes) for row_hashes in hashes]
            )
            hashes = np.concatenate(hashes)
            hash_order = np.argsort(hashes, kind="stable")
            duplicates = np.flatnonzero(np.diff(hashes[hash_order]) == 0)
            later = hash_order[duplicates + 1]
            earlier = hash_order[duplicates]
            targets, sources = np.divmod(
                np.unique(row_indices[later] * len(batch) + row_indices[earlier]),
                len(batch),
            )
            origins = batch.select(["doc_id", "start"])
            for keys, target_rows, source_rows in (
                (pa.nulls(len(targets), pa.int64()), targets, sources),
                (
                    np.delete(hashes, later),
                    np.delete(row_indices, later),
                    pa.nulls(len(hashes) - len(later), pa.int64()),
                ),
            ):
                columns = [
                    keys,
                    *origins.take(target_rows).columns,
                    *origins.take(source_rows).columns,
                ]
                yield pa.record_batch(
                    columns, ["hash", "doc_id", "start", "source_id", "source_start"]
                )

    occurrences = passages.mapInArrow(
        link_occurrences,
        "hash long, doc_id long, start long, source_id long, source_start long",
    )
    # Rows that already have a source get their own partition key and pass through the window unchanged.
    occurrences = occurrences.withColumn(
        "hash", coalesce("hash", xxhash64(*occurrences.columns))
    )
    window_spec = Window.partitionBy("hash").orderBy("doc_id", "start")
    return (
        occurrences.select(
            "doc_id",
            "start",
            coalesce("source_id", lag("doc_id").over(window_spec)).alias("source_id"),
            coalesce("source_start", lag("start").over(window_spec)).alias(
                "source_start"
            ),
        )
        .filter(col("source_id").isNotNull())
        .distinct()
    )


def _build_automaton_from_rows(rows: Iterable[dict]) -> Automaton:
    return build_automaton(
        ((row["doc_id"], row["start"]), row["text"].split()) for row in rows
    )


def _match_passages(
    rows: Iterable[dict], automaton: Automaton, window: int
) -> Iterator[pa.RecordBatch]:
    spans = (
        (row["doc_id"], *span)
        for row in rows
        for span in repeated_spans(
            automaton, (row["doc_id"], row["start"]), row["text"].split(), window
        )
    )
    return _as_batches(spans, "doc_id", "start", "end")


def _match_by_broadcast(
    reference: DataFrame, streamed: DataFrame, window: int
) -> DataFrame:
    """Build the automata on executors, broadcast them, and match the streamed passages without shuffling them."""

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_rows(batches), itemgetter("shard")):
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "automaton": [
                        pickle.dumps(tuple(_build_automaton_from_rows(rows)))
                    ],
                }
            )

    shards = repartition_by_key(reference, "shard").sortWithinPartitions(
        "shard", "doc_id", "start"
    )
    automata_df = shards.mapInArrow(build_automata, "shard long, automaton binary")
    automata = reference.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_rows(batches), itemgetter("shard")):
            yield from _match_passages(
                rows, Automaton(*pickle.loads(automata.value[shard])), window
            )

    return streamed.sortWithinPartitions("shard").mapInArrow(
        match_partition, _SPANS_SCHEMA
    )


def _match_by_shuffle(
    reference: DataFrame, streamed: DataFrame, window: int
) -> DataFrame:
    """Co-partition each shard with the passages routed to it, and match with one automaton at a time per task."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for (_, is_streamed), rows in groupby(
            iter_rows(batches), itemgetter("shard", "streamed")
        ):
            if is_streamed:
                yield from _match_passages(rows, automaton, window)
            automaton = None if is_streamed else _build_automaton_from_rows(rows)

    combined_df = reference.withColumn("streamed", lit(False)).unionByName(
        streamed.withColumn("streamed", lit(True))
    )
    sorted_df = repartition_by_key(combined_df, "shard").sortWithinPartitions(
        "shard", "streamed", "doc_id", "start"
    )
    return sorted_df.mapInArrow(match_partition, _SPANS_SCHEMA)


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return the possibly overlapping word spans (`doc_id`, `start`, `end`) that `remove_repeated_passages` removes.

    The automata are broadcast if the reference has at most `max_broadcast_words` words. For a larger reference,
    each shard is matched in the task that builds its automaton, with the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    use_small_batches(docs.sparkSession)
    with stepwise(docs.sparkSession) as keep_result:
        passages = stage(
            _extract_candidate_passages(
                deduplicate_by_id(docs), stage(_unique_windows(docs, window)), window
            )
        )
        routes = stage(_find_source_passages(passages, window))
        max_reference_words = routes.select(
            "source_id", "source_start"
        ).distinct().count() * (_PASSAGE_WINDOWS + window)
        locality_hash = xxhash64(
            "source_id", expr(f"source_start div {max(shard_words // 16, 1)}")
        )
        routes = routes.withColumn(
            "shard", pmod(locality_hash, lit(max_reference_words // shard_words + 1))
        )

        def assign_shards(doc_id_col: str, start_col: str) -> DataFrame:
            assignments = routes.select(doc_id_col, start_col, "shard").toDF(
                "doc_id", "start", "shard"
            )
            return passages.join(
                assignments.repartition("doc_id", "start").distinct(),
                ["doc_id", "start"],
            )

        match_fn = (
            _match_by_broadcast
            if max_reference_words <= max_broadcast_words
            else _match_by_shuffle
        )
        return keep_result(
            match_fn(
                assign_shards("source_id", "source_start"),
                assign_shards("doc_id", "start"),
                window,
            )
        )


def _remove_spans(text: bytes, spans: pa.ListScalar) -> tuple:
    in_word = ~_IS_SPACE[np.frombuffer(text, np.uint8)]
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
    )
    n_words = len(word_starts) - 1
    removed = _find_true_runs(_coverage_mask(n_words, spans)) if spans.is_valid else []
    offsets = [
        0,
        *(word_starts[bound] for span in removed for bound in span),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return (
        remaining_text,
        n_words,
        sum(end - start for start, end in removed),
        [tuple(span) for span in removed],
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, original `n_words`, `n_removed` and `removed` spans.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing whitespace are
    removed if it is part of `window` consecutive words that also start earlier: in a document with a smaller id, or
    earlier in the same document. Windows are matched against the input, so a passage's first occurrence is kept.

    Null text is treated as empty, and text shorter than the window is unchanged. Null and duplicate ids are handled
    by `deduplicate_by_id`. Other columns are not read, and empty input produces empty output.
    """
    spans = find_repeated_spans(docs, window, shard_words, max_broadcast_words)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
        for batch in batches:
            yield map(_remove_spans, batch["text"].to_pylist(), batch["spans"])

    return with_computed_columns(
        deduplicate_by_id(docs).join(spans_by_doc, "doc_id", "left"),
        process_batches,
        "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
        text=col("text").cast("binary"),
        spans=col("spans"),
    ).drop("n_rows", "spans")
