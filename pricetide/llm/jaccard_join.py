"""Exact Jaccard similarity self-join of documents on their word shingles.

Each document is represented by a vector of shingle counts. R-trees over these vectors bound each pair's overlap,
and the remaining candidates are verified on their full sets. A single tree over the corpus would not fit in one
task and would prune poorly, so Spark first assigns documents to blocks such that every similar pair shares one:

1. Documents with too many unshared shingles to reach the threshold are pruned. Documents with identical sets
   are deduplicated, with the smallest id as their representative.
2. Prefix filtering: with shared shingles ordered by ascending document frequency, two similar sets must have a
   shingle in common in their prefixes. Shingles that occur in the same set of documents map to one block.
3. Large blocks are split into tiles, and each pair of tiles forms a cell that is searched independently.

When only connected components are needed, the members of a hot block are first verified against its leader, the
most typical member. Pairs already known to be connected are then never generated, so a cluster of near
duplicates takes time linear in its size. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pricetide.llm.batches import (
    position_weights,
    ngram_hashes,
    slice_batches,
    use_small_batches,
    with_computed_columns,
    word_hashes,
)
from pricetide.llm.corpus import deduplicate_by_id, exclude_keys
from pricetide.llm.count_tree import (
    Entries,
    iter_candidate_pairs,
    count_vector,
    decode_count_vector,
)
from pricetide.operators.components import component_roots
from pricetide.operators.hot_keys import lookup_join
from pricetide.session import get_shuffle_partitions, repartition_by_key
from pricetide.sources.scratch import passing_stages, stage, stepwise


@dataclass(frozen=True)
class JoinSettings:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    The other settings only affect performance. A tile holds about `tile_documents` documents or `tile_shingles`
    shingles, whichever limit is reached first. A block with more than `crowd` documents is treated as hot.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_documents: int = 512
    tile_shingles: int = 2_000_000
    crowd: int = 48

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )


class SimilarityGraph(NamedTuple):
    """Similar `pairs` of representatives (`one`, `other`, `similarity`); `members` maps documents to representatives."""

    pairs: DataFrame
    members: DataFrame


def _shingles(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text."""
    words = word_hashes(text.lower())
    hashes = np.sort(ngram_hashes(words, weights[: len(words)]))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _count_unshared_shingles(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return `n_private`, a lower bound on the number of shingles unique to each `doc_id`.

    The count is exact within a hash range that is wide enough to prune mostly unique documents.
    """
    hash_range = min(5 * (100 - settings.percent) * 2**64 // 300, 2**64 - 1)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = position_weights(settings.shingle_words)
        for batch in slice_batches(batches):
            sets = [_shingles(text, weights) for text in batch["text"].to_pylist()]
            shingles = np.concatenate(sets)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingle_set) for shingle_set in sets]
            )
            in_range = shingles < hash_range - 2**63
            yield pa.record_batch(
                {"shingle": shingles[in_range], "doc_id": doc_ids[in_range]}
            )

    return (
        docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
        .dropna()
        .mapInArrow(build_postings, "shingle long, doc_id long")
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )


def _build_signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each `doc_id` with its set `size`, plus `digest`, `point` and `shingles`, which are null if it is pruned."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Iterator[tuple]]:
        weights = position_weights(settings.shingle_words)

        def build_signature(text: bytes, n_unshared: int | None) -> tuple:
            shingles = _shingles(text, weights)
            size = len(shingles)
            if not size or 100 * (size - (n_unshared or 0)) < settings.percent * size:
                return size, None, None, None
            return size, xxh3_128_digest(shingles), count_vector(shingles), shingles

        for batch in batches:
            yield map(
                build_signature,
                batch["text"].to_pylist(),
                batch["n_private"].to_pylist(),
            )

    return with_computed_columns(
        deduplicate_by_id(docs).join(
            stage(_count_unshared_shingles(docs, settings)), "doc_id", "left"
        ),
        compute_signatures,
        "size long, digest binary, point binary, shingles array<long>",
        text=col("text").cast("binary"),
        # For a duplicated id, the count may come from a text other than the one kept by deduplication.
        n_private=when(col("n_rows") == 1, col("n_private")),
    ).select("doc_id", "size", "digest", "point", "shingles")


def _distinct_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate shingle sets, and every `doc_id` with its `n_shingles` and `representative`."""
    use_small_batches(docs.sparkSession)
    with passing_stages() as keep_result:
        signatures = stage(_build_signatures(docs, settings))
        candidates = signatures.filter(col("digest").isNotNull())
        signature_aggs = [
            first(name).alias(name) for name in ("size", "point", "shingles")
        ]
        sets = keep_result(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *signature_aggs
            )
        )
        representatives = sets.select("digest", col("doc_id").alias("representative"))
        members = lookup_join(
            candidates.select("digest", "doc_id", "size"), representatives, ["digest"]
        )
        singletons = signatures.filter(col("digest").isNull()).withColumn(
            "representative", col("doc_id")
        )
        columns = ["doc_id", col("size").alias("n_shingles"), "representative"]
        return sets, keep_result(
            members.select(*columns).unionByName(singletons.select(*columns))
        )


def _block_entries(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per set and `block` in which it could have a match, with the block's totals and `leader`.

    `rest` is the set's suffix length, counted from the block's shingles onward. A pair whose rarest common shingle
    belongs to this block shares at most `rest` shingles and none of the preceding ones. The leader is the set with
    the fewest preceding shingles (`before`). A set is pruned from a block if it would miss the threshold even
    against a set with the leader's `before` count and the block's minimum size.
    """
    with passing_stages() as keep_result:
        postings = sets.select("doc_id", explode("shingles").alias("shingle"))
        shingle_aggs = [
            count("*").alias("holders"),
            bit_xor(xxhash64("doc_id")).alias("block"),
        ]
        shared_shingles = stage(
            postings.groupBy("shingle").agg(*shingle_aggs).filter("holders > 1")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("holders"), "block"
        )
        size, suffix_length = col("size"), col("rest")
        entries = stage(
            lookup_join(postings, shared_shingles, ["shingle"])
            .groupBy("doc_id", "holders", "block")
            .count()
            .select(
                "block", "doc_id", F.sum("count").over(frequency_window).alias("rest")
            )
            .join(sets.select("doc_id", "size"), "doc_id")
            .filter(100 * suffix_length >= settings.percent * size)
        )
        block_stats = entries.groupBy("block").agg(
            count("*").alias("block_documents"),
            F.sum(size).alias("block_shingles"),
            F.min(size).alias("least_size"),
            F.min(struct((size - suffix_length).alias("before"), "doc_id")).alias(
                "leader"
            ),
        )
        with_stats = lookup_join(
            entries, stage(block_stats.filter("block_documents > 1")), ["block"]
        )
        min_union_size = size + greatest(
            col("leader.before"), col("least_size") - suffix_length
        )
        return keep_result(
            with_stats.filter(
                100 * suffix_length >= settings.percent * min_union_size
            ).drop("least_size")
        )


def _tile_count(documents: Column, shingles: Column, settings: JoinSettings) -> Column:
    required_tiles = greatest(
        documents / settings.tile_documents, shingles / settings.tile_shingles
    )
    return least(documents, ceil(required_tiles))


def _scale_tile_count(
    tiles: Column, documents: Column, guests: Column, spark: SparkSession
) -> Column:
    """Increase `tiles` up to one per shuffle partition, provided replicating `guests` rows to each adds at most 25%."""
    max_tiles = floor(documents / (4 * greatest(guests, lit(1))))
    return greatest(tiles, least(max_tiles, lit(get_shuffle_partitions(spark))))


def _tile_of_document(tiles: Column) -> Column:
    return pmod(xxhash64("doc_id"), tiles)


def _assign_cells(
    entries: DataFrame, points: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Replicate each entry and its `point` to every `cell` (tile pair in its block) where labels can differ.

    In a hot block, entries with the most frequent `label` get dedicated tiles that are never paired together.
    """
    documents = col("block_documents")
    shingles = col("block_shingles")
    clusters = entries.filter(documents > settings.crowd).groupBy("block", "label")
    largest_clusters = (
        clusters.agg(count("*").alias("documents"), F.sum("size").alias("shingles"))
        .groupBy("block")
        .agg(
            F.max(struct("documents", "label", "shingles")).alias("family"),
            F.sum("documents").alias("all_documents"),
            F.sum("shingles").alias("all_shingles"),
        )
    )
    cluster_counts = [col("family.documents"), col("family.shingles")]
    mixed_counts = [
        col("all_documents") - cluster_counts[0],
        col("all_shingles") - cluster_counts[1],
    ]
    layouts = largest_clusters.select(
        "block",
        col("family.label").alias("family_label"),
        _tile_count(*mixed_counts, settings).alias("mixed_tiles"),
        _scale_tile_count(
            _tile_count(*cluster_counts, settings),
            cluster_counts[0],
            mixed_counts[0],
            entries.sparkSession,
        ).alias("family_tiles"),
    )
    n_mixed_tiles = coalesce("mixed_tiles", _tile_count(documents, shingles, settings))
    n_cluster_tiles = coalesce("family_tiles", lit(0))
    in_largest_cluster = col("label") == col("family_label")
    tile = when(
        in_largest_cluster, n_mixed_tiles + _tile_of_document(n_cluster_tiles)
    ).otherwise(_tile_of_document(n_mixed_tiles))
    paired_tiles = sequence(
        lit(0),
        when(in_largest_cluster, n_mixed_tiles).otherwise(
            n_mixed_tiles + n_cluster_tiles
        )
        - 1,
    )
    return (
        lookup_join(entries, stage(layouts), ["block"], "left")
        .filter(n_mixed_tiles > 0)
        .join(points, "doc_id")
        .select(
            *entries.columns,
            "point",
            tile.alias("tile"),
            explode(paired_tiles).alias("partner"),
        )
        .withColumn(
            "cell",
            xxhash64("block", least("tile", "partner"), greatest("tile", "partner")),
        )
        .withColumn("side", signum(col("tile") - col("partner")).cast("int"))
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `cell` so that no cell is split across output tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start or (buffer and buffer[-1]["cell"][0].as_py() != cells[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_cell_start)])
            buffer = []
        buffer.append(batch.slice(last_cell_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_candidate_pairs(
    entries: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the distinct pairs (`one`, `other`) left after R-tree pruning, each with the `cell` to verify it in."""

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_cell(batches):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            points = np.stack(
                [decode_count_vector(point) for point in columns["point"]]
            )
            tree_entries = Entries(
                columns["cell"],
                columns["label"],
                columns["size"],
                columns["rest"],
                points,
            )
            for left, right in iter_candidate_pairs(tree_entries, settings.percent):
                belongs_to_cell = columns["side"][left] + columns["side"][right] == 0
                left = left[belongs_to_cell]
                right = right[belongs_to_cell]
                yield pa.record_batch(
                    {
                        "one": np.minimum(
                            columns["doc_id"][left], columns["doc_id"][right]
                        ),
                        "other": np.maximum(
                            columns["doc_id"][left], columns["doc_id"][right]
                        ),
                        "block_documents": columns["block_documents"][left],
                        "cell": columns["cell"][left],
                    }
                )

    cells = _assign_cells(entries, sets.select("doc_id", "point"), settings)
    return (
        repartition_by_key(
            cells.select(
                "cell",
                "side",
                "doc_id",
                "label",
                "size",
                "rest",
                "point",
                "block_documents",
            ),
            "cell",
        )
        .sortWithinPartitions("cell")
        .mapInArrow(
            search_cells, "one long, other long, block_documents long, cell long"
        )
        .groupBy("one", "other")
        # A pair's largest block also contains most of its neighbours, so their sets are shuffled to few cells.
        .agg(F.max(struct("block_documents", "cell"))["cell"].alias("cell"))
    )


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their `similarity`.

    Each shingle set is shuffled once per cell rather than once per pair.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_cell(batches):
            doc_ids = table["doc_id"].to_pylist()
            shingles_by_id = {
                doc_id: shingles.values.to_numpy()
                for doc_id, shingles in zip(doc_ids, table["shingles"])
            }
            for batch in table.select(["doc_id", "partners"]).to_batches(256):
                edges = []
                for left_id, right_ids in zip(*batch.to_pydict().values()):
                    for right_id in right_ids:
                        merged = np.sort(
                            np.concatenate(
                                [shingles_by_id[left_id], shingles_by_id[right_id]]
                            ),
                            kind="stable",
                        )
                        n_common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                        if 100 * n_common >= percent * (len(merged) - n_common):
                            edges.append(
                                {
                                    "one": left_id,
                                    "other": right_id,
                                    "similarity": n_common / (len(merged) - n_common),
                                }
                            )
                if edges:
                    yield pa.RecordBatch.from_pylist(edges)

    endpoints = array(
        struct(col("one").alias("doc_id"), col("other").alias("partner")),
        struct(col("other").alias("doc_id"), lit(None).cast("long").alias("partner")),
    )
    adjacency = candidates.select("cell", inline(endpoints)).groupBy("doc_id", "cell")
    adjacency = adjacency.agg(collect_list("partner").alias("partners"))
    partitioned = repartition_by_key(
        adjacency.join(sets.select("doc_id", "shingles"), "doc_id"), "cell"
    ).sortWithinPartitions("cell")
    return partitioned.mapInArrow(
        verify_pairs, "one long, other long, similarity double"
    )


def _find_leader_components(
    entries: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify documents in hot blocks against their best leader and return the components as (`node`, `root`)."""
    documents = col("block_documents")
    shingles = col("block_shingles")
    hot_entries = entries.filter(documents > settings.crowd)
    if hot_entries.isEmpty():
        return (
            hot_entries.select("doc_id", "leader.doc_id").toDF("node", "root").limit(0)
        )
    tile = _tile_of_document(
        _scale_tile_count(
            _tile_count(documents, shingles, settings),
            documents,
            lit(1),
            sets.sparkSession,
        )
    )
    leader_pairs = (
        hot_entries.filter(col("doc_id") != col("leader.doc_id"))
        .groupBy(col("doc_id").alias("one"))
        .agg(
            F.min(struct("leader", xxhash64("block", tile).alias("cell"))).alias("best")
        )
        .select("one", col("best.leader.doc_id").alias("other"), "best.cell")
    )
    return component_roots(
        _verified(leader_pairs, sets, settings.percent), "one", "other"
    )


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarityGraph:
    """Return all similar pairs of distinct shingle sets, smaller id first, and each document's representative.

    Documents with identical sets are not expanded into pairs. See `similar_components` for tokenization and edge cases.
    """
    with stepwise(docs.sparkSession) as keep_result:
        sets, members = _distinct_sets(docs, settings)
        entries = _block_entries(sets, settings).withColumn("label", col("doc_id"))
        return SimilarityGraph(
            keep_result(
                _verified(
                    _find_candidate_pairs(entries, sets, settings),
                    sets,
                    settings.percent,
                )
            ),
            keep_result(members),
        )


def similar_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than one shingle becomes a
    single shingle. A text that is null or has no words has no shingles and no matches. Null and duplicate ids
    are handled as in `deduplicate_by_id`. Other columns are not read, and empty input produces empty output.
    """
    with stepwise(docs.sparkSession) as keep_result:
        sets, members = _distinct_sets(docs, settings)
        entries = _block_entries(sets, settings)
        clusters = _find_leader_components(entries, sets, settings)
        labelled = entries.join(clusters.toDF("doc_id", "root"), "doc_id", "left")
        labelled = stage(
            labelled.withColumn("label", coalesce("root", "doc_id")).drop(
                "root", "leader"
            )
        )
        edges = _verified(
            _find_candidate_pairs(labelled, sets, settings), sets, settings.percent
        )
        roots = component_roots(
            edges.select("one", "other").union(clusters), "one", "other"
        )
        return keep_result(
            lookup_join(
                members,
                roots.toDF("representative", "root"),
                ["representative"],
                "left",
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("root", "representative").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep rows with the smallest id in their component, plus rows with a null id. Columns are unchanged."""
    duplicate_ids = (
        similar_components(docs, settings)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return exclude_keys(docs, col("doc_id").cast("long"), duplicate_ids)
