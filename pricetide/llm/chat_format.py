"""Format canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pricetide.llm.batches import SLICE_BYTES, iter_rows
from pricetide.llm.corpus import or_empty
from pricetide.operators.hot_keys import lookup_join
from pricetide.operators.ordered import with_row_number
from pricetide.sources.scratch import stage, stepwise

BLOCK_TURNS = 4096
PART_CHARS = 4_000_000

_PART_KEY = ("conv_id", "block", "part")
_PARTS_SCHEMA = "block long, part long, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, the role, `says`, the text, `closing` and a newline.

    Roles and texts are escaped by doubling every backslash and inserting one after the first character of every
    marker, so content cannot close its turn or open another. Removing each escape backslash restores the original.
    """

    opening: str = "<turn>"
    says: str = "<says>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = (self.opening, self.says, self.closing)
        first_chars = {marker[:1] for marker in markers}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in markers
        ):
            raise ValueError(
                "markers need two characters or more, no backslash, and first characters found only there"
            )

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in (self.opening, self.says, self.closing):
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the text and the loss spans covering `trained_roles` content."""
        pieces, spans, offset = [], [], 0
        for role, text in turns:
            prefix = self.opening + self.escape(role) + self.says
            body = self.escape(text)
            suffix = self.closing + "\n"
            if role in self.trained_roles:
                spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
            pieces += prefix, body, suffix
            offset += len(prefix) + len(body) + len(suffix)
        return "".join(pieces), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by `render` back into (role, text) turns."""
        turn_pattern = re.compile(
            "(.*?)".join(
                map(re.escape, (self.opening, self.says, self.closing + "\n"))
            ),
            re.DOTALL,
        )
        offset = 0
        while offset < len(formatted):
            match = turn_pattern.match(formatted, offset)
            if not match:
                raise ValueError(f"no whole turn begins at character {offset}")
            yield self.unescape(match[1]), self.unescape(match[2])
            offset = match.end()


def _batch_by_chars(
    rows: Iterable[dict], column: str, target_chars: int
) -> Iterator[list[dict]]:
    """Batch rows in order, flushing once `column` totals `target_chars` characters, counting one extra per row."""
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += len(row[column]) + 1
        if n_chars >= target_chars:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _keyed_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType(
        [
            StructField("conv_id", df.schema["conv_id"].dataType),
            *StructType.fromDDL(fields_ddl),
        ]
    )


def _renumber_turns(turns: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Assign unique zero-based positions within each conversation in `skewed_keys`, leaving the others unchanged."""
    keyed = stage(
        turns.withColumns(
            {"key": struct("conv_id"), "copy": monotonically_increasing_id()}
        )
    )
    sort_cols = ["key", asc_nulls_last("position"), "role", "text", "copy"]
    numbered = with_row_number(
        lookup_join(keyed, skewed_keys, ["key"], "left_semi"), sort_cols, "number"
    )
    offsets = numbered.groupBy("key").agg(F.min("number").alias("first"))
    renumbered = lookup_join(numbered, offsets, ["key"]).withColumn(
        "position", col("number") - col("first")
    )
    return (
        lookup_join(keyed, skewed_keys, ["key"], "left_anti")
        .select(turns.columns)
        .union(renumbered.select(turns.columns))
    )


def _assign_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Assign each turn a `block`. Blocks hold at most `2 * block_turns` turns, even with duplicate positions."""
    normalized = turns.select(
        "conv_id",
        "position",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    block = coalesce(expr(f"position div {block_turns}"), lit(2**63 - 1))
    # Wrap the id in a struct to make the join key null-safe.
    block_sizes = normalized.groupBy(struct("conv_id").alias("key"), block).count()
    skewed_keys = stage(
        block_sizes.where(col("count") > 2 * block_turns).select("key").distinct()
    )
    return (
        normalized
        if skewed_keys.isEmpty()
        else _renumber_turns(normalized, skewed_keys)
    ).withColumn("block", block)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return each conversation's `formatted` text, `n_turns` and `loss_spans` (end-exclusive code point offsets).

    `turns` has `conv_id`, `position`, `role` and `text`. A typical conversation produces one row. To bound task
    and row sizes, every `block_turns` positions form a `block` that is formatted independently, and a block
    starts a new `part` at the first turn boundary after `part_chars` characters. A conversation is renumbered
    first if duplicate or null positions would create an oversized block. Concatenating a conversation's rows in
    (block, part) order gives its full text.

    Turns are sorted by position (nulls last), role and text. Duplicate rows are kept as separate turns, a null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    schema = _keyed_schema(turns, _PARTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, block), rows in groupby(
            iter_rows(batches), itemgetter("conv_id", "block")
        ):
            for part, part_rows in enumerate(_batch_by_chars(rows, "text", part_chars)):
                formatted, spans = template.render(
                    (row["role"], row["text"]) for row in part_rows
                )
                yield dict(
                    zip(
                        arrow_schema.names,
                        (conv_id, block, part, len(part_rows), formatted, spans),
                    )
                )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in _batch_by_chars(
            iter_parts(batches), "formatted", SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        _assign_blocks(turns, block_turns)
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", asc_nulls_last("position"), "role", "text"
        )
        .mapInArrow(render_batches, schema)
    )


def audit_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse formatted chats into one row of checksums per `conv_id`, for verifying that the input turns round-trip.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline. `loss_sha256` hashes
    the `loss_chars` unescaped characters in the loss spans. Single-part conversations are audited without shuffling
    their text. Only multi-part conversations are repartitioned, and they are hashed incrementally, part by part.
    """
    schema = _keyed_schema(parts, _AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_group(conv_id, rows: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in rows:
            formatted_chars += len(row["formatted"])
            for role, text in template.parse(row["formatted"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in row["loss_spans"]:
                text = template.unescape(row["formatted"][span["start"] : span["end"]])
                loss_chars += len(text)
                loss_hash.update(text.encode())
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(arrow_schema.names, values))

    def audit_batches(
        group_keys: tuple[str, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            iter_rows(batches, "formatted"),
            lambda row: [row[key] for key in group_keys],
        )
        for output_rows in _batch_by_chars(
            (audit_group(key[0], rows) for key, rows in groups),
            "turns_sha256",
            SLICE_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    join_condition = col("conv_id").eqNullSafe(col("split_id"))
    with stepwise(parts.sparkSession) as materialize:
        part_audits = materialize(
            parts.mapInArrow(partial(audit_batches, _PART_KEY), schema)
        )
        multipart_ids = stage(
            part_audits.groupBy(col("conv_id").alias("split_id"))
            .count()
            .where("count > 1")
        )
        if multipart_ids.isEmpty():
            return part_audits
        sorted_parts = (
            parts.join(multipart_ids, join_condition, "left_semi")
            .repartition("conv_id")
            .sortWithinPartitions(*_PART_KEY)
        )
        multipart_audits = sorted_parts.mapInArrow(
            partial(audit_batches, _PART_KEY[:1]), schema
        )
        return materialize(
            part_audits.join(multipart_ids, join_condition, "left_anti").unionByName(
                multipart_audits
            )
        )
