"""Parse chat records into canonical turns, detecting each record's layout from its schema fingerprint.

A record's fingerprint is a hash of its nested field paths, such as `messages[].content`. The matching
`Layout` is resolved for the first record with a fingerprint and cached for later ones. Layouts are
declarative: they map field paths to the role, text and order of the turns, so a new source needs no new code.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, struct, to_json

from pricetide.llm.batches import with_computed_columns
from pricetide.llm.corpus import or_empty


@dataclass(frozen=True)
class TurnSpec:
    """A rule for extracting one turn from a record, or one per element of the list at path `each`.

    The non-empty `text` fields are joined with blank lines. The role is the constant `role` if set, and is
    otherwise read from `role_field`. An `optional` turn is skipped when its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_field: str = ""
    each: str = ""
    optional: bool = False

    def required_paths(self) -> set[str]:
        prefix = f"{self.each}[]." if self.each else ""
        return (
            set()
            if self.optional
            else {prefix + name for name in (self.text[0], self.role_field) if name}
        )


@dataclass(frozen=True)
class Layout:
    """The ordered turn specs of a record format. If `position` is set, a record is one numbered row of a conversation."""

    name: str
    turns: tuple[TurnSpec, ...]
    position: str = ""
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {self.position}.union(
            *(spec.required_paths() for spec in self.turns)
        ) - {""}


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system", optional=True)


def _prompt_response_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec(prompt_fields, "user"),
            TurnSpec((response_field,), "assistant"),
        ),
    )


# Listed in priority order: a record is parsed with the first layout it matches.
LAYOUTS = (
    Layout("turn_rows", (TurnSpec(("text",), role_field="role"),), position="turn"),
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnSpec(("content",), role_field="role", each="messages")),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnSpec(("value",), role_field="from", each="conversations")),
        role_names={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "parts",
        (TurnSpec(("parts",), role_field="role", each="contents"),),
        role_names={"model": "assistant"},
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)

_PARSED_RECORD_SCHEMA = "fingerprint string, layout string, turns array<struct<position: long, role: string, text: string>>"


def field_paths(value, path: str = "") -> set[str]:
    """Return the path of every field at any depth, using `[]` for list elements."""
    if isinstance(value, list):
        return set().union(*(field_paths(element, f"{path}[]") for element in value))
    if isinstance(value, dict):
        children = {
            f"{path}.{name}" if path else name: child for name, child in value.items()
        }
        return set(children).union(
            *(field_paths(child, name) for name, child in children.items())
        )
    return set()


def _get_by_path(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _as_text(value) -> str:
    """Convert a field value to text, concatenating the texts in a list of content parts."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    if isinstance(value, list):
        return "".join(
            _as_text(part.get("text") if isinstance(part, dict) else part)
            for part in value
        )
    return "" if value is None else json.dumps(value)


def _extract_turns(record: dict, layout: Layout) -> list[tuple[int | None, str, str]]:
    extracted = []
    for spec in layout.turns:
        sources = _get_by_path(record, spec.each) if spec.each else [record]
        for source in sources if isinstance(sources, list) else []:
            text = "\n\n".join(
                filter(
                    None, (_as_text(_get_by_path(source, name)) for name in spec.text)
                )
            )
            role = spec.role or _as_text(_get_by_path(source, spec.role_field))
            if text or not spec.optional:
                extracted.append((layout.role_names.get(role, role), text))
    start = _get_by_path(record, layout.position) if layout.position else 0
    has_valid_position = type(start) is int and -(2**63) <= start <= 2**63 - len(
        extracted
    )
    return [
        (start + offset if has_valid_position else None, role, text)
        for offset, (role, text) in enumerate(extracted)
    ]


def _parse_records(
    raw_records: list[str], layouts: Sequence[Layout]
) -> Iterator[tuple]:
    layout_cache: dict[str, Layout | None] = {}
    for raw_record in raw_records:
        try:
            record = json.loads(raw_record)
            paths = field_paths(record)
        except (ValueError, RecursionError):
            yield None, None, []
            continue
        fingerprint = hashlib.blake2b(
            json.dumps(sorted(paths)).encode(), digest_size=16
        ).hexdigest()
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (layout for layout in layouts if layout.required_paths() <= paths), None
            )
        layout = layout_cache[fingerprint]
        yield (
            (fingerprint, layout.name, _extract_turns(record, layout))
            if layout
            else (fingerprint, None, [])
        )


def to_json_record(*columns: Column | str) -> Column:
    """Serialize typed columns as one JSON record, keeping null fields to preserve the schema."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def detect_layouts(
    records: DataFrame,
    record_col: Column | str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add each JSON record's `fingerprint`, the name of its `layout`, and its `turns` as (position, role, text).

    All rows are preserved and no shuffle is needed. A record that is null, is invalid JSON or matches no layout
    gets a null layout and no turns; group those by fingerprint to find missing layouts. Fields that a layout does
    not reference are ignored. A null role or text becomes empty, and a non-integer position becomes null. Existing
    columns with these names are replaced.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
        return (
            _parse_records(batch["record"].to_pylist(), layouts) for batch in batches
        )

    return with_computed_columns(
        records, parse_batches, _PARSED_RECORD_SCHEMA, record=or_empty(record_col)
    )


def canonical_turns(
    records: DataFrame,
    record_col: Column | str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one row of `conv_id`, `position`, `role` and `text` per turn extracted by `detect_layouts`."""
    return detect_layouts(records, record_col, layouts).select(
        "conv_id", inline("turns")
    )
