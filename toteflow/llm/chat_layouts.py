"""Normalize chat datasets with different layouts to one schema: a list of turns with a role and a text.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. Each distinct
fingerprint maps to the first layout whose required paths are present. A layout declares which fields
hold the turns. Records are parsed once, in Python, because Spark's VARIANT type rejects very long texts.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    transform,
)

from toteflow.llm.frames import map_batches, use_small_batches, expand_struct

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED_RECORD_TYPE = pa.struct(
    {"fingerprint": pa.int64(), "layout": pa.string(), "turns": _TURNS_TYPE}
)
_RECORD_SHAPE_TYPE = pa.struct(
    {"fingerprint": pa.int64(), "layout": pa.string(), "paths": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class Turn:
    """A single turn read from the field at ``path``. A non-empty ``extra`` field is appended after a blank line."""

    role: str
    path: str
    extra: str | None = None
    optional: bool = False
    """Whether to skip the turn if its field is missing, null or empty."""

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: dict) -> list[tuple[str, str]]:
        text = _get_text_at_path(record, self.path)
        if extra := self.extra and _get_text_at_path(record, self.extra):
            text = f"{text}\n\n{extra}"
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``. The text may be a list of parts, each with a ``text`` field."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: dict) -> list[tuple[str, str]]:
        def parse_turn(message: object) -> tuple[str, str]:
            role = _get_text_at_path(message, self.role)
            parts = _get_value_at_path(message, self.text)
            texts = (
                [_get_text_at_path(part, "text") for part in parts]
                if isinstance(parts, list)
                else [_as_text(parts)]
            )
            return self.role_names.get(role, role), "".join(texts)

        return list(map(parse_turn, _get_value_at_path(record, self.path)))


Layouts = Mapping[str, Sequence[Turn | TurnList]]

_SYSTEM_TURN = Turn("system", "system", optional=True)

# Common layouts of public chat datasets.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, TurnList("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "contents": [TurnList("contents", "role", "parts", {"model": "assistant"})],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", "instruction", extra="input"),
        Turn("assistant", "output"),
    ],
    "instruction_context": [
        _SYSTEM_TURN,
        Turn("user", "instruction", extra="context"),
        Turn("assistant", "response"),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "prompt_response": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "response"),
    ],
    "question_answer": [
        _SYSTEM_TURN,
        Turn("user", "question"),
        Turn("assistant", "answer"),
    ],
}


def aggregate_messages(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a ``messages`` array per conversation.

    A null role or text becomes an empty string. Messages are sorted by turn (nulls first), then by role
    and text; duplicates are preserved. Rows with a null id form one conversation. A conversation is one
    training example, so it must fit in one row.
    """
    role, text = [coalesce(name, lit("")) for name in ("role", "text")]
    sorted_messages = sort_array(
        collect_list(struct("turn", role.alias("role"), text.alias("content")))
    )
    return df.groupBy("conv_id").agg(
        transform(sorted_messages, lambda message: message.dropFields("turn")).alias(
            "messages"
        )
    )


def build_layout_catalog(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return each ``fingerprint`` of the JSON column ``record`` with its ``layout``, ``paths`` and ``records`` count.

    The layout is null when none matches, which shows the layouts that still need to be declared.
    """

    def infer_schemas(batch: pa.RecordBatch) -> pa.RecordBatch:
        path_sets = [_parse_record(record)[1] for record in batch["record"].to_pylist()]
        schemas = [
            (
                _fingerprint_paths(paths),
                _find_matching_layout(layouts, paths),
                sorted(map(_as_text, paths)),
            )
            for paths in path_sets
        ]
        return pa.RecordBatch.from_struct_array(pa.array(schemas, _RECORD_SHAPE_TYPE))

    record_schemas = map_batches(
        records.select("record"),
        infer_schemas,
        "fingerprint long, layout string, paths array<string>",
    )
    return record_schemas.groupBy(record_schemas.columns).agg(
        count("*").alias("records")
    )


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add or overwrite ``fingerprint``, ``layout`` and ``turns``, derived from the JSON column ``record``.

    A record that is null, invalid JSON or matches no layout gets a null layout and null turns. A missing
    or null role or text becomes an empty string, and texts may have any length. Each input row produces
    one output row, including duplicates, and empty input produces an empty result.
    """
    use_small_batches(records.sparkSession)

    @arrow_udf(
        "fingerprint long, layout string, turns array<struct<role: string, text: string>>"
    )
    def convert_records(json_strings: pa.Array) -> pa.Array:
        layout_by_fingerprint, converted = {}, []
        for record, paths in map(_parse_record, json_strings.to_pylist()):
            if (fingerprint := _fingerprint_paths(paths)) not in layout_by_fingerprint:
                layout_by_fingerprint[fingerprint] = _find_matching_layout(
                    layouts, paths
                )
            layout = layout_by_fingerprint[fingerprint]
            turns = layout and [
                turn
                for turn_spec in layouts[layout]
                for turn in turn_spec.turns(record)
            ]
            converted.append((fingerprint, layout, turns))
        return pa.array(converted, _CONVERTED_RECORD_TYPE)

    return expand_struct(records, convert_records("record"))


def _parse_record(text: str | None) -> tuple[object, set[str]]:
    """Parse a JSON record and return it with all of its nested field paths, using ``[]`` for array elements."""

    def iter_paths(value: object, prefix: str) -> Iterator[str]:
        if isinstance(value, list):
            for element in value:
                yield from iter_paths(element, f"{prefix}[]")
        elif isinstance(value, dict):
            for name, child in value.items():
                # Quote field names that could be mistaken for multiple path segments.
                segment = (
                    name if name.replace("-", "_").isidentifier() else json.dumps(name)
                )
                yield (path := f"{prefix}.{segment}" if prefix else segment)
                yield from iter_paths(child, path)

    try:
        record = json.loads(text or "")
        return record, set(iter_paths(record, ""))
    except (ValueError, RecursionError):
        return None, set()


def _fingerprint_paths(paths: set[str]) -> int:
    return int.from_bytes(
        xxhash.xxh3_64_digest(json.dumps(sorted(paths)).encode()), signed=True
    )


def _find_matching_layout(layouts: Layouts, paths: set[str]) -> str | None:
    matches = (
        name
        for name in layouts
        if all(
            paths.issuperset(turn_spec.required_paths()) for turn_spec in layouts[name]
        )
    )
    return next(matches, None)


def _get_value_at_path(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _get_text_at_path(value: object, path: str) -> str:
    return _as_text(_get_value_at_path(value, path))


def _as_text(value: object) -> str:
    """Convert null to an empty string and other non-strings to JSON. Lone surrogates, invalid in UTF-8, become ``?``."""
    text = (
        ""
        if value is None
        else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    )
    return text.encode(errors="replace").decode()
