"""Normalize JSON chat records into canonical turns, detecting layouts by schema fingerprint.

Field paths use dots for object keys and ``[]`` for array elements, e.g. ``messages[].role``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.documents import limit_arrow_batch_size


@dataclass(frozen=True)
class FieldMapping:
    """Maps the texts at ``paths``, joined by blank lines, to one turn with a fixed ``role``.

    No turn is produced if all of the fields are missing or null.
    """

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """Return the turn as a single-element array, or null if there is none."""
        texts = F.array_compact(
            F.array(*(_extract_text(record, path) for path in self.paths))
        )
        turn = _turn(F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n"))
        return F.when(F.size(texts) > 0, F.array(turn))


@dataclass(frozen=True)
class MessageMapping:
    """Maps each message object at ``path`` to a turn. An empty path selects the record itself.

    Attributes:
        role: path of the role within a message.
        text: candidate paths of the text within a message. The first non-null value is used.
        renamed: maps layout-specific role names to canonical roles. Other roles are unchanged.
    """

    path: str
    role: str
    text: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        """Return the turns as an array."""
        return F.transform(_extract_values(record, self.path), self._turn)

    def _turn(self, message: Column) -> Column:
        role = raw_role = _extract_text(message, self.role)
        for alias, canonical in self.renamed.items():
            role = F.when(raw_role == alias, canonical).otherwise(role)
        return _turn(
            role, F.coalesce(*(_extract_text(message, path) for path in self.text))
        )


@dataclass(frozen=True)
class Layout:
    """Defines the turn mappings for records that contain all ``required`` field paths."""

    name: str
    required: tuple[str, ...]
    parts: tuple[FieldMapping | MessageMapping, ...]


_SYSTEM_MAPPING = FieldMapping("system", ("system", "system_prompt"))
_CONTENT_PATHS = ("content[].text", "content", "text")
# Aliases for the user and assistant roles in public chat datasets.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "model": "assistant",
    "bot": "assistant",
}

DEFAULT_LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_MAPPING, MessageMapping("messages[]", "role", _CONTENT_PATHS)),
    ),
    Layout(
        "conversations",
        ("conversations[].from",),
        (
            _SYSTEM_MAPPING,
            MessageMapping("conversations[]", "from", ("value",), _ROLE_ALIASES),
        ),
    ),
    Layout(
        "contents",
        ("contents[].role", "contents[].parts"),
        (MessageMapping("contents[]", "role", ("parts[].text",), _ROLE_ALIASES),),
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", ("instruction", "input", "context")),
            FieldMapping("assistant", ("output", "response")),
        ),
    ),
    Layout(
        "prompt_messages",
        ("prompt[].role",),
        (
            MessageMapping("prompt[]", "role", _CONTENT_PATHS),
            MessageMapping("completion[]", "role", _CONTENT_PATHS),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("completion", "response")),
        ),
    ),
    Layout(
        "question",
        ("question",),
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", ("question",)),
            FieldMapping("assistant", ("answer", "response")),
        ),
    ),
    Layout("turn", ("role",), (MessageMapping("", "role", _CONTENT_PATHS),)),
)


def extract_field_paths(
    record: str | bytes | None,
) -> tuple[frozenset[str], frozenset[str]]:
    """Return all field paths at any depth and the non-null subset. Both are empty for invalid JSON."""
    try:
        fields = set(_iter_field_paths(json.loads(record), ""))
    except (TypeError, ValueError, RecursionError):
        fields = set()
    return frozenset(path for path, _ in fields), frozenset(
        path for path, is_not_null in fields if is_not_null
    )


def with_turns(
    records: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``record`` and add its canonical turns, without a shuffle.

    A record's fingerprint is the hash of its sorted field paths. Each fingerprint is matched once
    per batch to the first layout whose required paths it contains. Merged datasets pad records with
    null fields from other layouts, so null fields are considered only if no layout matches without
    them. The layout mappings themselves are evaluated as column expressions.

    A null role or text in a message becomes an empty string. Records that are null, are invalid
    JSON, have duplicate keys, exceed Spark's 128 MiB variant limit or match no layout are kept with
    null ``layout`` and ``turns``. Other columns pass through unless their name collides with an
    output column.

    Returns:
        The columns of ``records``, plus ``fingerprint``, ``layout`` and ``turns`` (an array of
        structs with ``role`` and ``text``).
    """
    requirements = [(layout.name, set(layout.required)) for layout in layouts]

    @F.arrow_udf("fingerprint string, layout string")
    def detect_layout(batch: pa.Array) -> pa.Array:
        layout_by_fingerprint: dict[str, str | None] = {}

        @cache
        def register_fingerprint(paths: frozenset[str]) -> str:
            fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
            matching_layouts = (
                name for name, required in requirements if required <= paths
            )
            layout_by_fingerprint[fingerprint] = next(matching_layouts, None)
            return fingerprint

        fingerprints = [
            tuple(map(register_fingerprint, extract_field_paths(record.as_py())))
            for record in batch
        ]
        matches = [
            (full, layout_by_fingerprint[non_null] or layout_by_fingerprint[full])
            for full, non_null in fingerprints
        ]
        return pa.array(
            matches, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        )

    limit_arrow_batch_size(records.sparkSession)
    matched = records.select(
        F.struct("*").alias("row"),
        detect_layout(F.col("record").cast("binary")).alias("match"),
    )
    # Unlike ``try_parse_json``, this can be configured to accept strings over 20 million characters.
    variant = F.from_json("row.record", "variant", {"maxStringLen": str(2**31 - 1)})
    # Use a generator so Spark does not re-parse the record for every field that a layout reads.
    parsed = matched.withColumn("json", F.explode(F.array(variant)))
    layout = F.when(F.col("json").isNotNull(), F.col("match.layout"))
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for candidate in layouts:
        turn_arrays = F.array_compact(
            F.array(*(mapping.turns(F.col("json")) for mapping in candidate.parts))
        )
        turns = F.when(layout == candidate.name, F.flatten(turn_arrays)).otherwise(
            turns
        )
    output_columns = {
        "fingerprint": F.col("match.fingerprint"),
        "layout": layout,
        "turns": turns,
    }
    passthrough_columns = [
        name for name in records.columns if name.lower() not in output_columns
    ]
    return parsed.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *(column.alias(name) for name, column in output_columns.items()),
    )


def build_layout_report(mapped_df: DataFrame) -> DataFrame:
    """Summarize ``with_turns`` output as ``records`` and an ``example`` per fingerprint and layout.

    Rows with a null ``layout`` show which mappings are still missing.
    """
    return mapped_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), F.min("record").alias("example")
    )


def _iter_field_paths(value: object, path: str) -> Iterator[tuple[str, bool]]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield (child_path := f"{path}.{key}" if path else key), child is not None
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    subscripts = "".join(f"['{key}']" for key in path.split(".") if key)
    return F.try_variant_get(value, f"${subscripts}", data_type)


def _extract_values(value: Column, path: str) -> Column:
    """Return all values at ``path``, or null if the first array in the path is missing."""
    prefix, is_array, suffix = path.partition("[]")
    if not is_array:
        return F.array(_get_variant_field(value, prefix, "variant"))
    nested = F.transform(
        _get_variant_field(value, prefix, "array<variant>"),
        lambda item: _extract_values(item, suffix),
    )
    return F.flatten(F.array_compact(nested))


def _extract_text(value: Column, path: str) -> Column:
    if "[]" not in path:
        return _get_variant_field(value, path, "string")
    texts = F.transform(
        _extract_values(value, path),
        lambda item: _get_variant_field(item, "", "string"),
    )
    return F.array_join(texts, "")


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
