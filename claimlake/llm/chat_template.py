"""Render conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimlake.llm.arrays import iter_text_chunks
from claimlake.llm.chat_layouts import DEFAULT_LAYOUTS, Layout, with_turns
from claimlake.operators.ordered import Scan, scan_in_order
from claimlake.operators.skew import find_hot_keys
from claimlake.sources.storage import Record, iter_record_batches

# ChatML special tokens. Each turn is rendered as: START role LF text END LF.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPED_PATTERN = re.compile(r"<\\(\\*)\|")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_unmapped": pa.int64(),
    }
)


def escape(text: Column | str) -> Column:
    """Insert a backslash wherever ``<`` is followed by zero or more backslashes and then ``|``.

    This escapes every special token and leaves all other text unchanged.
    """
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED_PATTERN.sub(r"<\1|", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into the role and original text of each turn."""
    return [
        (unquote_plus(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(text)
    ]


def format_conversations(
    records: DataFrame,
    layouts: Sequence[Layout] = DEFAULT_LAYOUTS,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation with the ChatML template and compute its loss mask spans.

    A conversation may consist of one or more records in any mix of ``layouts``. Texts are escaped
    and roles are percent-encoded so that neither can inject a turn. A conversation normally yields
    one row, but is split into several at turn boundaries if it exceeds ``segment_chars``.
    Conversations with very many records (hot keys) are sorted across multiple tasks.

    Records are ordered by ``position``, nulls last. Ties are broken by turn index within the
    record, then role, then text. Duplicate rows produce duplicate turns. Null IDs are treated as
    one conversation. Records that match no layout add no text and are counted in ``n_unmapped``.
    Other columns are ignored.

    Args:
        records: rows with ``conv_id`` (an integer), ``position`` and the JSON string ``record``.
        layouts: see ``with_turns``.
        segment_chars: segment size in characters. A turn belongs to the segment it starts in.

    Returns:
        ``conv_id``, ``segment`` (ascending), ``text``, ``loss_spans`` (``start`` and ``stop`` of
        each assistant text within ``text``, in code points) and ``n_unmapped``.
    """
    input_df = records.select(
        F.col("conv_id").cast("long").alias("conv_id"), "position", "record"
    )
    turns = with_turns(input_df, layouts).select(
        "conv_id",
        "position",
        "layout",
        F.posexplode_outer("turns").alias("step", "turn"),
    )
    escaped_turns = turns.withColumns(
        {"role": F.url_encode("turn.role"), "body": escape("turn.text")}
    )
    header = F.concat(F.lit(TURN_START), "role", F.lit("\n"))
    rendered = F.coalesce(F.concat(header, "body", F.lit(TURN_END + "\n")), F.lit(""))
    turns_with_offsets = scan_in_order(
        escaped_turns.drop("turn"),
        ["conv_id"],
        [F.asc_nulls_last("position"), "step", "role", "body"],
        Scan(sums={"stop": F.length(rendered)}),
        find_hot_keys(input_df, ["conv_id"]),
    ).withColumn("start", F.col("stop") - F.length(rendered))

    body_start = F.col("start") + F.length(header)
    span = F.struct(
        body_start.alias("start"), (body_start + F.length("body")).alias("stop")
    )
    segment = F.floor(F.col("start") / segment_chars).alias("segment")
    segments = turns_with_offsets.groupBy("conv_id", segment).agg(
        F.min("start").alias("origin"),
        _collect_sorted(
            F.struct("start", rendered.alias("text")), F.isnotnull("step")
        ).alias("turns"),
        _collect_sorted(span, F.col("role") == TRAINED_ROLE).alias("spans"),
        F.count_if(F.isnull("layout")).alias("n_unmapped"),
    )
    return segments.selectExpr(
        "conv_id",
        "segment",
        "array_join(turns.text, '') AS text",
        "transform(spans, s -> struct(s.start - origin AS start, s.stop - origin AS stop))"
        " AS loss_spans",
        "n_unmapped",
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums and counts to validate against the source.

    Segments are hashed incrementally in order, so a conversation never has to fit in memory.

    Returns:
        ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, LF, text and LF for each turn),
        ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the loss mask),
        ``formatted_chars`` and ``n_unmapped`` (the number of records that matched no layout).
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _collect_sorted(value: Column, condition: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, value)))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        segment for chunk in iter_text_chunks(batches) for segment in chunk.to_pylist()
    )
    conversations = groupby(segments, itemgetter("conv_id"))
    return iter_record_batches(
        (_digest_conversation(*conversation) for conversation in conversations),
        _DIGEST_SCHEMA,
    )


def _digest_conversation(conv_id: int | None, segments: Iterable[Record]) -> Record:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_unmapped"], 0
    )
    for segment in segments:
        counts["n_unmapped"] += segment["n_unmapped"]
        counts["formatted_chars"] += len(segment["text"])
        for role, text in parse_turns(segment["text"]):
            turns_hasher.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(segment["text"][span["start"] : span["stop"]])
            loss_hasher.update(text.encode())
            counts["loss_chars"] += len(text)
    hashes = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}
