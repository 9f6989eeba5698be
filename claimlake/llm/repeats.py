"""Exact substring deduplication across a corpus, using sharded suffix arrays."""

from __future__ import annotations

import math
import typing
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    byte_view,
    to_binary_array,
    lengths_to_offsets,
    flag_run_starts,
    iter_text_chunks,
)
from claimlake.llm.documents import limit_arrow_batch_size
from claimlake.llm.segments import SEGMENT_SCHEMA, cut_segments
from claimlake.llm.spilling import PriorityQueue, SpillArea
from claimlake.llm.suffix_sort import SuffixSorter
from claimlake.operators.skew import null_safe_join
from claimlake.runtime import (
    materialize_as_table,
    new_scratch_path,
    get_shuffle_partitions,
)
from claimlake.sources.paths import qualify_path

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SEGMENT_KEY = ["anchor", "content"]
# A window is repeated if the votes of the spans that cover it sum to more than 0.
_VOTE_SCHEMA = "doc_id long, text_hash long, start int, windows int, vote int"
_RESULT_SCHEMA = """doc_id long, n_bytes long, n_removed long,
    spans array<struct<start: long, stop: long>>, kept binary"""
_SEPARATOR = 1


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the search is sharded. None of them affects the result.

    Attributes:
        anchor_bytes: the anchor length. Text is suffix-sorted only around repeated anchors.
        shard_bytes: the target amount of text per suffix array. A shard may be much larger.
        memory_bytes: the memory budget for a shard's queues before they spill to shared storage.
        crowd: the hot-key threshold: the maximum number of distinct segments per anchor that are
            sent to one shard.
    """

    anchor_bytes: int = 64
    shard_bytes: int = 256 << 10
    memory_bytes: int = 64 << 20
    crowd: int = 4096


DEFAULT_SHARDING = ShardingConfig()


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = DEFAULT_SHARDING
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` window that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries.

    Texts are split into segments (see ``segments``). A segment with a unique anchor cannot contain
    a repeat. Identical segments, identified by two 64-bit hashes, are deduplicated and counted, so
    heavy duplication does not skew the shards. Distinct segments that share an anchor go to the
    same shard, with neighbouring segments merged into one piece. In each shard, ``SuffixSorter``
    finds adjacent suffixes with a common prefix of at least ``min_bytes``. A hot anchor with too
    many segments for one shard is split into single windows, which are deduplicated the same way.

    A null text is treated as empty. Each input row produces one output row regardless of its id,
    and duplicate rows count as repeats. Other columns are ignored.

    Returns:
        ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_removed``, ``spans`` (``start`` and
        ``stop`` of each maximal removed run) and the ``kept`` bytes, which may split characters.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    full_texts = texts.withColumn("start", F.lit(0))
    segments = _filter_shared_anchors(
        _split_into_segments(full_texts, min_bytes, sharding.anchor_bytes)
    )
    distinct_segments = materialize_as_table(_deduplicate_segments(segments))
    duplicates = segments.join(
        distinct_segments.filter("copies > 1"), _SEGMENT_KEY, "left_semi"
    )

    candidates = _shard_candidate_segments(distinct_segments, min_bytes, sharding)
    pieces = _join_spans_to_texts(texts, candidates, "inner").mapInArrow(
        partial(_extract_pieces, min_bytes),
        "doc_id long, text_hash long, start int, windows int, shard int, text binary",
    )
    votes = (
        duplicates.selectExpr(*_DOCUMENT_KEY, "start", "reach AS windows", "1 AS vote")
        .union(_suffix_array_votes(pieces.filter("shard >= 0"), min_bytes, sharding))
        .union(_single_window_votes(pieces.filter("shard < 0"), min_bytes))
    )
    texts_with_votes = _join_spans_to_texts(texts, votes, "left")
    return texts_with_votes.mapInArrow(partial(_apply_votes, min_bytes), _RESULT_SCHEMA)


def find_repeated_windows(
    pieces: Iterable[pa.RecordBatch], min_bytes: int, spill_area: SpillArea
) -> Iterator[pa.RecordBatch]:
    """Yield votes for the windows repeated in one shard's ``text``, spilling as needed."""
    spill_handles, chunk_starts = [], [0]

    def iter_symbols() -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(pieces):
            data, offsets = byte_view(chunk["text"])
            spill_handles.append(
                spill_area.put(chunk.drop_columns("text").take(np.arange(len(chunk))))
            )
            chunk_starts.append(chunk_starts[-1] + len(data) + len(chunk))
            yield np.insert(data + np.uint16(_SEPARATOR + 1), offsets[1:], _SEPARATOR)

    matches = PriorityQueue(spill_area)
    last_position = 0
    for positions, lcp in SuffixSorter(spill_area).descending(
        iter_symbols(), min_bytes
    ):
        is_long_lcp = np.concatenate([[False], lcp >= min_bytes, [False]])
        matched = np.append(last_position, positions)[
            is_long_lcp[:-1] | is_long_lcp[1:]
        ]
        chunk_ids = np.searchsorted(chunk_starts, matched, "right") - 1
        matches.push(pa.record_batch({"position": matched}), chunk_ids)
        last_position = positions[-1]
    while matches:
        chunk_id = matches.lowest
        is_match = np.zeros(chunk_starts[chunk_id + 1] - chunk_starts[chunk_id], bool)
        while matches and matches.lowest == chunk_id:
            is_match[matches.pop(1)["position"].to_numpy() - chunk_starts[chunk_id]] = (
                True
            )
        yield _matches_to_votes(
            spill_area.take(spill_handles[chunk_id]), is_match, min_bytes
        )


def _split_into_segments(
    pieces: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    split_fn = partial(cut_segments, min_bytes, min(anchor_bytes, min_bytes))
    return pieces.select(*_DOCUMENT_KEY, "start", "text").mapInArrow(
        split_fn, SEGMENT_SCHEMA
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    counts = segments.groupBy("anchor").agg(F.sum("copies").alias("copies"))
    anchors = materialize_as_table(counts.filter("copies > 1").select("anchor"))
    return materialize_as_table(segments.join(anchors, "anchor", "left_semi"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return distinct segments with their count (``copies``) and first occurrence (``place``)."""
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEY, "start", "windows")).alias(
        "place"
    )
    return segments.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )


def _shard_candidate_segments(
    distinct_segments: DataFrame, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Return segments that share an anchor with a different one, and their shard (-1 if hot).

    The shard is derived from the anchor's first occurrence, to co-locate neighbouring segments.
    """
    offset_bucket = F.floor(F.min("place")["start"] / (16 * min_bytes))
    anchors = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("segments"),
        F.sum("place.windows").alias("windows"),
        F.xxhash64(F.min("place")["text_hash"], offset_bucket).alias("home"),
    )
    anchors = materialize_as_table(anchors.filter("segments > 1"))
    # Each piece also includes the rest of its last window, which roughly doubles its size.
    expected_bytes = 2 * (anchors.agg(F.sum("windows")).first()[0] or 0)
    n_shards = max(1, math.ceil(expected_bytes / sharding.shard_bytes))
    shard = F.when(
        F.col("segments") <= sharding.crowd, F.pmod("home", F.lit(n_shards))
    ).otherwise(-1)
    return distinct_segments.join(anchors, "anchor").select(
        shard.alias("shard"), "place.*"
    )


def _join_spans_to_texts(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to its spans, collected into the sorted array column ``stretches``.

    The array holds at most a few spans per byte of text. Both uses of this join are in the same
    query, so Spark shuffles the texts only once.
    """
    span = F.struct(*(name for name in spans.columns if name not in _DOCUMENT_KEY))
    sorted_spans = F.sort_array(F.collect_list(span)).alias("stretches")
    by_document = spans.groupBy(*_DOCUMENT_KEY).agg(sorted_spans).hint("shuffle_hash")
    return null_safe_join(texts, by_document, _DOCUMENT_KEY, how)


def _suffix_array_votes(
    pieces: DataFrame, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    spark = pieces.sparkSession
    spill_dir = qualify_path(spark, new_scratch_path(spark, "suffix_queues"))

    def compute_votes(
        shard: typing.Iterator[pa.RecordBatch],
    ) -> typing.Iterator[pa.RecordBatch]:
        with SpillArea(spill_dir, sharding.memory_bytes) as spill_area:
            yield from find_repeated_windows(shard, min_bytes, spill_area)

    # Suffix sorting costs far more per byte than Spark assumes, so prevent partition coalescing.
    partitioned = pieces.repartitionById(get_shuffle_partitions(spark), "shard")
    return partitioned.groupBy("shard").applyInArrow(compute_votes, _VOTE_SCHEMA)


def _single_window_votes(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Vote +1 for every window and -1 for each unique one, which avoids joining on a hot key."""
    unique = _deduplicate_segments(
        _split_into_segments(pieces, min_bytes, min_bytes)
    ).filter("copies = 1")
    positive_votes = pieces.selectExpr(*_DOCUMENT_KEY, "start", "windows", "1 AS vote")
    return positive_votes.union(unique.selectExpr("place.*", "-1 AS vote"))


def _flatten_spans(chunk: pa.RecordBatch, *field_names: str) -> list[np.ndarray]:
    """Flatten the ``stretches`` column into each span's row index and the requested fields."""
    spans = chunk["stretches"]
    fields = (
        spans.flatten().field(name).to_numpy().astype(np.int64) for name in field_names
    )
    return [pc.list_parent_indices(spans).to_numpy(), *fields]


def _extract_pieces(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = byte_view(chunk["text"])
        row, shard, start, windows = _flatten_spans(chunk, "shard", "start", "windows")
        # Merge overlapping segments to save bytes. The extra windows between them are harmless.
        is_first = flag_run_starts(row, shard) | (
            start >= np.roll(start + windows, 1) + min_bytes
        )
        first = np.flatnonzero(is_first)
        stop = (start + windows)[np.roll(is_first, -1)]
        row, start, windows = row[first], start[first], stop - start[first]
        byte_start = offsets[row] + start
        texts = [
            data[a:b].tobytes()
            for a, b in zip(byte_start, byte_start + windows + min_bytes - 1)
        ]
        pieces = _build_span_batch(chunk, row, start, windows)
        pieces = pieces.append_column("shard", pa.array(shard[first], pa.int32()))
        yield pieces.append_column("text", pa.array(texts, pa.binary()))


def _build_span_batch(
    batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    columns = [
        *batch.select(_DOCUMENT_KEY).take(row).columns,
        np.int32(start),
        np.int32(windows),
    ]
    return pa.record_batch(columns, [*_DOCUMENT_KEY, "start", "windows"])


def _matches_to_votes(
    pieces: pa.RecordBatch, is_match: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Convert runs of matching suffixes to votes, skipping windows that extend past their piece."""
    windows = pieces["windows"].to_numpy()
    lengths = np.column_stack([windows, np.full(len(windows), min_bytes)])
    is_full_window = np.repeat(np.tile([True, False], len(windows)), lengths.ravel())
    start, stop = _find_true_runs(is_match & is_full_window)
    offsets = lengths_to_offsets(lengths.sum(axis=1))
    row = np.searchsorted(offsets, start, "right") - 1
    start_in_doc = pieces["start"].to_numpy()[row] + start - offsets[row]
    votes = _build_span_batch(pieces, row, start_in_doc, stop - start)
    return votes.append_column("vote", pa.array(np.ones(len(row), np.int32)))


def _find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _find_positive_vote_ranges(
    start: np.ndarray, stop: np.ndarray, vote: np.ndarray
) -> list[np.ndarray]:
    """Return the start and end of each maximal range in which the votes sum to more than 0."""
    edges, edge_idx = np.unique(np.append(start, stop), return_inverse=True)
    running_total = np.cumsum(np.bincount(edge_idx, np.append(vote, -vote), len(edges)))
    return [edges[bound] for bound in _find_true_runs(running_total > 0)]


def _apply_votes(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = byte_view(chunk["text"])
        row, start, windows, vote = _flatten_spans(chunk, "start", "windows", "vote")
        # Leave a one-byte gap between texts so that spans never merge across documents.
        doc_starts = offsets + np.arange(len(offsets))
        start, stop = _find_positive_vote_ranges(
            doc_starts[row] + start, doc_starts[row] + start + windows, vote
        )
        start, stop = _find_positive_vote_ranges(
            start, stop + min_bytes - 1, np.ones(len(start))
        )
        row = np.searchsorted(doc_starts, start, "right") - 1
        split_points = np.column_stack([start - row, stop - row]).ravel()
        lengths = np.diff(split_points, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        removed_offsets = lengths_to_offsets(stop - start)[span_offsets]
        bounds = [start - doc_starts[row], stop - doc_starts[row]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed_offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    data[keep_mask], offsets - removed_offsets
                ).cast(pa.binary()),
            }
        )
