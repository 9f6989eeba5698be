"""Minimizer-based text segmentation, to group identical byte windows without enumerating them all.

A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings, so identical
windows have the same anchor. A segment is a run of consecutive windows that share an anchor position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from claimlake.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    extend_hash,
    flag_run_starts,
    iter_text_chunks,
)

SEGMENT_SCHEMA = """doc_id long, text_hash long, start int, windows int, reach int, copies int,
    anchor long, content long"""

_WINDOWS_PER_BATCH = 1 << 15


def cut_segments(
    window_bytes: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split rows of ``doc_id``, ``text_hash``, ``start`` and binary ``text`` into segments.

    A segment covers ``windows`` windows from byte offset ``start`` of its document, and ``content``
    is the hash of its bytes. Periodic text produces runs of identical segments, which are run-length
    encoded as one row: ``copies`` is the run length and ``reach`` is the number of windows covered.
    """
    for chunk in iter_text_chunks(batches):
        data, offsets = byte_view(chunk["text"])
        chunk_bytes = data.tobytes()
        for row_idx, start, stop, anchor in _iter_segments(
            data, offsets, window_bytes, anchor_bytes
        ):
            spans = map(slice, start.tolist(), (stop + window_bytes - 1).tolist())
            hashes = map(xxhash.xxh3_64_intdigest, map(chunk_bytes.__getitem__, spans))
            content_hash = np.fromiter(hashes, np.uint64, len(row_idx))
            is_run_start = flag_run_starts(row_idx, anchor, content_hash)
            first = np.flatnonzero(is_run_start)
            last = np.flatnonzero(np.roll(is_run_start, -1))
            row_idx = row_idx[first]
            int_columns = {
                "start": chunk["start"].to_numpy()[row_idx]
                + start[first]
                - offsets[row_idx],
                "windows": stop[first] - start[first],
                "reach": stop[last] - start[first],
                "copies": last - first + 1,
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "text_hash": chunk["text_hash"].take(row_idx),
                    **{
                        name: values.astype(np.int32)
                        for name, values in int_columns.items()
                    },
                    "anchor": anchor[first].view(np.int64),
                    "content": content_hash[first].view(np.int64),
                }
            )


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each segment's row index, window range (start, stop) and anchor, in bounded batches."""
    window_stops = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    text_bounds = np.union1d(offsets, window_stops)
    pending, start = [], 0
    while start < window_stops[-1]:
        stop = min(start + max(_WINDOWS_PER_BATCH, 2 * window_bytes), window_stops[-1])
        block = data[start : stop + window_bytes]
        padded = np.pad(block, (0, stop + window_bytes - start - len(block)))
        hashes = _rolling_hashes(padded, anchor_bytes)
        anchors = _rolling_minima(hashes, window_bytes - anchor_bytes + 1)
        is_segment_start = flag_run_starts(anchors)
        is_segment_start[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
        first_bound, last_bound = np.searchsorted(text_bounds, [start, stop + 1])
        is_segment_start[text_bounds[first_bound:last_bound] - start] = True
        splits = start + np.flatnonzero(is_segment_start)
        row_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
        valid = np.flatnonzero(splits[:-1] < window_stops[row_idx])
        pending.append(
            (
                row_idx[valid],
                splits[valid],
                splits[valid + 1],
                anchors[splits[valid] - start],
            )
        )
        start = splits[-1]
        if (
            start == window_stops[-1]
            or sum(len(part[0]) for part in pending) > _WINDOWS_PER_BATCH
        ):
            yield tuple(map(np.concatenate, zip(*pending)))
            pending = []


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` bytes by repeatedly doubling the hashed width."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = extend_hash(words.astype(np.uint64), GOLDEN_RATIO_64)
    while width < length:
        shift = min(width, length - width)
        hashes = extend_hash(hashes[:-shift] * GOLDEN_RATIO_64, hashes[shift:])
        width += shift
    return hashes


def _rolling_minima(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        shift = min(width, length - width)
        values = np.minimum(values[:-shift], values[shift:])
        width += shift
    return values
