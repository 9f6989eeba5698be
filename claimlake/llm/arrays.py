"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each unsigned 64-bit hash. The result is order-dependent."""
    mixed = (hashes ^ values) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size exceeds ``limit`` by at most one item."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)] if len(sizes) else [])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes`` of ``text``, which must not be null."""
    for batch in batches:
        for start, stop in chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[start:stop]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise hold it even when idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, including the end offset."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, with a space after each text."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.int32)
    return code_points, lengths_to_offsets(np.array([len(text) + 1 for text in texts]))


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point's character through ``func``, calling it once per distinct character."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_points.max(initial=0) + 1, dtype)
    lookup[distinct_points] = [func(chr(code_point)) for code_point in distinct_points]
    return lookup.take(code_points)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` as a zero-copy binary array, split at the given element offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
