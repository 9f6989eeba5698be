"""Buffers and priority queues of Arrow rows that spill to disk when a task exceeds its memory budget."""

from __future__ import annotations

import heapq
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from claimlake.llm.arrays import flag_run_starts
from claimlake.sources.storage import resolve_filesystem


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the integer keys."""
    if not len(keys):
        return np.arange(0)
    shifted = keys - np.int64(keys.min())
    index_bits = len(keys).bit_length()
    max_key = int(shifted.max())
    if max_key < 1 << 16 or max_key.bit_length() + index_bits > 63:
        # NumPy uses radix sort for keys of up to 16 bits.
        return np.argsort(shifted.astype(np.min_scalar_type(max_key)), kind="stable")
    # Pack the key and index into one integer, since sort is several times faster than argsort.
    return np.sort(shifted << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


class SpillArea:
    """Keeps batches in memory up to a budget, then spills all of them to a single file.

    A spill file is deleted when its last batch is released, or when the ``with`` block exits.
    """

    def __init__(self, spill_dir: str, memory_bytes: int) -> None:
        self.memory_bytes = memory_bytes
        self.spilled_bytes = 0
        self._filesystem, self._folder = resolve_filesystem(spill_dir)
        self._tickets, self._held_bytes = count(), 0
        self._held: dict[int, pa.RecordBatch] = {}
        self._spilled: dict[int, tuple[str, int, int, pa.Schema]] = {}
        self._batches_in_file: Counter[str] = Counter()

    def __enter__(self) -> SpillArea:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._batches_in_file:
            self._filesystem.delete_file(path)

    def put(self, batch: pa.RecordBatch) -> int:
        """Store a batch and return its id."""
        batch_id = next(self._tickets)
        self._held[batch_id] = batch
        self._held_bytes += batch.get_total_buffer_size()
        if self._held_bytes > self.memory_bytes:
            self._spill()
        return batch_id

    def read(self, batch_id: int) -> pa.RecordBatch:
        """Return a stored batch without releasing it."""
        if batch_id in self._held:
            return self._held[batch_id]
        path, offset, size, schema = self._spilled[batch_id]
        with self._filesystem.open_input_file(path) as file:
            return pa.ipc.read_record_batch(
                pa.py_buffer(file.read_at(size, offset)), schema
            )

    def discard(self, batch_id: int) -> None:
        """Release a stored batch."""
        if batch_id in self._held:
            self._held_bytes -= self._held.pop(batch_id).get_total_buffer_size()
            return
        path = self._spilled.pop(batch_id)[0]
        self._batches_in_file[path] -= 1
        if not self._batches_in_file[path]:
            del self._batches_in_file[path]
            self._filesystem.delete_file(path)

    def take(self, batch_id: int) -> pa.RecordBatch:
        """Return a stored batch and release it."""
        batch = self.read(batch_id)
        self.discard(batch_id)
        return batch

    def _spill(self) -> None:
        self._filesystem.create_dir(self._folder)
        path = f"{self._folder}/{uuid.uuid4().hex}.spill"
        with self._filesystem.open_output_stream(path, compression=None) as file:
            self._batches_in_file[path] = len(self._held)
            for batch_id, batch in self._held.items():
                offset, size = file.tell(), file.write(batch.serialize())
                self._spilled[batch_id] = path, offset, size, batch.schema
        self.spilled_bytes += self._held_bytes
        self._held, self._held_bytes = {}, 0


class SpillableBuffer:
    """A sequence of rows in insertion order, backed by a ``SpillArea``."""

    def __init__(
        self, spill_area: SpillArea, batches: Iterable[pa.RecordBatch] = ()
    ) -> None:
        self._area = spill_area
        self._tickets = []
        self._offsets = [0]
        for batch in batches:
            self.append(batch)

    def __len__(self) -> int:
        return self._offsets[-1]

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        return map(self._area.read, self._tickets)

    def append(self, batch: pa.RecordBatch) -> None:
        """Append rows to the end of the buffer."""
        if len(batch):
            self._tickets.append(self._area.put(batch))
            self._offsets.append(len(self) + len(batch))

    def read(self, column: str, start: int, stop: int) -> np.ndarray:
        """Read one column for rows ``[start, stop)``, truncated at the end of the buffer."""
        first_batch = bisect_right(self._offsets, start) - 1
        batch_ids = self._tickets[first_batch : bisect_left(self._offsets, stop)]
        chunks = [
            self._area.read(batch_id)[column].to_numpy() for batch_id in batch_ids
        ]
        values = np.concatenate(chunks) if chunks else np.zeros(0, np.uint8)
        return values[
            start - self._offsets[first_batch] : stop - self._offsets[first_batch]
        ]

    def unwind(self) -> Iterator[pa.RecordBatch]:
        """Remove and yield the batches in reverse order."""
        while self._tickets:
            self._offsets.pop()
            yield self._area.take(self._tickets.pop())

    def erase(self) -> None:
        """Clear the buffer and release its batches."""
        for batch_id in self._tickets:
            self._area.discard(batch_id)
        self._tickets, self._offsets = [], [0]


class PriorityQueue:
    """A spillable queue that pops rows by ascending integer priority, FIFO within each priority."""

    def __init__(self, spill_area: SpillArea) -> None:
        self._area = spill_area
        self._priorities: list[int] = []
        self._waiting: dict[int, deque[int]] = {}

    def __bool__(self) -> bool:
        return bool(self._priorities)

    @property
    def lowest(self) -> int:
        """The priority of the next rows to be popped."""
        return self._priorities[0]

    def push(self, rows: pa.RecordBatch, priorities: np.ndarray) -> None:
        """Enqueue rows, each with its own priority."""
        is_sorted = (priorities[1:] >= priorities[:-1]).all()
        order = np.arange(len(rows)) if is_sorted else stable_argsort(priorities)
        starts = np.flatnonzero(flag_run_starts(priorities[order]))
        for priority, indices in zip(
            priorities[order[starts]].tolist(), np.split(order, starts[1:])
        ):
            if priority not in self._waiting:
                self._waiting[priority] = deque()
                heapq.heappush(self._priorities, priority)
            batch = rows if len(starts) == 1 else rows.take(indices)
            self._waiting[priority].append(self._area.put(batch))

    def pop(self, target_rows: float = np.inf) -> pa.RecordBatch:
        """Pop the lowest priority's batches, oldest first, until none remain or ``target_rows`` is reached."""
        batch_ids = self._waiting[self.lowest]
        batches = []
        num_rows = 0
        while batch_ids and num_rows < target_rows:
            batches.append(self._area.take(batch_ids.popleft()))
            num_rows += len(batches[-1])
        if not batch_ids:
            del self._waiting[heapq.heappop(self._priorities)]
        return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
