"""External-memory suffix array and longest common prefix (LCP) array construction by induced sorting.

An LMS (leftmost S-type) position starts a run of one symbol with larger symbols on both sides.
Once the LMS suffixes are sorted, an ascending and a descending pass induce the order of all other
suffixes. To sort the LMS suffixes, the substrings between consecutive LMS positions are named, and
the reduced text of these names, at most half as long, is sorted recursively (SA-IS; Nong, Zhang
and Chan, 2009). LMS substrings that fit in memory are named by sorting the distinct values;
otherwise they are named by the same two passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from claimlake.llm.arrays import to_binary_array, flag_run_starts
from claimlake.llm.induction import InductionStep, induce, build_suffix_tuples
from claimlake.llm.spilling import (
    PriorityQueue,
    SpillArea,
    SpillableBuffer,
    stable_argsort,
)

# Sentinel for an infinite LCP, assigned during naming to LMS suffixes with the same first symbol.
# LMS substrings are then equal if and only if their induced LCP is at least this value.
_ALIKE = 1 << 30
_BYTES_PER_STEP_ROW = 512
_BYTES_PER_NAMED_SYMBOL = 24
_MAX_COMPARED_SYMBOLS = 1 << 21


class SuffixSorter:
    """Sorts suffixes within about twice the memory budget of ``spill_area``, spilling the rest."""

    def __init__(self, spill_area: SpillArea) -> None:
        self._area = spill_area
        self._step_rows = max(2, spill_area.memory_bytes // _BYTES_PER_STEP_ROW)
        self._page_symbols = max(2, spill_area.memory_bytes // 8)

    def descending(
        self, text: Iterable[np.ndarray], max_lcp: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of suffix positions and their LCP values, in descending suffix order.

        Args:
            text: blocks of nonzero 16-bit symbols.
            max_lcp: the cap on each suffix's reported LCP with the previous suffix.
        """
        text_buffer = self._tape_of(block.astype(np.uint16) for block in text)
        counts = sum(
            np.bincount(batch["symbol"].to_numpy(), minlength=1 << 16)
            for batch in text_buffer
        )
        pivot_ranks = np.arange(self._step_rows, len(text_buffer), self._step_rows)
        pivots = np.unique(np.searchsorted(np.cumsum(counts), pivot_ranks))
        for step in self._sort(text_buffer, pivots, max_lcp):
            yield step.position[step.order], np.minimum(step.common, max_lcp)

    def _sort(
        self, text: SpillableBuffer, pivots: np.ndarray, max_lcp: int = 0
    ) -> Iterator[InductionStep]:
        """Yield all suffixes of ``text`` in descending order, then clear ``text``."""
        lms_tuples = SpillableBuffer(self._area, _iter_lms_tuples(text))
        ranks = self._rank_valleys(lms_tuples, pivots, len(text))
        seeds = self._sorted_by("rank", _attach_ranks(lms_tuples, ranks))
        if max_lcp:
            seeds = self._sorted_by(
                "rank", self._compare_neighbours(seeds, text, max_lcp)
            )
        yield from self._both_passes(
            (seed.drop_columns("rank") for seed in seeds), pivots
        )
        text.erase()

    def _both_passes(
        self, lms_tuples: Iterable[pa.RecordBatch], pivots: np.ndarray
    ) -> Iterator[InductionStep]:
        ascending = induce(lms_tuples, pivots, self._area, self._step_rows)
        l_type_tuples = SpillableBuffer(
            self._area, (step.mirrored() for step in ascending)
        )
        seeds = (
            _replace(seed, common=lcp)
            for seed, lcp in _with_lag(l_type_tuples.unwind(), "common")
        )
        return induce(seeds, -pivots[::-1], self._area, self._step_rows)

    def _rank_valleys(
        self, lms_tuples: SpillableBuffer, pivots: np.ndarray, num_symbols: int
    ) -> SpillableBuffer:
        """Return the 1-based rank of each non-sentinel LMS suffix as ``symbol``, in text order."""
        if 0 < num_symbols * _BYTES_PER_NAMED_SYMBOL <= self._area.memory_bytes:
            names = _rank_lms_substrings(
                pa.concat_arrays([seed["context"] for seed in lms_tuples])
            )
            reduced_text = self._tape_of([names])
            sorted_names = np.sort(names)
            all_distinct = flag_run_starts(sorted_names).all()
            pivots = sorted_names[:: self._step_rows][1:]
        else:
            naming_seeds = (
                _replace(
                    seed, run=np.ones(len(seed)), common=np.full(len(seed), _ALIKE)
                )
                for seed in lms_tuples
            )
            namer = _LmsSubstringNamer(len(lms_tuples) - 1, self._step_rows)
            reduced_text = self._as_text(
                map(namer.name, self._both_passes(naming_seeds, pivots))
            )
            all_distinct = namer.all_distinct
            pivots = namer.pivots
        if all_distinct:
            return reduced_text
        return self._as_text(
            _assign_ranks(
                self._sort(reduced_text, np.unique(pivots)), len(reduced_text)
            )
        )

    def _tape_of(self, blocks: Iterable[np.ndarray]) -> SpillableBuffer:
        batch_size = self._step_rows
        chunks = (
            block[i : i + batch_size]
            for block in blocks
            for i in range(0, len(block), batch_size)
        )
        return SpillableBuffer(
            self._area, (pa.record_batch({"symbol": chunk.copy()}) for chunk in chunks)
        )

    def _as_text(self, batches: Iterable[pa.RecordBatch]) -> SpillableBuffer:
        sorted_batches = self._sorted_by("position", batches)
        return SpillableBuffer(
            self._area, (batch.select(["symbol"]) for batch in sorted_batches)
        )

    def _sorted_by(
        self, key: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Bucket sort rows by an integer column whose values are unique."""
        queue = PriorityQueue(self._area)
        for batch in batches:
            queue.push(batch, batch[key].to_numpy() // self._step_rows)
        while queue:
            batch = queue.pop()
            yield batch.take(stable_argsort(batch[key].to_numpy()))

    def _compare_neighbours(
        self, seeds: Iterable[pa.RecordBatch], text: SpillableBuffer, max_lcp: int
    ) -> Iterator[pa.RecordBatch]:
        """Compute the LCPs of adjacent sorted LMS suffixes, keeping two text pages in memory."""
        page_size = self._page_symbols
        num_pages = len(text) // page_size + 1
        queue = PriorityQueue(self._area)
        for seed, prev_position in _with_lag(seeds, "position"):
            page_pair = (
                seed["position"].to_numpy() // page_size * num_pages
                + prev_position // page_size
            )
            queue.push(
                seed.append_column("neighbour", pa.array(prev_position)), page_pair
            )

        def load_prefixes(page: int) -> np.ndarray:
            symbols = text.read(
                "symbol", page * page_size, (page + 1) * page_size + max_lcp
            )
            return sliding_window_view(np.pad(symbols, (0, max_lcp)), max_lcp)

        while queue:
            page_pair = queue.lowest
            left_prefixes, right_prefixes = map(
                load_prefixes, divmod(page_pair, num_pages)
            )
            while queue and queue.lowest == page_pair:
                seed = queue.pop(self._step_rows)
                left, right = (
                    seed[name].to_numpy() % page_size
                    for name in ("position", "neighbour")
                )
                lcp = np.empty(len(seed))
                chunk_size = max(1, _MAX_COMPARED_SYMBOLS // max_lcp)
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(seed), chunk_size)
                ):
                    mismatches = (
                        left_prefixes[left[chunk]] != right_prefixes[right[chunk]]
                    )
                    lcp[chunk] = np.where(
                        mismatches.any(axis=1), mismatches.argmax(axis=1), max_lcp
                    )
                yield _replace(seed.drop_columns("neighbour"), common=lcp)


class _LmsSubstringNamer:
    """Names LMS substrings streamed in descending order by the rank of the first equal substring.

    Attributes:
        all_distinct: whether all names so far are unique, and therefore valid ranks.
        pivots: the name at every ``step_rows``-th rank.
    """

    def __init__(self, num_substrings: int, step_rows: int) -> None:
        self.all_distinct = True
        self.pivots = np.arange(0)
        self._rank = num_substrings
        self._name = num_substrings
        self._step_rows = step_rows
        self._changed = True

    def name(self, step: InductionStep) -> pa.RecordBatch:
        """Return the ``position`` and name (as ``symbol``) of each LMS substring in the next step."""
        lms_idx = np.flatnonzero((step.ends_context & (step.position > 0))[step.order])
        change_counts = np.cumsum(step.common < _ALIKE) + self._changed
        is_new = (
            np.diff(change_counts[lms_idx], prepend=0, append=change_counts[-1]) > 0
        )
        is_new, self._changed = is_new[:-1], is_new[-1]
        ranks = self._rank - np.arange(len(lms_idx))
        names = np.minimum.accumulate(np.where(is_new, ranks, self._name))
        self._rank, self._name = self._rank - len(lms_idx), names.min(
            initial=self._name
        )
        self.all_distinct &= bool(is_new.all())
        self.pivots = np.append(self.pivots, names[ranks % self._step_rows == 0])
        return pa.record_batch(
            {"position": step.position[step.order[lms_idx]], "symbol": names}
        )


def _rank_lms_substrings(contexts: pa.ListArray) -> np.ndarray:
    """Return the 1-based dense rank of the substring at each non-sentinel LMS position.

    Each substring is the reversed context of the next LMS position. It is terminated with the
    maximum symbol, since an LMS substring sorts after any longer one that it is a prefix of.
    """
    reversed_symbols = contexts[1:].flatten().to_numpy()[::-1]
    ends = np.cumsum(contexts[1:].value_lengths().to_numpy()[::-1])
    terminated = np.insert(reversed_symbols, ends, -1).astype(
        f">u{reversed_symbols.itemsize}"
    )
    offsets = np.append(0, ends) + np.arange(len(ends) + 1)
    substrings = to_binary_array(terminated, offsets).dictionary_encode()
    return (
        pc.rank(substrings.dictionary)
        .take(substrings.indices)
        .to_numpy()[::-1]
        .astype(np.int64)
    )


def _iter_lms_tuples(text: SpillableBuffer) -> Iterator[pa.RecordBatch]:
    """Yield a tuple per LMS position, including the sentinel, with context back to the previous one."""
    dtype = np.int32 if len(text) < 1 << 31 else np.int64
    # Append the end-of-text sentinel 0, followed by a 1 so that it is detected as an LMS position.
    blocks = chain((batch["symbol"].to_numpy() for batch in text), [np.array([0, 1])])
    buffer, buffer_offset = np.zeros(0, dtype), 0
    for block in blocks:
        buffer = np.concatenate([buffer, block.astype(dtype)])
        run_starts = np.flatnonzero(flag_run_starts(buffer))
        run_symbols = buffer[run_starts]
        lms_runs = 1 + np.flatnonzero(
            (run_symbols[:-2] > run_symbols[1:-1])
            & (run_symbols[1:-1] < run_symbols[2:])
        )
        if len(lms_runs):
            lms_idx = run_starts[lms_runs]
            fields = (
                buffer_offset + lms_idx,
                run_starts[lms_runs + 1] - lms_idx,
                np.ones(len(lms_idx)),
            )
            context = (
                buffer[::-1],
                len(buffer) - 1 - lms_idx,
                np.diff(lms_idx, prepend=0) + 1,
            )
            yield build_suffix_tuples(*fields, True, *context)
            buffer = buffer[lms_idx[-1] :]
            buffer_offset = buffer_offset + lms_idx[-1]


def _attach_ranks(
    lms_tuples: SpillableBuffer, ranks: SpillableBuffer
) -> Iterator[pa.RecordBatch]:
    """Yield the LMS tuples with a ``rank`` column (0 for the sentinel), then clear both buffers."""
    offset = 0
    for seed in lms_tuples:
        rank = ranks.read("symbol", offset, offset + len(seed)).astype(np.int64)
        yield seed.append_column(
            "rank", pa.array(np.pad(rank, (0, len(seed) - len(rank))))
        )
        offset += len(seed)
    lms_tuples.erase()
    ranks.erase()


def _assign_ranks(
    descending_steps: Iterable[InductionStep], rank: int
) -> Iterator[pa.RecordBatch]:
    for step in descending_steps:
        ranks = rank - np.arange(len(step.order))
        yield pa.record_batch({"position": step.position[step.order], "symbol": ranks})
        rank -= len(ranks)


def _with_lag(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with ``column`` lagged by one row across batches, using 0 for the first row."""
    prev_value = 0
    for batch in batches:
        values = batch[column].to_numpy()
        yield batch, np.append(prev_value, values[:-1])
        prev_value = values[-1]


def _replace(batch: pa.RecordBatch, **lengths: np.ndarray) -> pa.RecordBatch:
    for name, values in lengths.items():
        field_idx = batch.schema.get_field_index(name)
        batch = batch.set_column(field_idx, name, pa.array(values.astype(np.int32)))
    return batch
