"""One pass of induced suffix sorting, driven by an external-memory priority queue.

Suffixes with the same first symbol are ordered by their remaining symbols. As suffixes are popped
in sorted order, each can therefore push its predecessor in the text, provided the predecessor
does not start with a smaller symbol. The text itself is never read, because each tuple is
self-contained (Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory", 2013):

- ``position``: start offset of the suffix.
- ``context``: its first symbol, followed by the preceding symbols, nearest first.
- ``run``: length of the leading run of its first symbol.
- ``common``: length of the longest common prefix (LCP) with the previous tuple that has the same
  first symbol and origin.
- ``seeded``: its origin, either an input seed or induced during the pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from claimlake.llm.arrays import expand_indices, lengths_to_offsets, flag_run_starts
from claimlake.llm.spilling import PriorityQueue, SpillArea, stable_argsort

# Sort order for the same first symbol: induced by an earlier step, induced by this step, seeded.
_EARLIER, _HERE, _SEEDED = range(3)
_NO_LIMIT = np.iinfo(np.int32).max


def build_suffix_tuples(
    position: np.ndarray,
    run: np.ndarray,
    lcp: np.ndarray,
    seeded: bool,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    """Build suffix tuples whose contexts are the given slices of ``symbols``."""
    offsets = lengths_to_offsets(lengths)
    symbol_idx = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.record_batch(
        {
            "position": position,
            "context": pa.ListArray.from_arrays(offsets, symbols[symbol_idx]),
            "run": run.astype(np.int32),
            "common": lcp.astype(np.int32),
            "seeded": np.full(len(position), seeded, np.int8),
        }
    )


def induce(
    seeds: Iterable[pa.RecordBatch],
    pivots: np.ndarray,
    spill_area: SpillArea,
    step_rows: int,
) -> Iterator[InductionStep]:
    """Yield the seeds and all suffixes they induce in ascending order, one step at a time.

    Args:
        seeds: suffix tuples, already sorted among those with the same first symbol.
        pivots: sorted boundary symbols, with at most ``step_rows`` suffixes starting between
            consecutive pivots. Each such range is one step. Suffixes that start with a pivot
            are split across as many steps as needed.
        spill_area: spill storage for the priority queue.
        step_rows: approximate number of suffixes held in memory at once.
    """
    queue = PriorityQueue(spill_area)

    def push(tuples: pa.RecordBatch) -> None:
        context = tuples["context"]
        symbol = context.values.to_numpy()[context.offsets.to_numpy()[:-1]]
        bucket = np.searchsorted(pivots, symbol)
        is_pivot = np.searchsorted(pivots, symbol, "right") - bucket
        queue.push(tuples, 3 * bucket + is_pivot * (1 + tuples["seeded"].to_numpy()))

    for tuples in seeds:
        push(tuples)
    upper_bounds = np.append(pivots, np.iinfo(np.int64).max)
    step = None
    while queue:
        pivot_idx, at_pivot = divmod(queue.lowest, 3)
        step = InductionStep(
            queue.pop(step_rows if at_pivot else np.inf), upper_bounds[pivot_idx], step
        )
        push(step.induced)
        yield step


class InductionStep:
    """A batch of popped tuples and the suffixes they induce below the symbol ``upper_bound``.

    All arrays except ``order`` and ``common`` list each tuple followed by its predecessors in
    the text.

    Attributes:
        position, symbol, run: start offset, first symbol and leading run length of each suffix.
        order: indices that sort the suffixes.
        common: in sorted order, the LCP with the previous suffix, which may be in an earlier step.
        induced: tuples to enqueue for later steps.
    """

    def __init__(
        self, tuples: pa.RecordBatch, upper_bound: int, before: InductionStep | None
    ) -> None:
        self._symbols = tuples["context"].values.to_numpy()
        offsets = tuples["context"].offsets.to_numpy().astype(np.int64)
        tuple_idx, self._depth = expand_indices(
            _nondecreasing_run_lengths(self._symbols, offsets, upper_bound)
        )
        self._at = offsets[tuple_idx] + self._depth
        self._context_length = offsets[tuple_idx + 1] - self._at
        input_origin = np.where(tuples["seeded"].to_numpy(), _SEEDED, _EARLIER).astype(
            np.int8
        )
        self._origin = np.where(self._depth > 0, _HERE, input_origin[tuple_idx])
        self.symbol = self._symbols[self._at]
        self.position = tuples["position"].to_numpy()[tuple_idx] - self._depth
        suffix_idx = np.arange(len(tuple_idx))
        repeats = suffix_idx - _run_start_values(
            flag_run_starts(tuple_idx, self.symbol), suffix_idx
        )
        self.run = repeats + np.where(
            repeats == self._depth, tuples["run"].to_numpy()[tuple_idx], 1
        )
        self._preceding = self._symbols.take(self._at + 1, mode="clip")

        self.order, rank = self._sort()
        self.common = self._common_prefixes(
            rank, tuples["common"].to_numpy()[tuple_idx], before
        )
        induces_later = (self._context_length > 1) & (self._preceding >= upper_bound)
        self.induced, self._since_induced = self._induce(induces_later, before)

    @property
    def ends_context(self) -> np.ndarray:
        """Whether each suffix was induced from the last symbol of a context."""
        return (self._origin != _SEEDED) & (self._context_length == 1)

    def mirrored(self) -> pa.RecordBatch:
        """Return the non-seed suffixes as seeds for a pass in the opposite direction.

        Symbols are negated and rows reversed. ``common`` is unchanged, so it refers to the next row.
        """
        sorted_pos = np.flatnonzero(self._origin[self.order] != _SEEDED)[::-1]
        suffix_idx = self.order[sorted_pos]
        has_smaller_predecessor = self._preceding[suffix_idx] < self.symbol[suffix_idx]
        lengths = np.where(has_smaller_predecessor, self._context_length[suffix_idx], 1)
        fields = (
            self.position[suffix_idx],
            self.run[suffix_idx],
            self.common[sorted_pos],
        )
        return build_suffix_tuples(
            *fields, True, -self._symbols, self._at[suffix_idx], lengths
        )

    def _sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order and ranks.

        Ties between suffixes induced in this step are broken by the rank of their successors.
        """
        keys = 3 * self.symbol.astype(np.int64) + self._origin
        order = stable_argsort(keys)
        is_group_start = flag_run_starts(keys[order]) | (self._origin[order] != _HERE)
        rank = np.empty_like(order)
        sorted_pos = np.arange(len(order))
        stride = 1
        while len(sorted_pos):
            rank[order[sorted_pos]] = _run_start_values(is_group_start, sorted_pos)
            sorted_pos = sorted_pos[
                ~(is_group_start & np.append(is_group_start[1:], True))
            ]
            tied = order[sorted_pos]
            keys = rank[tied] * len(order) + rank[tied - stride]
            tie_order = stable_argsort(keys)
            order[sorted_pos], is_group_start, stride = (
                tied[tie_order],
                flag_run_starts(keys[tie_order]),
                2 * stride,
            )
        return order, rank

    def _common_prefixes(
        self, rank: np.ndarray, input_lcp: np.ndarray, before: InductionStep | None
    ) -> np.ndarray:
        """Compute the LCP of adjacent suffixes in sorted order.

        Each pair advances through the text until it differs or reaches input tuples, whose LCP
        values are already known.
        """
        symbol = self.symbol
        origin = self._origin
        run = self.run
        input_lcp = input_lcp[self.order]
        lcp = np.zeros(len(rank), np.int32)
        first = self.order[0]
        if before and before.symbol[last := before.order[-1]] == symbol[first]:
            same_origin = before._origin[last] == origin[first]
            lcp[0] = input_lcp[0] if same_origin else min(before.run[last], run[first])

        sorted_pos = np.arange(1, len(rank))
        left = self.order[:-1]
        right = self.order[1:]
        stride = np.minimum(run, self._depth)
        range_queries = []
        while len(sorted_pos):
            same_symbol = symbol[left] == symbol[right]
            left_origin = origin[left]
            same_origin = left_origin == origin[right]
            mixed_origin = np.flatnonzero(same_symbol & ~same_origin)
            lcp[sorted_pos[mixed_origin]] += np.minimum(
                run[left[mixed_origin]], run[right[mixed_origin]]
            )
            done = np.flatnonzero(same_symbol & same_origin & (left_origin != _HERE))
            range_queries.append(
                (sorted_pos[done], rank[left[done]], rank[right[done]])
            )
            active = np.flatnonzero(same_symbol & same_origin & (left_origin == _HERE))
            sorted_pos = sorted_pos[active]
            left = left[active]
            right = right[active]
            match_length = np.minimum(stride[left], stride[right])
            lcp[sorted_pos] += match_length
            left = left - match_length
            right = right - match_length
        if range_queries:
            sorted_pos, left_rank, right_rank = map(np.concatenate, zip(*range_queries))
            lcp[sorted_pos] += _range_minima(input_lcp, left_rank, right_rank)
        return lcp

    def _induce(
        self, induces_later: np.ndarray, before: InductionStep | None
    ) -> tuple[pa.RecordBatch, tuple[np.ndarray, np.ndarray]]:
        """Induce the predecessors of the suffixes flagged in ``induces_later``.

        Returns their tuples and, per symbol, the minimum LCP since that symbol was last induced.
        The LCP of two adjacent induced suffixes is one more than the minimum LCP over the range
        between the suffixes that induced them.
        """
        sorted_pos = np.flatnonzero(induces_later[self.order])
        sorted_pos = sorted_pos[stable_argsort(self._preceding[self.order[sorted_pos]])]
        suffix_idx = self.order[sorted_pos]
        symbol = self._preceding[suffix_idx]
        is_first = flag_run_starts(symbol)
        range_lcp = _range_minima(
            self.common, np.where(is_first, -1, np.roll(sorted_pos, 1)), sorted_pos
        )

        seen_symbols, min_lcp = (
            before._since_induced if before else (symbol[:0], range_lcp[:0])
        )
        prev_min_lcp = np.zeros(is_first.sum(), np.int32)
        _, current_idx, seen_idx = np.intersect1d(
            symbol[is_first], seen_symbols, True, return_indices=True
        )
        prev_min_lcp[current_idx] = min_lcp[seen_idx]
        range_lcp[is_first] = np.minimum(range_lcp[is_first], prev_min_lcp)

        reverse_cummin = np.append(
            np.minimum.accumulate(self.common[::-1])[::-1], _NO_LIMIT
        )
        is_last = np.roll(is_first, -1)
        seen_symbols, latest_idx = np.unique(
            np.append(symbol[is_last], seen_symbols), return_index=True
        )
        min_lcp = np.append(
            reverse_cummin[sorted_pos[is_last] + 1],
            np.minimum(min_lcp, reverse_cummin[0]),
        )[latest_idx]

        run = np.where(symbol == self.symbol[suffix_idx], self.run[suffix_idx] + 1, 1)
        context = (
            self._symbols,
            self._at[suffix_idx] + 1,
            self._context_length[suffix_idx] - 1,
        )
        tuples = build_suffix_tuples(
            self.position[suffix_idx] - 1, run, range_lcp + 1, False, *context
        )
        return tuples, (seen_symbols[min_lcp > 0], min_lcp[min_lcp > 0])


def _nondecreasing_run_lengths(
    symbols: np.ndarray, offsets: np.ndarray, upper_bound: int
) -> np.ndarray:
    """Return the length of each context's non-decreasing prefix, stopping at ``upper_bound``."""
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = (symbols[1:] < symbols[:-1]) | (symbols[1:] >= upper_bound)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary)[np.cumsum(is_boundary)[offsets[:-1]]] - offsets[:-1]
    )


def _run_start_values(
    is_run_start: np.ndarray, sorted_values: np.ndarray
) -> np.ndarray:
    """Forward-fill each run with its first value."""
    return np.maximum.accumulate(sorted_values * is_run_start)


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[left + 1 : right + 1]`` per range. Ranges must be non-empty."""
    minima = values[right]
    pending = np.flatnonzero(right - left > 1)
    width = 1
    while len(pending):
        low = left[pending] + 1
        high = right[pending] + 1 - width
        minima[pending] = np.minimum(values[low], values[high])
        pending = pending[high - low > width]
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
