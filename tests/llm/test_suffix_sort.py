"""External induced sorting produces correct suffix and LCP arrays under any memory budget."""

import tracemalloc
from itertools import pairwise
from os.path import commonprefix
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from claimlake.llm import suffix_sort
from claimlake.llm.spilling import PriorityQueue, SpillArea
from claimlake.llm.suffix_sort import SuffixSorter
from tests.llm.made_up import generate_text

RUNS_STRATEGY = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4)), max_size=25)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("spill")


@pytest.mark.parametrize(
    "named_symbol_bytes", [1, 1 << 30], ids=["direct names", "induced names"]
)
@settings(deadline=None, max_examples=80)
@given(
    RUNS_STRATEGY,
    st.integers(1, 4),
    st.sampled_from([2_000, 10_000, 1 << 20]),
    st.integers(1, 40),
)
@example([(1, 300)], 1, 10_000, 40)
@example([(symbol, 1) for symbol in [*range(1, 60), *range(60, 0, -1)]], 2, 10_000, 200)
def test_suffix_and_lcp_arrays_match_naive_sort(
    folder, named_symbol_bytes, runs, repeats, memory_bytes, max_lcp
):
    text = [symbol for symbol, length in runs for _ in range(length)] * repeats
    symbol_bytes_patch = mock.patch.object(
        suffix_sort, "_BYTES_PER_NAMED_SYMBOL", named_symbol_bytes
    )
    with symbol_bytes_patch, SpillArea(str(folder), memory_bytes) as spill_area:
        blocks = list(
            SuffixSorter(spill_area).descending([np.array(text, np.uint16)], max_lcp)
        )
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_array = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_array])
    ]
    assert [start for starts, _ in blocks for start in starts] == suffix_array
    assert [n for _, lengths in blocks for n in lengths] == [
        min(n, max_lcp) for n in lcp_array
    ]
    assert not any(folder.iterdir())


def test_shard_exceeding_memory_budget_spills_to_disk(folder):
    text = generate_text(0, 30_000).encode() * 2
    memory_bytes = 2 << 20
    previous_suffix = b"\xff"
    suffix_count = 0
    arrow_peak = 0
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    with SpillArea(str(folder), memory_bytes) as spill_area:
        for starts, _ in SuffixSorter(spill_area).descending(
            [np.frombuffer(text, np.uint8)], 8
        ):
            assert previous_suffix > text[starts[0] :] >= text[starts[-1] :]
            previous_suffix, suffix_count = text[starts[-1] :], suffix_count + len(
                starts
            )
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
    python_peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_count == len(text)
    assert python_peak + arrow_peak < 4 * memory_bytes < spill_area.spilled_bytes / 4


def test_priority_queue_order_is_stable_across_spills(folder):
    priorities = np.random.default_rng(0).integers(0, 9, 1000)
    with SpillArea(str(folder), 500) as spill_area:
        queue, popped = PriorityQueue(spill_area), []
        for row_ids in np.split(np.arange(1000), 10):
            queue.push(pa.record_batch({"row": row_ids}), priorities[row_ids])
        assert any(folder.iterdir())
        while queue:
            popped += queue.pop(20)["row"].to_pylist()
        assert not any(folder.iterdir())
    assert popped == np.argsort(priorities, kind="stable").tolist()
