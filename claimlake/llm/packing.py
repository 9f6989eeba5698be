"""Pack documents into training sequences using variable-sized best-fit-decreasing bin packing."""

from __future__ import annotations

import math
import typing
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    byte_view,
    to_binary_array,
    expand_indices,
    lengths_to_offsets,
    iter_text_chunks,
)
from claimlake.llm.documents import BATCH_BYTES, select_id_and_text
from claimlake.llm.tokenizer import BatchTokenizer, Vocabulary

Costs = Mapping[int, float]

SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, doc_ids array<long>,"
    " token_starts array<long>, lengths array<int>, input_ids array<int>"
)

# A shard only exceeds its target size by this factor when skewed by many identical rows.
# Such a shard is packed in chunks.
_OVERSIZED_FACTOR = 8


def compute_training_costs(
    capacities: Iterable[int], overhead: float = 64, attention_parity: float = 32_768
) -> dict[int, float]:
    """Return the compute cost of one sequence of each capacity, in token equivalents.

    Each sequence has a fixed ``overhead``. Attention cost is quadratic in the length, and equals
    the cost of the rest of the model at ``attention_parity`` tokens.
    """
    return {
        size: overhead + size * (1 + size / attention_parity) for size in capacities
    }


DEFAULT_COSTS = compute_training_costs([512, 1024, 2048, 4096, 8192])


@dataclass
class Bin:
    """A packed sequence: its capacity, the number of tokens used, and the indexes of its items."""

    capacity: int
    used: int = 0
    items: list[int] = field(default_factory=list)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    costs: Costs = DEFAULT_COSTS,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into training sequences, one per row, with each token in exactly one sequence.

    Each text is tokenized and terminated with the end-of-text id. A document is split only if it
    exceeds the largest capacity, into pieces of that size plus a remainder. Pieces are
    hash-partitioned into shards of about ``shard_bytes`` of text, in the job's only shuffle, and
    each shard is packed by ``pack_best_fit_decreasing``. The result does not depend on how the
    input is partitioned.

    A null or empty text produces only the end-of-text id. Duplicate rows are each packed, and null
    ids are preserved. Ties in length are broken by id. Other columns are ignored.

    Args:
        docs: a DataFrame with ``doc_id`` and ``text``.
        vocabulary: the tokenizer vocabulary.
        costs: maps each allowed sequence length to the cost of one such sequence.
        shard_bytes: bounds the memory of a task. Larger shards pack slightly tighter.

    Returns:
        ``sequence_id``, ``capacity``, ``n_tokens``, the unpadded ``input_ids``, and the parallel
        arrays ``doc_ids``, ``token_starts`` (offsets within the document) and ``lengths``, with
        one entry per piece in order. Empty input produces no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Packing needs at least one capacity, and only positive ones")
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    pieces = texts.mapInArrow(
        partial(_tokenize_and_split, vocabulary, max(costs)),
        "doc_id long, token_start long, tokens binary",
    )
    shard = F.pmod(
        F.xxhash64(*pieces.columns), F.lit(math.ceil(total_bytes / shard_bytes))
    )
    dtype = vocabulary.dtype

    def pack(
        batches: typing.Iterator[pa.RecordBatch],
    ) -> typing.Iterator[pa.RecordBatch]:
        n_sequences = 0
        for chunk in _buffer_batches(batches, _OVERSIZED_FACTOR * shard_bytes):
            yield (sequences := _pack_pieces(chunk, n_sequences, costs, dtype))
            n_sequences += len(sequences)

    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack, SEQUENCE_SCHEMA)
    )


def pack_best_fit_decreasing(lengths: Sequence[int], costs: Costs) -> list[Bin]:
    """Pack items, longest first, into variable-sized bins.

    Each item goes to the open bin where it leaves the least free space, regardless of bin size. If
    it fits in none, a new bin is opened with the capacity that has the lowest expected cost per
    token. Finally, each bin is downsized to the cheapest capacity that holds its contents.
    """
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    # Remaining items not yet reserved as fillers for an open bin, shortest first.
    unreserved = sorted((length, -item) for item, length in enumerate(lengths))
    for length, negated_index in unreserved[::-1]:
        if unreserved and unreserved[-1] == (length, negated_index):
            unreserved.pop()
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            _, bin_index = open_bins.pop(best_fit)
        else:
            bin_index = len(bins)
            bins.append(Bin(_choose_bin_capacity(length, unreserved, costs)))
        target = bins[bin_index]
        target.items.append(-negated_index)
        target.used += length
        if target.used < target.capacity:
            insort(open_bins, (target.capacity - target.used, bin_index))
    for packed in bins:
        packed.capacity = min(
            sorted(size for size in costs if size >= packed.used), key=costs.get
        )
    return bins


def _choose_bin_capacity(
    length: int, unreserved: list[tuple[int, int]], costs: Costs
) -> int:
    """Return the capacity with the lowest cost per token for a bin whose first item has ``length``.

    The items expected to fill the rest of the bin are removed from ``unreserved`` in place.
    """
    candidates = []
    for size, cost in costs.items():
        free_space = size - length
        fillers = []
        index = len(unreserved)
        while (
            free_space > 0
            and (index := bisect_left(unreserved, (free_space + 1,), hi=index) - 1) >= 0
        ):
            fillers.append(index)
            free_space -= unreserved[index][0]
        if free_space >= 0:
            candidates.append((cost / (size - free_space), size, fillers))
    _, size, fillers = min(candidates)
    for filler in fillers:
        del unreserved[filler]
    return size


def _tokenize_and_split(
    vocabulary: Vocabulary, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = BatchTokenizer(vocabulary)
    end_of_text = vocabulary.end_of_text
    for chunk in iter_text_chunks(batches, BATCH_BYTES):
        tokens, offsets = tokenizer.encode(chunk["text"])
        tokens = np.insert(tokens, offsets[1:], end_of_text)
        offsets += np.arange(len(offsets))
        doc_idx, piece_idx = expand_indices(-(-np.diff(offsets) // longest))
        piece_offsets = np.append(offsets[doc_idx] + piece_idx * longest, len(tokens))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "token_start": piece_idx * longest,
                "tokens": to_binary_array(tokens, piece_offsets).cast(pa.binary()),
            }
        )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) > flush_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.Table.from_batches(buffer)


def _pack_pieces(
    pieces: pa.Table, id_offset: int, costs: Costs, dtype: np.dtype
) -> pa.RecordBatch:
    """Pack pieces from a single shard into sequences, numbered from ``id_offset``."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "token_start", "tokens")]
    )
    lengths = (
        pc.binary_length(pieces["tokens"]).to_numpy().astype(np.int32) // dtype.itemsize
    )
    bins = pack_best_fit_decreasing(lengths.tolist(), costs)
    order = [item for packed in bins for item in packed.items]
    ordered = pieces.take(order).combine_chunks().to_batches()[0]
    n_tokens = np.array([packed.used for packed in bins], np.int32)
    piece_offsets = lengths_to_offsets(np.array([len(packed.items) for packed in bins]))
    tokens = byte_view(ordered["tokens"])[0].view(dtype).astype(np.int32)
    return pa.record_batch(
        {
            "sequence_id": (ordered["shard"][0].as_py() << 32)
            + id_offset
            + np.arange(len(bins)),
            "capacity": np.array([packed.capacity for packed in bins], np.int32),
            "n_tokens": n_tokens,
            "doc_ids": pa.ListArray.from_arrays(piece_offsets, ordered["doc_id"]),
            "token_starts": pa.ListArray.from_arrays(
                piece_offsets, ordered["token_start"]
            ),
            "lengths": pa.ListArray.from_arrays(piece_offsets, lengths[order]),
            "input_ids": pa.ListArray.from_arrays(lengths_to_offsets(n_tokens), tokens),
        }
    )
