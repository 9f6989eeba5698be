"""Tests that sequence packing preserves all tokens, respects capacities and uses best fit."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit_decreasing,
    pack_documents,
    compute_training_costs,
)
from claimlake.llm.tokenizer import BatchTokenizer, Vocabulary
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

VOCABULARY = Vocabulary.load()
ENCODING = VOCABULARY.encoding()
TOKENIZER = BatchTokenizer(VOCABULARY)
SMALL_TRAINING_COSTS = compute_training_costs(
    [32, 64, 256], overhead=4, attention_parity=1024
)


def unpack_sequences(sequences):
    chunks_by_doc = defaultdict(list)
    for sequence in sequences:
        tokens = iter(sequence["input_ids"])
        spans = zip(sequence["doc_ids"], sequence["token_starts"], sequence["lengths"])
        for doc_id, start, length in spans:
            chunks_by_doc[doc_id].append((start, [next(tokens) for _ in range(length)]))
        assert next(tokens, None) is None
    return {
        doc_id: [chunk for _, chunk in sorted(chunks)]
        for doc_id, chunks in chunks_by_doc.items()
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t\r  as'1!é漢", max_size=14), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokens, offsets = TOKENIZER.encode(pa.array(texts, pa.string()))
    tokens_per_text = [
        tokens[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert tokens_per_text == [ENCODING.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("remembered_bytes", [0, 200, 1 << 20])
def test_word_cache_does_not_change_tokens(remembered_bytes):
    tokenizer = BatchTokenizer(VOCABULARY, remembered_bytes)
    for text in [generate_text(n % 3, 10 * (n % 5)) for n in range(20)]:
        assert tokenizer.encode(pa.array([text]))[
            0
        ].tolist() == ENCODING.encode_ordinary(text)


def test_assigns_item_to_best_fitting_bin():
    assert [
        packed_bin.items
        for packed_bin in pack_best_fit_decreasing([6, 7, 3, 4], {10: 10})
    ] == [[1, 2], [0, 3]]


def test_opens_bin_with_lowest_cost_per_token():
    assert [
        packed_bin.capacity
        for packed_bin in pack_best_fit_decreasing([6, 6], {8: 8, 12: 12})
    ] == [12]
    assert [
        packed_bin.capacity
        for packed_bin in pack_best_fit_decreasing([6, 6], {8: 8, 12: 17})
    ] == [8, 8]


@given(st.lists(st.integers(1, 256), max_size=60))
def test_packs_each_item_once_using_cheapest_sufficient_capacity(lengths):
    bins = pack_best_fit_decreasing(lengths, SMALL_TRAINING_COSTS)
    assert sorted(item for packed_bin in bins for item in packed_bin.items) == list(
        range(len(lengths))
    )
    for packed_bin in bins:
        assert packed_bin.used == sum(lengths[item] for item in packed_bin.items)
        assert packed_bin.capacity == min(
            size for size in SMALL_TRAINING_COSTS if size >= packed_bin.used
        )


def test_mixed_capacities_cost_less_than_max_capacity_only():
    rng = random.Random(0)
    lengths = [min(8192, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(2000)]
    mixed_bins = pack_best_fit_decreasing(lengths, DEFAULT_COSTS)
    fixed_bins = pack_best_fit_decreasing(lengths, {8192: 1})
    cost = sum(DEFAULT_COSTS[packed_bin.capacity] for packed_bin in mixed_bins)
    assert cost < 0.95 * len(fixed_bins) * DEFAULT_COSTS[8192]
    assert sum(lengths) > 0.99 * sum(packed_bin.capacity for packed_bin in mixed_bins)


def test_sequences_decode_to_original_documents(spark):
    texts = [generate_text(n, n) for n in range(80)] + EDGE_CASE_TEXTS
    texts += [
        generate_text("long", 30_000),
        "漢" * 20_000,
        " " * 20_000,
        "<|endoftext|>",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "shard tokens token_start capacity"
    )
    sequences = collect_rows(
        pack_documents(docs_df, VOCABULARY, SMALL_TRAINING_COSTS, shard_bytes=50_000)
    )
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    assert all(
        len(row["input_ids"]) == row["n_tokens"] <= row["capacity"] for row in sequences
    )
    chunks_by_doc = unpack_sequences(sequences)
    for doc_id, text in enumerate(texts):
        *tokens, last_token = (
            token for chunk in chunks_by_doc[doc_id] for token in chunk
        )
        assert (ENCODING.decode(tokens), last_token) == (
            text or "",
            VOCABULARY.end_of_text,
        )
        assert all(
            len(chunk) == max(SMALL_TRAINING_COSTS)
            for chunk in chunks_by_doc[doc_id][:-1]
        )
    repacked_df = pack_documents(
        docs_df.repartition(5), VOCABULARY, SMALL_TRAINING_COSTS, shard_bytes=50_000
    )
    assert_same_rows(repacked_df, sequences)


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = table(
        spark, [(1, "ka ki"), (1, "ka ki"), (None, "ku")], "doc_id int, text string"
    )
    sequences = collect_rows(pack_documents(docs_df, VOCABULARY))
    assert Counter(doc_id for row in sequences for doc_id in row["doc_ids"]) == {
        1: 2,
        None: 1,
    }


def test_packs_many_identical_rows_in_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    docs_df = table(spark, [(1, "ka ki ku")] * 1000, "doc_id long, text string")
    sequences = collect_rows(pack_documents(docs_df, VOCABULARY, shard_bytes=100))
    assert len({row["sequence_id"] for row in sequences}) == len(sequences) >= 10
    assert sum(len(row["doc_ids"]) for row in sequences) == 1000


def test_empty_input_returns_no_sequences_and_empty_costs_raise(spark):
    assert pack_documents(make_documents_df(spark, []), VOCABULARY).count() == 0
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(make_documents_df(spark, []), VOCABULARY, {})
