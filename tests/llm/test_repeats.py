"""Repeated-substring removal drops exactly the bytes in repeated windows, for any sharding."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from claimlake.llm import queries
from claimlake.llm.repeats import ShardingConfig, remove_repeated_substrings
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    replace_words,
)


def brute_force_remove_repeats(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(t[i : i + width]) for _, t in texts for i in range(len(t) - width + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[hash(text[i : i + width])] > 1:
                removal_mask[i : i + width] = b"x" * width
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "n_removed": removal_mask.count(b"x"),
            "spans": [
                {"start": m.start(), "stop": m.end()}
                for m in re.finditer(b"x+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        }


def make_edge_case_rows(width):
    rng = random.Random(0)
    base = generate_text("base", 300, "щу")
    passage = generate_text("passage", 70)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        "a" * width,
        "b" * (width + 1),
        "cd" * width,
        "e" * 40_000,
    ]
    texts += [replace_words(base, {rng.randrange(300): "zzz"}) for _ in range(10)]
    texts += [
        f"{generate_text(n, 30)} {passage} {generate_text(-n, n)}" for n in range(1, 30)
    ]
    for length in (width - 1, width, width + 1):
        shared = generate_text(length, 99)[:length]
        texts += [f"<{shared}>", f"[{shared}]"]
    split_text = generate_text("halves", 99)[: 2 * width - 2]
    texts += [
        split_text[: width - 1],
        split_text[width - 1 :],
        split_text,
        f"{generate_text(1.5, 60)}|" * 2,
    ]
    texts += ["".join(rng.choices("xy", k=400)) for _ in range(5)]
    edge_case_id_rows = [
        (None, generate_text("n", 50)),
        (0, generate_text("z", 50)),
        *[(-1, generate_text("r", 50))] * 2,
    ]
    return [*enumerate(texts), *edge_case_id_rows]


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (200, ShardingConfig()),
        (200, ShardingConfig(shard_bytes=3000, memory_bytes=200_000, crowd=5)),
        (12, ShardingConfig(anchor_bytes=3, crowd=40)),
        (1, ShardingConfig()),
    ],
)
def test_removal_matches_brute_force(spark, width, sharding):
    rows = make_edge_case_rows(width)
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id int, text string"), "start text_hash shard vote"
    )
    assert_same_rows(
        remove_repeated_substrings(docs, width, sharding),
        brute_force_remove_repeats(rows, width),
    )


def test_finds_repeats_throughout_long_texts(spark):
    long_text = generate_text("long", 350_000)
    rows = list(
        enumerate(
            [
                long_text,
                f"{long_text[-300:]}|{long_text[32_700:33_000]}|{long_text[1000:90_000]}",
            ]
        )
    )
    docs = table(spark, rows, "doc_id long, text string")
    assert_same_rows(
        remove_repeated_substrings(docs), brute_force_remove_repeats(rows, 200)
    )


def test_query_hashes_deduplicated_sample_text(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = list(brute_force_remove_repeats(zip(docs["doc_id"], docs["text"]), 200))
    for row in expected:
        row["n_spans"] = len(row.pop("spans"))
        row["kept_sha256"] = hashlib.sha256(row.pop("kept")).hexdigest()
    assert_same_rows(queries.repeats_removed(spark, sample_dir), expected)


@pytest.mark.parametrize("texts", [[], [None], [generate_text(0, 100)]])
def test_handles_input_without_repeats(spark, texts):
    assert_same_rows(
        remove_repeated_substrings(make_documents_df(spark, texts)),
        brute_force_remove_repeats(enumerate(texts), 200),
    )
