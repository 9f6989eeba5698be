"""SimHash fingerprints match a reference implementation, and groups match an all-pairs search."""

import random
import re
import tracemalloc

import pytest
import xxhash

from claimlake.llm import simhash
from tests.comparing import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    replace_words,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("words", [1, 2, 3, 4, 50, 65_537, 65_538])
def test_fingerprint_covers_entire_text(words):
    text = generate_text(words, words).title()
    assert simhash.fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("words", [1, 2, 3, 5])
def test_shingles_span_long_words_and_whitespace_runs(words):
    for word, separator in (("Ka" * 50_000, " "), ("Ka", " \n" * 70_000)):
        text = separator.join(f"{word}{n}" for n in range(words))
        assert simhash.fingerprint(text.encode()) == reference_simhash(text)


def test_fingerprint_peak_memory_is_below_input_size():
    text = generate_text(0, 1000).encode() * 600
    tracemalloc.start()
    try:
        simhash.fingerprint(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < len(text)


def test_groups_match_all_pairs_comparison(spark, split_hot_keys):
    base = generate_text("base", 1500)
    texts = [replace_words(base, {7 * n: "zzz", 11 * n: "yyy"}) for n in range(80)]
    texts += (
        [generate_text(n % 10, 40) for n in range(40)]
        + EDGE_CASE_TEXTS
        + ["É é", "é É"]
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "fingerprint component_id first count"
    )
    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a in ids
        for b in range(a)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    labels = reference_connected_components(ids, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[labels[doc_id]]) > 2
        for doc_id in ids
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", labels[doc_id]) for doc_id in ids
    ]
    assert sorted(simhash.group_near_duplicates(docs, crowd=4).collect()) == expected


@pytest.mark.parametrize(
    ("bits", "crowd"), [(0, 3), (1, 3), (2, 1), (2, 3), (2, 999), (3, 5), (4, 9)]
)
def test_linking_preserves_components_with_large_variant_buckets(spark, bits, crowd):
    rng = random.Random(bits)
    unsigned = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(150):
        flipped_bits = rng.sample(range(64), rng.randint(1, bits + 1))
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {value - 2**63 for value in unsigned}
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual_edges = {
        tuple(row)
        for row in simhash.link_fingerprints(fingerprints_df, bits, crowd).collect()
    }
    all_edges = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= bits
    }
    assert actual_edges <= all_edges
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_linking_preserves_components_with_hot_block(
    spark, split_hot_keys, monkeypatch
):
    rng = random.Random(0)
    unsigned = [rng.getrandbits(48) << 16 for _ in range(150)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        unsigned.append(rng.choice(unsigned) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {value - 2**63 for value in unsigned}
    block_row_counts = []
    original_shared_variants = simhash._shared_variants

    def spy_shared_variants(blocks, masks):
        block_row_counts.append(blocks.count())
        return original_shared_variants(blocks, masks)

    monkeypatch.setattr(simhash, "_shared_variants", spy_shared_variants)
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual_edges = {
        tuple(row) for row in simhash.link_fingerprints(fingerprints_df).collect()
    }
    all_edges = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= 2
    }
    assert block_row_counts == [
        4 * len(fingerprints) - sum(value % 2**16 == 0 for value in fingerprints)
    ]
    assert actual_edges <= all_edges
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_dedup_keeps_min_id_per_group_and_preserves_columns(spark):
    expected_rows = [
        (1, "KA ki ku"),
        (1, "KA ki ku"),
        (3, None),
        (5, "ta"),
        (None, "ka ki ku"),
    ]
    docs = table(
        spark, [(2, "ka\nki  ku"), (4, " "), *expected_rows], "doc_id long, text string"
    )
    result = simhash.drop_near_duplicates(
        with_conflicting_columns(docs, "component_id")
    )
    assert sorted(map(tuple, result.collect()), key=str) == [
        (*r, "component_id") for r in expected_rows
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_rows(simhash.group_near_duplicates(make_documents_df(spark, []))) == []
    )
