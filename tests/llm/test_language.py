"""Tests for the Kneser-Ney character models used in language identification."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimlake.llm import kneser_ney, queries
from claimlake.sources.tables import read_table
from tests.llm.made_up import generate_text, table

EXAMPLE_SCHEMA = "text string, lang string"


def reference_trigrams(text):
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-17
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / (n1 + 2 * n2), 0.1), 0.9) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize("symbols_at_once", [7, 1 << 20])
def test_cross_entropy_matches_reference_implementation(monkeypatch, symbols_at_once):
    monkeypatch.setattr(kneser_ney, "_SYMBOLS_AT_ONCE", symbols_at_once)
    counts = Counter(reference_trigrams(generate_text(0, 80, "or")))
    ngrams = np.array([list(map(ord, ngram)) for ngram in counts], np.uint32)
    model = kneser_ney.estimate_model(ngrams, np.array(list(counts.values())))
    texts = [
        "",
        generate_text(1, 20, "or"),
        "12 !",
        "Ö",
        "...Qué, TAL?",
        generate_text(2, 9, "щу"),
    ]
    entropies, symbol_counts = kneser_ney.compute_cross_entropies(
        [model], 3, pa.array(texts)
    )
    for text, entropy, count in zip(texts, entropies[:, 0], symbol_counts):
        bits = [
            -math.log2(reference_probability(counts, ngram))
            for ngram in reference_trigrams(text)
        ]
        assert (count, entropy * count) == (
            len(bits),
            pytest.approx(sum(bits), rel=1e-6),
        )
