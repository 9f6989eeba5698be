"""Tests that spaced-seed matching finds the same overlaps as a brute-force alignment search."""

import random
import re
import unicodedata
from itertools import combinations, groupby

import pytest

from claimlake.llm.decontamination import SeedFamily, decontaminate, find_overlaps
from claimlake.operators.dedup import MAX_BROADCAST_KEYS_SETTING
from tests.comparing import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    replace_words,
)

BENCHMARK_ITEM = generate_text("item", 13)


def items(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def tokenize_normalized(text):
    return re.findall(
        r"[漢字]|[^\W漢字]+", unicodedata.normalize("NFKC", text).casefold()
    )


def brute_force_contamination(texts, benchmark):
    for doc_id, words in enumerate(tokenize_normalized(text or "") for text in texts):
        item_id_by_position = {}
        for item_id, item in enumerate(
            tokenize_normalized(text or "") for text in benchmark
        ):
            width, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
            for start in range(len(words) - width + 1 if width >= 7 else 0):
                window = words[start : start + width]
                alignments = (
                    item[offset : offset + width]
                    for offset in range(len(item) - width + 1)
                )
                if any(
                    sum(map(str.__ne__, window, item_window)) <= max_mismatches
                    for item_window in alignments
                ):
                    item_id_by_position = (
                        dict.fromkeys(range(start, start + width), item_id)
                        | item_id_by_position
                    )
        for is_covered, span in groupby(
            range(len(words)), item_id_by_position.__contains__
        ):
            if is_covered and (positions := list(span)):
                yield doc_id, min(map(item_id_by_position.get, positions)), positions[
                    0
                ], len(positions)


@pytest.mark.parametrize("crowd", [0, 16])
def test_matches_with_two_substitutions_but_not_three(spark, crowd):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        replace_words(BENCHMARK_ITEM, dict.fromkeys(positions, "zzz"))
        for positions in substitutions
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), items(spark, [BENCHMARK_ITEM]), crowd=crowd
    )
    assert sorted(row["doc_id"] for row in collect_rows(overlaps_df)) == list(range(78))


@pytest.mark.parametrize("crowd", [0, 1, 16])
def test_overlaps_match_brute_force(spark, crowd):
    rng = random.Random(0)
    benchmark = [
        generate_text(n, n) for n in (3, 6, 7, 12, 13, 14, 30, 60, 60)
    ] + EDGE_CASE_TEXTS
    benchmark += ["la " * 30, "漢字" * 4, BENCHMARK_ITEM, *benchmark[6:8]]
    texts = [
        *EDGE_CASE_TEXTS,
        "ＬＡ " * 200,
        "字漢" * 9,
        BENCHMARK_ITEM[:40],
        BENCHMARK_ITEM[40:],
    ]
    texts += [separator.join(benchmark[7:1:-1]) for separator in (" ", " zzz ")]
    for i in range(90):
        replacements = {rng.randrange(60): "zzz" for _ in range(i % 12)}
        passage = replace_words(benchmark[i % 9], replacements)
        texts.append(
            f"{generate_text(-i, i % 4)} {passage.upper()}, {generate_text(0.5, i % 3)}"
        )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "seed around position item_id id width"
    )
    overlaps_df = find_overlaps(
        docs_df,
        with_conflicting_columns(items(spark, benchmark), "doc_id seed"),
        crowd=crowd,
    )
    assert (
        sorted(overlaps_df.collect())
        == sorted(brute_force_contamination(texts, benchmark))
        != []
    )


def test_shared_template_alone_is_not_an_overlap(spark):
    template = generate_text("template", 9)
    count = 4000
    benchmark = [f"{template} a{n} b{n} c{n} d{n}" for n in range(count)]
    texts = [
        f"{template} a{n} x{n} {'y' if n % 100 else 'c'}{n} z{n}" for n in range(count)
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), items(spark, benchmark)
    )
    assert sorted(overlaps_df.collect()) == [
        (n, n, 0, 13) for n in range(0, count, 100)
    ]


def test_finds_overlap_at_end_of_long_document(spark):
    docs_df = make_documents_df(
        spark, [f"{generate_text('long', 400_000)} {BENCHMARK_ITEM}"]
    )
    expected = {"doc_id": 0, "item_id": 0, "first_word": 400_000, "n_words": 13}
    assert collect_rows(find_overlaps(docs_df, items(spark, [BENCHMARK_ITEM]))) == [
        expected
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_uncontaminated_rows_are_unchanged(spark, configure, broadcast_keys):
    configure(MAX_BROADCAST_KEYS_SETTING, broadcast_keys)
    clean_rows = [(2, None), (3, "ka"), (3, "ka"), (None, "ki")]
    docs_df = table(
        spark,
        [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), *clean_rows],
        "doc_id int, text string",
    )
    decontaminated_df = decontaminate(
        with_conflicting_columns(docs_df, "row"),
        items(spark, [BENCHMARK_ITEM, BENCHMARK_ITEM]),
    )
    assert sorted(map(tuple, decontaminated_df.collect()), key=str) == [
        (*row, "row") for row in clean_rows
    ]


def test_empty_input_returns_no_overlaps(spark):
    assert (
        find_overlaps(
            make_documents_df(spark, [BENCHMARK_ITEM]), items(spark, [])
        ).count()
        == 0
    )
    assert (
        find_overlaps(
            make_documents_df(spark, []), items(spark, [BENCHMARK_ITEM])
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask finds"):
        SeedFamily(masks=("1111111",))
