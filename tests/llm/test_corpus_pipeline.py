"""Tests that each pipeline stage is applied and clean documents reach the packed sequences."""

import pytest

import corpus_pipeline
from claimlake.llm.simhash import fingerprint
from claimlake.llm.tokenizer import Vocabulary
from claimlake.runtime import materialize_as_table
from tests.comparing import collect_rows
from tests.llm.made_up import (
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    replace_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text("footer", 8)
ITEM = generate_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_documents_df(spark, [ITEM, None]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_packs_only_clean_documents_with_footer_removed(spark, folder):
    clean_texts = [generate_text(n, 80) for n in range(60)]
    texts = [f"{text}\n{FOOTER}" for text in clean_texts]
    texts += [None, "", "123", FOOTER, clean_texts[0].upper(), clean_texts[1]]
    texts.append(
        f"{generate_text('x', 50)} {replace_words(ITEM, {9: 'kuku', 19: 'kuku'})}"
    )
    rows = [
        (n, text, "ka" if n else None, "a", len(text or ""))
        for n, text in enumerate(texts)
    ]
    rows.append((99, generate_text(0, 80, "щу"), None, None, None))
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    decode = Vocabulary.load().encoding().decode
    packed_docs = {}
    for sequence in collect_rows(corpus_pipeline.run(spark, folder)):
        tokens = sequence["input_ids"]
        for doc_id, length in zip(sequence["doc_ids"], sequence["lengths"]):
            packed_docs[doc_id], tokens = decode(tokens[: length - 1]), tokens[length:]
    assert packed_docs == dict(enumerate(clean_texts))


def make_near_duplicate(lines, seed):
    """Join the lines into a text with one word replaced, chosen by ``seed``."""
    line_index = seed % len(lines)
    replacements = {seed % 37: generate_text(f"edit {seed}", 1)}
    return "\n".join(
        [
            *lines[:line_index],
            replace_words(lines[line_index], replacements),
            *lines[line_index + 1 :],
        ]
    )


def test_large_duplicate_clusters_each_keep_one_intact_document(spark, folder):
    exact_dup_lines, near_dup_lines = (
        [generate_text(f"{name} {n}", 100) for n in range(6)] for name in "xy"
    )
    clean_texts = [
        *(generate_text(n, 80) for n in range(40)),
        "\n".join(exact_dup_lines),
        "\n".join(near_dup_lines),
    ]
    original_hash = fingerprint(clean_texts[-1].encode())
    variants = (make_near_duplicate(near_dup_lines, n) for n in range(200))
    near_duplicates = [
        text
        for text in variants
        if (fingerprint(text.encode()) ^ original_hash).bit_count() <= 2
    ]
    texts = [
        f"{text}\n{FOOTER}"
        for text in clean_texts + [clean_texts[-2]] * 39 + near_duplicates[:39]
    ]
    assert len(texts) == 120
    rows = [(n, text, "ka", "ab"[n % 2], len(text)) for n, text in enumerate(texts)]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    decode = Vocabulary.load().encoding().decode
    packed_docs = []
    for sequence in collect_rows(corpus_pipeline.run(spark, folder)):
        tokens = sequence["input_ids"]
        for doc_id, length in zip(sequence["doc_ids"], sequence["lengths"]):
            packed_docs.append((doc_id, decode(tokens[: length - 1])))
            tokens = tokens[length:]
    assert sorted(packed_docs) == list(enumerate(clean_texts))


def test_removes_templates_and_rare_footers_but_leaves_duplicates_intact(spark, folder):
    lines = [generate_text("first", 60), generate_text("second", 60)]
    template = generate_text("template", 60)
    pages = [("few", lines[0], lines[0])] * 3
    pages += [
        ("edited", make_near_duplicate(lines, n), make_near_duplicate(lines, n))
        for n in range(50)
    ]
    pages += [
        ("templated", f"{template}\n{generate_text(n, 40)}", generate_text(n, 40))
        for n in range(50)
    ]
    pages += [
        ("small", f"{generate_text(n, 80)}\n{FOOTER}", generate_text(n, 80))
        for n in range(3)
    ]
    rows = [
        (n, text, "ka", source, len(text)) for n, (source, text, _) in enumerate(pages)
    ]
    cleaned_df = corpus_pipeline.cut_boilerplate(
        spark, table(spark, rows, DOCUMENT_SCHEMA), folder
    )
    assert [row["text"] for row in collect_rows(cleaned_df.orderBy("doc_id"))] == [
        page[2] for page in pages
    ]


@pytest.mark.parametrize(
    ("stage", "expected"),
    list(
        zip(
            corpus_pipeline.STAGES,
            [[3, 3, 4, None], [1, 2, 3, 3, 4, None], [1, 3, 3, 4, None]],
        )
    )
    + [(corpus_pipeline.STAGES[3], [1, 2, 3, 3, 4, None])],
    ids=[name for name, _ in corpus_pipeline.STAGES[:4]],
)
def test_filter_stage_passes_edge_case_rows_through_unchanged(
    spark, folder, stage, expected
):
    texts = [
        (1, None),
        (2, ""),
        (3, "kata"),
        (3, "kata"),
        (4, generate_text(0, 200_000)),
        (None, "kimi"),
    ]
    base_df = table(spark, [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA)
    docs_df = with_conflicting_columns(
        base_df, "row score rejected n_lines_removed component_id seed"
    )
    filtered_df = materialize_as_table(stage[1](spark, docs_df, folder))
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.exceptAll(docs_df).isEmpty()
    assert (
        sorted((row.doc_id for row in filtered_df.select("doc_id").collect()), key=str)
        == expected
    )


def test_empty_corpus_returns_no_sequences(spark, folder):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
