"""Tests that a line is removed if and only if it appears on too many pages of the same site."""

import pytest

from claimlake.llm import queries
from claimlake.llm.boilerplate import drop_boilerplate, extract_host
from claimlake.operators.dedup import MAX_BROADCAST_KEYS_SETTING
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_pages_df(spark, pages):
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    return table(spark, rows, "doc_id long, source string, text string")


def get_cleaned_texts(spark, pages, **kwargs):
    cleaned_df = drop_boilerplate(make_pages_df(spark, pages), **kwargs)
    return [row["text"] for row in collect_rows(cleaned_df.orderBy("doc_id"))]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_line_frequency_is_computed_per_site(spark, configure, broadcast_keys):
    configure(MAX_BROADCAST_KEYS_SETTING, broadcast_keys)
    small_site = [
        ("a", "menu\none\n menu\r"),
        ("a", "two\n\nmenu"),
        ("a", "three\n\nthree\nthree"),
    ]
    at_threshold = [("b", "menu\nfour"), ("b", "menu"), ("b", None), ("b", "")]
    null_host = [(None, "footer"), (None, "footer")]
    assert get_cleaned_texts(
        spark, small_site + at_threshold + null_host, ratio=0.5, min_pages=2
    ) == [
        *("one", "two\n", "three\n\nthree\nthree"),
        *("menu\nfour", "menu", None, ""),
        *("", ""),
    ]


def test_site_below_min_pages_is_unchanged(spark):
    assert get_cleaned_texts(spark, [("a", "one"), ("a", "one")]) == ["one", "one"]


@pytest.mark.parametrize("longest", [7, 8, 9, 150_000])
def test_removes_boilerplate_of_any_length_between_content_lines(spark, longest):
    menus = {
        count: "\n".join(f"menu {n}" for n in range(count))
        for count in (1, 2, 3, longest)
    }
    pages = [
        (f"{count}", f"a{n}\n{menu}\nz{n}")
        for count, menu in menus.items()
        for n in range(3)
    ]
    assert get_cleaned_texts(spark, pages) == [f"a{n}\nz{n}" for n in range(3)] * len(
        menus
    )


def test_groups_pages_by_url_host(spark):
    urls = [
        "http://www.Example.org/a",
        "https://example.org:81/b?c",
        "http://b.example.org",
        "::",
    ]
    texts = get_cleaned_texts(
        spark, [(url, "menu") for url in urls], host=extract_host("source"), min_pages=2
    )
    assert texts == ["", "", "menu", "menu"]


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    extra_columns = "lines kept here page unwanted host_hash"
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [("a", "menu")] * 3), f"{extra_columns} n_lines"
    ).drop("doc_id")
    expected = {"source": "a", "text": "", "n_lines": 1, "n_lines_removed": 1}
    assert (
        collect_rows(drop_boilerplate(pages_df))
        == [expected | {n: n for n in extra_columns.split()}] * 3
    )
    assert drop_boilerplate(pages_df.limit(0)).count() == 0


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    long_text = "\n".join(generate_text(line % 20_000, 5) for line in range(50_000))
    texts = [
        *EDGE_CASE_TEXTS * 9,
        long_text,
        *(f"{generate_text(n % 7, 5)}\n{generate_text(n, 9)}" for n in range(90)),
    ]
    pages_df = make_pages_df(
        spark, [([None, "a", "b"][n % 3], text) for n, text in enumerate(texts)]
    )
    pages_df.write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        expected = run_sql(data_dir, queries.TEXTS_WITHOUT_BOILERPLATE_SQL)
        assert any(row["n_lines_removed"] for row in expected)
        assert_same_rows(queries.texts_without_boilerplate(spark, data_dir), expected)
