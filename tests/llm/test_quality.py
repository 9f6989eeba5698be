"""Tests that the rule ensemble is sparse, accurate on held-out data and needs no Python UDFs."""

import math

import pytest

from claimlake.llm import queries
from claimlake.llm.quality import score_quality, train_quality_model, with_statistics
from claimlake.llm.rule_ensemble import (
    Condition,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    parse_tree_rules,
)
from claimlake.sources.tables import read_table
from tests.comparing import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
SHORT_TEXT_RULE = Rule((Condition("word_count", "<=", 3.5),))


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    labelled_rows = collect_rows(
        scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id", "left")
    )
    assert len(labelled_rows) == read_table(spark, sample_dir, "documents").count()
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in labelled_rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in labelled_rows if row["held_out"] and row["quality"] == label
        ]
        assert (
            sum(row["predicted"] == label for row in held_out_rows)
            >= 0.9 * len(held_out_rows)
            > 0
        )


def test_parses_decision_path_of_each_tree_node_into_a_rule():
    debug_string = """
    If (feature 0 <= 2.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 2.5)
     Predict: 0.0"""
    assert list(map(str, parse_tree_rules(debug_string, ["x"]))) == [
        "`x` <= 2.5D",
        "`x` <= 0.0001D",
        "`x` <= 2.5D AND `x` > 0.0001D",
        "`x` > 2.5D",
    ]


def test_lasso_selects_few_rules_and_recovers_conjunction(spark):
    grid_df = spark.range(1000).selectExpr(
        "id % 10 AS x", "id DIV 10 % 10 AS y", "id DIV 100 AS z"
    )
    train_df = grid_df.selectExpr("*", "double(x > 4 AND y < 7) AS label")
    model = fit_rule_ensemble(train_df, ["x", "y", "z"], penalty=0.02)
    top_rule = max(model.weights, key=model.weights.get)
    assert str(top_rule) == "`x` > 4.5D AND `y` <= 6.5D" and len(model.weights) <= 5
    assert train_df.filter(f"({model.to_sql()} > 0.5) != (label = 1)").isEmpty()


def test_statistics_are_computed_over_full_text(spark):
    texts = ["Ab ab ab ab.\nX1 !\nX1 !\n", generate_text(0, 200_000) + " #" * 200_000]
    short_stats, long_stats = collect_rows(
        with_statistics(make_documents_df(spark, texts)).orderBy("row").drop("row")
    )
    assert short_stats == {
        "word_count": 8,
        "chars_per_word": 23 / 8,
        "words_per_line": 8 / 3,
        "upper_case_share": 3 / 23,
        "digit_share": 2 / 23,
        "stops_per_word": 1 / 8,
        "symbols_per_word": 2 / 8,
        "short_word_share": 6 / 8,
        "distinct_word_share": 5 / 8,
        "distinct_pair_share": 7 / 8,
        "distinct_line_share": 2 / 3,
        "closed_line_share": 1 / 3,
    }
    assert (long_stats["word_count"], long_stats["symbols_per_word"]) == (400_000, 0.5)


def test_scores_all_rows_without_shuffle_or_python_udf(spark, capsys):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "row words word_count Score"
    )
    scored_df = score_quality(
        docs_df, RuleEnsemble(0.0, {SHORT_TEXT_RULE: -2.0}), threshold=0.5
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "row",
        "words",
        "word_count",
        "score",
        "predicted",
    ]
    rows = collect_rows(scored_df.orderBy("doc_id"))
    assert [row["predicted"] for row in rows] == [0, 0, 0, 0, 0, 1, 0] * 2
    assert rows[0]["score"] == rows[1]["score"] == pytest.approx(1 / (1 + math.exp(2)))
    scored_df.explain()
    assert not {"Exchange", "ArrowEvalPython"} & set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("labels", "odds"), [([], 1), ([(0, 1), (0, 1), (1, None), (None, 0), (99, 0)], 2)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, odds):
    model = train_quality_model(
        make_documents_df(spark, EDGE_CASE_TEXTS), table(spark, labels, LABEL_SCHEMA)
    )
    assert model == RuleEnsemble(math.log(odds), {})
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_identical_texts_with_conflicting_labels_produce_no_rules(spark):
    labels_df = table(spark, [(n, n % 2) for n in range(8)], LABEL_SCHEMA)
    assert train_quality_model(
        make_documents_df(spark, ["ka"] * 8), labels_df
    ) == RuleEnsemble(0, {})
