"""A document quality classifier: a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.documents import sanitize_text
from claimlake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from claimlake.runtime import materialize

# SQL expression for each feature, over text, words and lines. The n_* counts are at least 1.
STATISTICS = {
    "word_count": "size(words)",
    "chars_per_word": "n_chars / n_words",
    "words_per_line": "size(words) / n_lines",
    "upper_case_share": r"regexp_count(text, r'\p{Lu}') / n_chars",
    "digit_share": "regexp_count(text, '[0-9]') / n_chars",
    "stops_per_word": "regexp_count(text, '[.,;:]') / n_words",
    "symbols_per_word": "regexp_count(text, '[!#$%&*+<=>?@^_{|}~]') / n_words",
    "short_word_share": "size(filter(words, word -> length(word) BETWEEN 2 AND 3)) / n_words",
    "distinct_word_share": "size(array_distinct(words)) / n_words",
    "distinct_pair_share": """size(array_distinct(
        transform(words, (word, at) -> xxhash64(word, get(words, at + 1))))) / n_words""",
    "distinct_line_share": "size(array_distinct(lines)) / n_lines",
    "closed_line_share": "size(filter(lines, line -> endswith(rtrim(line), '.'))) / n_lines",
}

_TRAINING_TASKS = 4


def with_statistics(df: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` over each full ``text``, keeping the input in the struct ``row``."""
    tokenized = df.select(F.struct("*").alias("row"), sanitize_text()).selectExpr(
        "*",
        r"array_remove(split(text, r'\s+'), '') AS words",
        r"array_remove(split(text, '\n'), '') AS lines",
    )
    with_counts = tokenized.selectExpr(
        "*",
        "greatest(length(text), 1) AS n_chars",
        "greatest(size(words), 1) AS n_words",
        "greatest(size(lines), 1) AS n_lines",
    )
    features = (
        F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()
    )
    # The generator blocks predicate pushdown, so filtering on the score does not rescan the text.
    return with_counts.select("row", F.inline(F.array(F.struct(*features))))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 0.005,
) -> RuleEnsemble:
    """Fit a rule ensemble on the text statistics of labelled documents.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored.
    Duplicate rows count once, and a document with both labels is an example of each class.

    Args:
        docs: a DataFrame with ``doc_id`` and ``text``.
        labels: a DataFrame with ``doc_id`` and ``quality``.
        max_examples: the maximum number of labels to train on, sampled by a hash of the id. Bounds
            the training cost and the size of the labels broadcast for the join with ``docs``.
        penalty: the lasso (L1) regularization strength.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    ).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled = (
        valid_labels.distinct()
        .orderBy(_doc_id_hash(), "doc_id", "label")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    examples = with_statistics(labelled).select("row.doc_id", "row.label", *STATISTICS)
    # Fixed partitioning and sort order make the forest's sampling independent of the input layout.
    partitioned = examples.repartition(_TRAINING_TASKS, "doc_id").distinct()
    train_df = materialize(
        partitioned.sortWithinPartitions(*examples.columns).coalesce(_TRAINING_TASKS)
    )
    return fit_rule_ensemble(train_df, list(STATISTICS), penalty=penalty)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of quality 1, and ``predicted``, 1 if ``score >= threshold``.

    Scoring uses only the full ``text`` and runs in the JVM without a shuffle. A null text is scored
    as empty. Each input row produces one output row. Other columns pass through, except that
    existing ``score`` and ``predicted`` columns are replaced.
    """
    passthrough = [
        name for name in docs.columns if name.lower() not in ("score", "predicted")
    ]
    scored = with_statistics(docs).select(
        *(F.col("row")[name].alias(name) for name in passthrough),
        model.probability().alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _doc_id_hash() -> Column:
    return F.xxhash64("doc_id")
