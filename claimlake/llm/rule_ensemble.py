"""Sparse rule ensembles (Friedman and Popescu, 2008) that run as plain column expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.quoting import identifier, quote_identifiers

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    """A comparison of one column with a constant."""

    column: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"{identifier(self.column)} {self.operator} {self.threshold!r}D"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    @classmethod
    def of_path(cls, path: Sequence[Condition]) -> Rule:
        """Build a rule from a tree path, keeping the last (strictest) condition per column and operator."""
        strictest = {
            (condition.column, condition.operator): condition for condition in path
        }
        return cls(tuple(sorted(strictest.values())))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic regression model that uses rules as binary features."""

    intercept: float
    weights: dict[Rule, float]

    def to_sql(self) -> str:
        """Return the probability of label 1 as a Spark SQL expression over the feature columns."""
        terms = [
            f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return f"1 / (1 + exp(-{_balanced_sum_sql([f'{self.intercept!r}D', *terms])}))"

    def probability(self) -> Column:
        """Return the ``to_sql`` expression as a Column."""
        return F.expr(self.to_sql())


def fit_rule_ensemble(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    num_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 0.005,
) -> RuleEnsemble:
    """Train a random forest, extract a rule per node path, and fit the rule weights with lasso.

    Unless both classes are present, the model has no rules and predicts the smoothed positive rate.

    Args:
        train_df: non-null numeric ``feature_cols`` and a ``label`` of 0 or 1. It is scanned
            several times, so it should be materialized or cached.
        feature_cols: the columns that rules may reference.
        num_trees: the number of trees used to generate candidate rules.
        max_depth: the maximum number of conditions in a rule.
        penalty: the L1 regularization strength. Higher values keep fewer rules.
    """
    num_rows, num_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    rules = (
        _generate_candidate_rules(train_df, feature_cols, num_trees, max_depth)
        if 0 < num_positive < num_rows
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((num_positive + 1) / (num_rows - num_positive + 1)), {}
        )
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, maxIter=60, tol=1e-5
    )
    model = lasso.fit(_assemble_features(train_df, ", ".join(map(str, rules))))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def parse_tree_rules(debug_string: str, feature_cols: Sequence[str]) -> Iterator[Rule]:
    """Parse an MLlib ``toDebugString`` and yield a rule for the path to each non-root node."""
    path: dict[int, Condition] = {}
    for indent, feature_idx, operator, threshold in _BRANCH_PATTERN.findall(
        debug_string
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_cols[int(feature_idx)], operator, float(threshold)
        )
        yield Rule.of_path(list(path.values()))


def _generate_candidate_rules(
    train_df: DataFrame, feature_cols: Sequence[str], num_trees: int, max_depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=0,
    )
    model = forest.fit(_assemble_features(train_df, quote_identifiers(feature_cols)))
    return sorted(set(parse_tree_rules(model.toDebugString, feature_cols)))


def _assemble_features(train_df: DataFrame, features_sql: str) -> DataFrame:
    vector = array_to_vector(F.expr(f"CAST(array({features_sql}) AS ARRAY<DOUBLE>)"))
    return train_df.select(vector.alias("features"), "label")


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum of logarithmic depth, since Spark traverses expression trees recursively."""
    if len(terms) == 1:
        return f"({terms[0]})"
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
