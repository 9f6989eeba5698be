"""Post-build data quality checks on the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import PATIENT, Tables
from claimlake.functions import money
from claimlake.operators.reshape import union_by_name

# Foreign keys of the star schema, as (fact table, dimension table, join key).
FOREIGN_KEYS = (
    ("fact_claims", "dim_patient", "patient_key"),
    ("fact_claims", "dim_provider", "provider_key"),
    ("fact_claims", "dim_date", "date_key"),
    ("fact_prescriptions", "dim_patient", "patient_key"),
    ("fact_prescriptions", "dim_date", "date_key"),
)

# Tables to reconcile, as (fact table, silver source table, shared amount column).
FACT_SOURCES = (
    ("fact_claims", "claims_unified", "payment_amount"),
    ("fact_prescriptions", "prescriptions_clean", "total_cost"),
)

# These checks fail on duplicate IDs in the source data. Any other failure means a broken build.
SOURCE_CHECKS = ("claim_key_unique", "prescription_key_unique")


def check_referential_integrity(gold: Tables) -> DataFrame:
    """Count, per foreign key, the fact rows whose key is null or missing from the dimension."""
    return union_by_name(
        count_orphans(gold[fact], gold[dimension], key).selectExpr(
            f"'{fact}' AS fact_table", f"'{dimension}' AS dimension_table", "*"
        )
        for fact, dimension, key in FOREIGN_KEYS
    )


def count_orphans(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return one row of ``fact_rows``, ``null_keys``, ``orphan_rows``, distinct ``orphan_keys``."""
    all_keys = fact.selectExpr(key, "true AS is_fact").union(
        dimension.selectExpr(key, "false")
    )
    key_stats = all_keys.groupBy(key).agg(
        F.expr("count_if(is_fact) AS facts"),
        F.expr(f"{key} IS NOT NULL AND every(is_fact) AS is_orphan"),
    )
    return key_stats.selectExpr(
        "coalesce(sum(facts), 0) AS fact_rows",
        f"coalesce(sum(facts) FILTER (WHERE {key} IS NULL), 0) AS null_keys",
        "coalesce(sum(facts) FILTER (WHERE is_orphan), 0) AS orphan_rows",
        "count_if(is_orphan) AS orphan_keys",
    )


def run_gold_checks(silver: Tables, gold: Tables) -> DataFrame:
    """Return the ``checked`` and ``violations`` counts and ``passed`` flag per ``check_name``."""
    claim_key_counts = _count_by_key(
        gold["fact_claims"], ["clm_id", "claim_type", "segment"]
    )
    prescription_key_counts = _count_by_key(gold["fact_prescriptions"], ["pde_id"])
    version_key_counts = _count_by_key(gold["dim_patient"], ["patient_version_key"])
    results = [
        _count_violations(
            claim_key_counts.dropna(subset="clm_id"),
            {"claim_key_unique": "occurrences > 1"},
        ),
        _count_violations(
            prescription_key_counts.dropna(subset="pde_id"),
            {"prescription_key_unique": "occurrences > 1"},
        ),
        _count_violations(
            _summarize_patient_history(gold["dim_patient"]),
            {
                "one_current_version": "current_versions != 1",
                "contiguous_versions": "breaks > 0",
            },
        ),
        _count_violations(
            version_key_counts,
            {"version_key_unique": "occurrences > 1"},
            weight="occurrences",
        ),
        _count_violations(
            _reconcile_facts(silver, gold),
            {"rows_match": "extra_rows != 0", "amounts_match": "extra_amount != 0"},
        ),
    ]
    return union_by_name(results).selectExpr("*", "violations = 0 AS passed")


def _count_violations(
    df: DataFrame, failure_conditions: dict[str, str], weight: str = "1"
) -> DataFrame:
    """Return one row per check, given a mapping of check names to SQL failure conditions."""
    check_structs = ", ".join(
        f"""('{name}' AS check_name, coalesce(sum({weight}), 0) AS checked,
            coalesce(sum({weight}) FILTER (WHERE {condition}), 0) AS violations)"""
        for name, condition in failure_conditions.items()
    )
    return df.selectExpr(f"inline(array({check_structs}))")


def _count_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.expr("count(*) AS occurrences"))


def _summarize_patient_history(dim_patient: DataFrame) -> DataFrame:
    """Count each patient's ``current_versions`` and ``breaks`` (version gaps or overlaps)."""
    # Boundary n (the `seam` column) is where version n must end and version n + 1 must start.
    # Grouping by boundary compares adjacent versions without sorting a patient's history.
    endpoints = dim_patient.selectExpr(
        PATIENT,
        """stack(2, patient_version - 1, effective_start_date, false,
            patient_version, effective_end_date, is_current) AS (seam, day, is_open)""",
    )
    boundaries = endpoints.groupBy(PATIENT, "seam").agg(
        F.expr("count_if(is_open) AS current_versions"),
        F.expr("count(*) = 2 AND count(day) = 2 AND min(day) = max(day) AS is_tight"),
    )
    # A valid history has exactly two unmatched boundaries: its start and its end.
    return boundaries.groupBy(PATIENT).agg(
        F.expr("sum(current_versions) AS current_versions"),
        F.expr("count_if(NOT is_tight) - 2 AS breaks"),
    )


def _reconcile_facts(silver: Tables, gold: Tables) -> DataFrame:
    """Compute the row count and amount differences (gold minus silver) for each fact table."""
    signed_totals = union_by_name(
        df.select(
            F.lit(fact).alias("fact_table"),
            F.expr(f"{sign} * count(*) AS extra_rows"),
            (F.bround(F.expr(money.total_or_zero(amount_column)), 2) * sign).alias(
                "extra_amount"
            ),
        )
        for fact, source, amount_column in FACT_SOURCES
        for sign, df in ((1, gold[fact]), (-1, silver[source]))
    )
    return signed_totals.groupBy("fact_table").agg(
        F.expr("sum(extra_rows) AS extra_rows"),
        F.expr("sum(extra_amount) AS extra_amount"),
    )
