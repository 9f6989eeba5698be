"""Surrogate keys for the star schema.

Each key is derived from the natural key alone, so fact tables need no dimension lookups and
reruns produce the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.feeds import PATIENT
from claimlake.functions.quoting import identifier


def patient_key() -> Column:
    """Return the durable key shared by all versions of a patient, or null for a null ID."""
    return F.expr(f"md5({PATIENT}) AS patient_key")


def patient_version_key() -> Column:
    """Return the surrogate key of a patient version."""
    return F.expr(
        f"concat(md5({PATIENT}), '-', patient_version) AS patient_version_key"
    )


def provider_key() -> Column:
    """Return the surrogate key of a facility, or null if the claim has no provider number."""
    return F.expr("md5(nullif(prvdr_num, '')) AS provider_key")


def diagnosis_key() -> Column:
    """Return the surrogate key of a diagnosis code."""
    return F.expr("md5(diagnosis_code) AS diagnosis_key")


def date_key(date_col: str) -> Column:
    """Convert a date column to a ``yyyyMMdd`` integer key."""
    date_expr = identifier(date_col)
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}) AS date_key"
    )


def diagnosis_category(code_col: str) -> Column:
    """Return the category of a diagnosis code, which is its first three characters."""
    return F.expr(f"substr({identifier(code_col)}, 1, 3) AS category")
