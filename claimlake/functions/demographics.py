"""Demographic attributes derived from a patient snapshot."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.feeds import CHRONIC_FLAGS
from claimlake.functions.quoting import identifier, literal

# Labels for the feed's sex and race codes. Any other code maps to 'Unknown'.
GENDERS = {"1": "Male", "2": "Female"}
RACES = {"1": "White", "2": "Black", "3": "Other", "5": "Hispanic"}

DAYS_PER_YEAR = 365.25


def decode(
    code_col: str, labels: Mapping[str, str], default: str = "Unknown"
) -> Column:
    """Map a code column to its label, using ``default`` for null and unmapped codes."""
    cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return F.expr(f"CASE {identifier(code_col)} {cases} ELSE {literal(default)} END")


def gender() -> Column:
    """Return the snapshot's gender label."""
    return decode("bene_sex_ident_cd", GENDERS)


def race() -> Column:
    """Return the snapshot's race label."""
    return decode("bene_race_cd", RACES)


def age(birth_date_col: str, as_of: date | None = None) -> Column:
    """Return the age in whole 365.25-day years at ``as_of`` (default today), ignoring death."""
    reference_date = F.current_date() if as_of is None else F.lit(as_of)
    return F.floor(F.datediff(reference_date, birth_date_col) / DAYS_PER_YEAR)


def age_band(age_col: str) -> Column:
    """Map an age column to its reporting band."""
    years = identifier(age_col)
    return F.expr(
        f"""CASE WHEN {years} IS NULL THEN 'Unknown' WHEN {years} < 65 THEN 'under 65'
            WHEN {years} < 75 THEN '65-74' WHEN {years} < 85 THEN '75-84' ELSE '85+' END"""
    )


def chronic_condition_count(columns: Collection[str]) -> Column:
    """Count the chronic-condition flags that are set, ignoring any missing from ``columns``."""
    terms = [f"IF({flag} = '1', 1, 0)" for flag in CHRONIC_FLAGS if flag in columns]
    return F.expr(" + ".join(terms) or "0")
