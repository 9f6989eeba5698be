"""Change-only views of the patient history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.feeds import PATIENT, get_arrival_order_columns, get_business_columns
from claimlake.operators.history import (
    VALIDITY_COLUMNS,
    detect_attribute_changes,
    build_scd2_from_changes,
)


def compact_history(beneficiary: DataFrame) -> DataFrame:
    """Build an SCD2 history that starts a new version only when a business column changes."""
    tracked_columns = _tracked_columns(beneficiary)
    versions = build_scd2_from_changes(
        beneficiary.dropna(subset=PATIENT),
        key=PATIENT,
        order=get_arrival_order_columns(beneficiary),
        start="bronze_load_date",
        version="patient_version",
        tracked=tracked_columns,
    )
    return versions.select(
        PATIENT,
        "patient_version",
        *tracked_columns,
        "snapshot_count",
        *VALIDITY_COLUMNS,
    )


def change_log(beneficiary: DataFrame) -> DataFrame:
    """Return one row per patient version and business column changed from the previous version."""
    changes = detect_attribute_changes(
        beneficiary.dropna(subset=PATIENT),
        key=PATIENT,
        order=get_arrival_order_columns(beneficiary),
        version="patient_version",
        tracked=_tracked_columns(beneficiary),
    )
    return changes.selectExpr(
        PATIENT,
        "patient_version",
        "column_name",
        "old_value",
        "new_value",
        "bronze_load_date AS changed_on",
    )


def _tracked_columns(beneficiary: DataFrame) -> list[str]:
    return [name for name in get_business_columns(beneficiary) if name != PATIENT]
