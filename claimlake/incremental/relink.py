"""Relinking of existing facts after late-arriving snapshots change the patient history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import PATIENT
from claimlake.operators.dedup import prefilter_by_key_hash, split_by_keys
from claimlake.operators.skew import find_hot_keys
from claimlake.plans.gold import link_patient_version, build_version_intervals
from claimlake.plans.layers import LAYOUTS
from claimlake.runtime import materialize_as_table, required_task_count
from claimlake.sources.loads import LoadLog
from claimlake.sources.tables import save


@dataclass(frozen=True)
class LatePatients:
    """Data on patients with late-arriving snapshots, reusable for relinking any fact table.

    Attributes:
        ids: materialized table of their distinct patient IDs.
        since: year of the earliest late snapshot, or None if there are none.
        spans: version intervals of all their snapshots, from ``build_version_intervals``.
    """

    ids: DataFrame
    since: int | None
    spans: DataFrame


def find_late_patients(
    snapshots: DataFrame, late_snapshots: DataFrame, intervals: DataFrame | None = None
) -> LatePatients:
    """Find the patients with late-arriving snapshots.

    Pass the version ``intervals`` of all snapshots if they are already materialized.
    """
    by_patient = late_snapshots.dropna(subset=PATIENT).groupBy(PATIENT)
    ids = materialize_as_table(
        by_patient.agg(F.expr("year(min(bronze_load_date)) AS since"))
    )
    patient_count, earliest_year = ids.selectExpr("count(*)", "min(since)").first()

    def filter_to_late_patients(df: DataFrame) -> DataFrame:
        """Prefilter to the late patients and materialize, since the result is read repeatedly."""
        return materialize_as_table(
            prefilter_by_key_hash(df, ids, [PATIENT], patient_count)
        )

    if intervals is not None:
        return LatePatients(ids, earliest_year, filter_to_late_patients(intervals))
    load_dates = filter_to_late_patients(snapshots.select(PATIENT, "bronze_load_date"))
    return LatePatients(ids, earliest_year, build_version_intervals(load_dates))


def relink_affected_years(
    fact: DataFrame,
    year_col: str,
    snapshots: DataFrame,
    late_snapshots: DataFrame,
    late_patients: LatePatients | None = None,
) -> DataFrame:
    """Relink facts and return all rows of the year partitions where a patient version changed.

    The result includes each row's ``old_version_start``. Only the late patients' rows are joined
    to the history, and partitions before the year of the earliest late snapshot are pruned.

    Args:
        fact: an existing fact table.
        year_col: its year partition column.
        snapshots: all patient snapshots, including the late ones.
        late_snapshots: snapshots that arrived after the fact table was written.
        late_patients: precomputed ``find_late_patients`` result, for reuse across fact tables.
    """
    late_patients = (
        find_late_patients(snapshots, late_snapshots)
        if late_patients is None
        else late_patients
    )
    candidates = fact.filter(F.col(year_col) >= F.lit(late_patients.since)).selectExpr(
        "*", "version_start_date AS old_version_start", "patient_version AS old_version"
    )
    if not (row_count := candidates.count()):
        return candidates.drop("old_version")
    # Detect skew before the split: using the unlinked rows would repeat their join and broadcast.
    hot_keys = find_hot_keys(
        candidates, [PATIENT], required_task_count(candidates, row_count)
    )
    affected, unaffected = split_by_keys(
        candidates, late_patients.ids, [PATIENT], hot_keys
    )
    unlinked = affected.drop("patient_version", "version_start_date")
    relinked = materialize_as_table(
        link_patient_version(unlinked, snapshots, hot_keys, late_patients.spans)
    )
    changed_years = (
        relinked.filter("NOT patient_version <=> old_version")
        .select(year_col)
        .distinct()
    )
    in_changed_year = F.col(year_col).isin(
        [row[year_col] for row in changed_years.collect()]
    )
    return unaffected.unionByName(relinked).filter(in_changed_year).drop("old_version")


def relink_claims(
    fact: DataFrame,
    fact_path: str,
    snapshots: DataFrame,
    late_snapshots: DataFrame,
    staging_path: str,
) -> DataFrame:
    """Update ``fact_claims`` to match a rebuild, and return claims whose version start changed.

    Only the partitions returned by ``relink_affected_years`` are overwritten. They are first
    staged in ``staging_path``, which must be unique to this repair, so that an interrupted repair
    can be resumed by rerunning it.
    """
    staging_log = LoadLog(fact.sparkSession, staging_path)
    if not staging_log.loads():
        staging_log.add(
            0, relink_affected_years(fact, "claim_year", snapshots, late_snapshots)
        )
    relinked = staging_log.read()
    layout = LAYOUTS["fact_claims"]
    save(
        relinked.select(*fact.columns), fact_path, layout, only_written_partitions=True
    )
    return relinked.filter("NOT old_version_start <=> version_start_date").selectExpr(
        "claim_type",
        "clm_id",
        PATIENT,
        "service_date AS clm_from_dt",
        "old_version_start",
        "version_start_date AS new_version_start",
    )
