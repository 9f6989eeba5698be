"""Incrementally maintained patient summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.feeds import PATIENT, Tables
from claimlake.plans.gold import merge_activity, patient_activity, summarize_activity
from claimlake.plans.silver import clean_prescriptions, unify_claims
from claimlake.runtime import materialize
from claimlake.sources.loads import DEFAULT_BUCKETS, KeyBuckets, KeyedTable


class PatientSummary:
    """Running totals per patient ID, with each batch applied exactly once.

    Totals are also tracked for IDs without a snapshot, and appear once the patient is enrolled.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self._table = KeyedTable(
            spark, path, [PATIENT], buckets=KeyBuckets((PATIENT,), buckets)
        )

    def add(self, batch_id: int, bronze: Tables) -> None:
        """Merge new rows from all five feeds. Batch IDs must increase; repeated IDs are ignored."""
        applied_batch_ids = self._table.loads()
        if batch_id in applied_batch_ids:
            return
        activity = patient_activity(
            bronze["beneficiary"],
            unify_claims(bronze),
            clean_prescriptions(bronze["prescription"]),
        )
        if applied_batch_ids:
            activity = materialize(activity)
            activity = merge_activity(self._table.read_for(activity), activity)
        self._table.upsert(activity, batch_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current summary, or its state after batch ``as_of``."""
        return summarize_activity(self._table.read(as_of))
