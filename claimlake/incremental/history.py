"""SCD Type 2 patient history, updated incrementally from batches of snapshots."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.feeds import LOAD_ID, PATIENT, get_arrival_order_columns
from claimlake.functions.quoting import identifier, quote_identifiers
from claimlake.operators.dedup import prefilter_by_key_hash
from claimlake.operators.history import VALIDITY_COLUMNS
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import find_hot_keys
from claimlake.plans.silver import patient_versions
from claimlake.runtime import materialize, required_task_count
from claimlake.sources.loads import BUCKET_PART, DEFAULT_BUCKETS, KeyBuckets, KeyedTable


class PatientHistory:
    """History table that matches a full rebuild, even with out-of-order or replayed batches.

    Snapshots with a null patient ID are dropped, and exact duplicates are stored once.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        patient_buckets = KeyBuckets((PATIENT,), buckets)
        self._table = KeyedTable(
            spark, path, [PATIENT, "patient_version"], buckets=patient_buckets
        )

    def merge(self, snapshots_df: DataFrame, batch_id: int | None = None) -> None:
        """Renumber and upsert the versions of only those patients with a new snapshot.

        Versions are never deleted, so every stored version number of such a patient is
        overwritten. Pass ``batch_id`` with every batch or with none: it allows a replayed batch
        to be skipped instead of reprocessed.
        """
        load_ids = self._table.loads()
        if batch_id in load_ids:
            return
        snapshots_df = materialize(snapshots_df.dropna(subset=PATIENT).drop(LOAD_ID))
        if load_ids:
            snapshots_df = self._with_known(snapshots_df)
        hot_keys = find_hot_keys(
            snapshots_df, [PATIENT], required_task_count(snapshots_df)
        )
        # Use one shuffle for deduplication, version numbering and the bucketed write.
        repartitioned_df = self._table.buckets.deal(
            snapshots_df.filter(~hot_keys.is_hot), hot_keys.tasks
        )
        no_hot_keys = replace(hot_keys, hashes=(), tasks=1)
        versions_df = patient_versions(
            _deduplicate_snapshots(repartitioned_df), no_hot_keys, [BUCKET_PART]
        )
        # Handle hot keys separately, since the shuffle would send all their snapshots to one task.
        if hot_keys:
            hot_snapshots_df = materialize(
                snapshots_df.filter(hot_keys.is_hot).distinct()
            )
            versions_df = union_by_name(
                [versions_df, patient_versions(hot_snapshots_df, hot_keys)]
            )
        self._table.upsert(versions_df, batch_id)

    def read(self) -> DataFrame:
        """Return all versions with their raw columns, ``patient_version`` and validity columns."""
        return self._table.read()

    def _with_known(self, batch_df: DataFrame) -> DataFrame:
        """Union a batch's new snapshots with those stored for its patients, keeping duplicates."""
        load_day = F.unix_date("bronze_load_date")
        row_count, load_days = batch_df.agg(
            F.count("*"), F.collect_set(load_day)
        ).first()
        # Superseded versions are safe to read: each is just another duplicate of its snapshot.
        stored_df = self._table.read_for(batch_df, row_count, with_replaced=True)
        existing_df = materialize(stored_df.drop("patient_version", *VALIDITY_COLUMNS))
        # Only stored snapshots with a load date in this batch can be duplicates of its rows.
        candidates_df = existing_df.filter(load_day.isin(load_days))
        if candidate_count := candidates_df.count():
            batch_df = materialize(
                _unseen(
                    batch_df,
                    candidates_df,
                    required_task_count(batch_df, row_count + candidate_count),
                )
            )
            existing_df = materialize(
                prefilter_by_key_hash(existing_df, batch_df, [PATIENT])
            )
        return existing_df.unionByName(batch_df)


def _unseen(batch_df: DataFrame, existing_df: DataFrame, num_tasks: int) -> DataFrame:
    """Anti-join a batch against existing snapshots, comparing structs for null-safe equality."""
    row_struct = f"struct({quote_identifiers(batch_df.columns)}) AS snapshot"
    batch_structs_df = batch_df.selectExpr(row_struct)
    existing_structs_df = existing_df.selectExpr(row_struct)
    hot_keys = find_hot_keys(batch_structs_df, ["snapshot"], num_tasks)
    return hot_keys.join(
        batch_structs_df, existing_structs_df.hint("merge"), "left_anti", "="
    ).select("snapshot.*")


def _deduplicate_snapshots(repartitioned_df: DataFrame) -> DataFrame:
    """Drop duplicate snapshots, reusing the sort for version numbering, in which they tie."""
    order_cols = map(identifier, get_arrival_order_columns(repartitioned_df))
    patient_window = Window.partitionBy(PATIENT, BUCKET_PART).orderBy(*order_cols)
    is_first = F.row_number().over(patient_window) == F.rank().over(patient_window)
    return (
        repartitioned_df.withColumn("_is_first", is_first)
        .filter("_is_first")
        .drop("_is_first")
    )
