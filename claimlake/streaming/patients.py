"""Streaming patient jobs: SCD Type 2 history and yearly spend threshold tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import HIGH_COST_THRESHOLD, PAID_FEEDS, PATIENT, Tables
from claimlake.functions import money
from claimlake.incremental.history import PatientHistory
from claimlake.operators.dedup import prefilter_by_key_hash
from claimlake.plans.views import TOTAL_PAID, union_services
from claimlake.sources.loads import DEFAULT_BUCKETS, KeyBuckets, KeyedTable, LoadLog
from claimlake.streaming.runner import run_streams

_PATIENT_YEAR_KEY = (PATIENT, "service_year")
_LOAD_TIMESTAMP_COLUMN = "bronze_load_timestamp"


def maintain_scd2_history(
    beneficiary_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Merge a stream of snapshots, in any order, into the SCD Type 2 history and return it."""
    spark = beneficiary_df.sparkSession
    history = PatientHistory(spark, f"{target}/history")
    writer = beneficiary_df.writeStream.foreachBatch(history.merge)
    run_streams(spark, {"history": writer}, target, every)
    return history.read()


def track_spend_threshold(
    feeds: Tables,
    target: str,
    threshold: float = HIGH_COST_THRESHOLD,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Track and return the load at which each patient's yearly spend first exceeded ``threshold``.

    A batch may contain out-of-order loads and refunds, so a threshold crossing can change or be
    retracted. Each batch is therefore appended to a ledger of totals per patient, year and load,
    from which the crossings of the affected patients are recomputed.
    """
    payments_df = (
        union_services(feeds, PAID_FEEDS)
        .selectExpr(
            PATIENT,
            "year(service_date) AS service_year",
            _LOAD_TIMESTAMP_COLUMN,
            "payment_amount",
        )
        .dropna()
    )
    spark = payments_df.sparkSession
    bucketing = KeyBuckets((PATIENT,), buckets)
    schema = bucketing.assign(payments_df).schema
    ledger_table = LoadLog(
        spark, f"{target}/ledger", layout=bucketing.layout, schema=schema
    )
    crossings_table = KeyedTable(spark, f"{target}/crossings", _PATIENT_YEAR_KEY)

    def upsert_crossings(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(*_PATIENT_YEAR_KEY, _LOAD_TIMESTAMP_COLUMN).agg(
            F.expr(f"{TOTAL_PAID} AS payment_amount")
        )
        ledger_table.add(batch_id, bucketing.assign(totals_df))
        entries_df = ledger_table.read([batch_id]).drop(bucketing.column)
        prior_load_ids = [
            load_id for load_id in ledger_table.loads() if load_id != batch_id
        ]
        if prior_load_ids:
            prior_entries_df = bucketing.touched(
                ledger_table.read(prior_load_ids), entries_df
            )
            entries_df = entries_df.unionByName(
                prefilter_by_key_hash(prior_entries_df, entries_df, _PATIENT_YEAR_KEY)
            )
        crossings_table.upsert(
            _find_threshold_crossings(entries_df, threshold), batch_id
        )

    run_streams(
        spark,
        {"crossings": payments_df.writeStream.foreachBatch(upsert_crossings)},
        target,
        every,
    )
    return crossings_table.read().filter("crossed_at IS NOT NULL")


def _find_threshold_crossings(entries_df: DataFrame, threshold: float) -> DataFrame:
    """Return each patient-year's first threshold crossing (null if none) and its final total."""
    # A patient-year has one entry per load timestamp and batch. The default RANGE frame includes
    # all entries with the same load timestamp.
    window_spec = (
        f"PARTITION BY {', '.join(_PATIENT_YEAR_KEY)} ORDER BY {_LOAD_TIMESTAMP_COLUMN}"
    )
    running_totals_df = entries_df.selectExpr(
        "*", f"{money.total('payment_amount', window_spec)} AS total"
    )
    exceeded_at_expr = f"IF(total > {threshold!r}D, {_LOAD_TIMESTAMP_COLUMN}, NULL)"
    return running_totals_df.groupBy(*_PATIENT_YEAR_KEY).agg(
        F.expr(f"min({exceeded_at_expr}) AS crossed_at"),
        F.expr(f"min_by(total, {exceeded_at_expr}) AS total_at_crossing"),
        F.expr(money.total("payment_amount")).alias("final_total"),
    )
