"""Typed views of the bronze tables, shared by audits, analyses, models and streams.

They expose columns that silver omits, such as every feed's code columns and the load date.
Column pruning ensures that Spark computes only the columns a caller uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import PAID_FEEDS, PATIENT, Tables, get_arrival_order_columns
from claimlake.functions import money
from claimlake.functions.parsing import number, strict_date
from claimlake.operators.asof import join_as_of
from claimlake.operators.dedup import last_per_key
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import HotKeys
from claimlake.plans.silver import enrich_patients

# SQL aggregate for the total payment of a group of services; 0 if all amounts are null.
TOTAL_PAID = money.total_or_zero("payment_amount")

# Source columns for the record ID, start date, end date and cost.
_CLAIM_COLUMNS = ("clm_id", "clm_from_dt", "clm_thru_dt", "clm_pmt_amt")
_PRESCRIPTION_COLUMNS = ("pde_id", "srvc_dt", "srvc_dt", "tot_rx_cst_amt")


def standardize_services(df: DataFrame, feed: str) -> DataFrame:
    """Add the standard service columns to a claim or prescription feed.

    Adds ``feed``, ``record_id``, ``service_date``, ``end_date`` and ``payment_amount``. The amount
    is null if it cannot be parsed, and 0 if the feed has no cost column.
    """
    id_col, start_col, end_col, cost_col = (
        _PRESCRIPTION_COLUMNS if feed == "prescription" else _CLAIM_COLUMNS
    )
    has_cost_col = cost_col in df.columns
    return df.withColumns(
        {
            "feed": F.lit(feed),
            "record_id": F.expr(id_col),
            "service_date": strict_date(start_col),
            "end_date": strict_date(end_col),
            "payment_amount": number(cost_col) if has_cost_col else F.lit(0.0),
        }
    )


def union_services(bronze: Tables, feeds: Iterable[str]) -> DataFrame:
    """Standardize and union the given ``feeds``, skipping any that are missing from ``bronze``."""
    return union_by_name(
        standardize_services(bronze[feed], feed) for feed in feeds if feed in bronze
    )


def valid_inpatient_claims(inpatient_df: DataFrame) -> DataFrame:
    """Return inpatient claims with a non-null patient ID and a valid date range."""
    claims_df = standardize_services(inpatient_df, "inpatient")
    return claims_df.filter(f"{PATIENT} IS NOT NULL AND service_date <= end_date")


def current_patients(beneficiary_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the latest snapshot for each non-null patient ID, enriched with demographics."""
    snapshots_df = beneficiary_df.dropna(subset=PATIENT)
    return enrich_patients(
        last_per_key(snapshots_df, [PATIENT], get_arrival_order_columns(snapshots_df)),
        as_of,
    )


def with_patient_cost(patients_df: DataFrame, bronze: Tables) -> DataFrame:
    """Add each patient's exact total ``cost`` of claims and prescriptions, defaulting to 0.

    Expects one row per patient.
    """
    costs_df = (
        union_services(bronze, PAID_FEEDS)
        .groupBy(PATIENT)
        .agg(F.expr(f"{TOTAL_PAID} AS cost"))
    )
    return patients_df.join(costs_df, PATIENT, "left").withColumn(
        "cost", F.expr("coalesce(cost, 0)")
    )


def patient_attribute_history(
    beneficiary_df: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    """Build each patient's history of ``attributes``, with ``valid_from`` and ``valid_until``.

    Only the last snapshot of each load date takes effect, so snapshots are deduplicated to one
    row per patient and load date.
    """
    snapshots_df = beneficiary_df.dropna(subset=PATIENT)
    window_sql = f"OVER (PARTITION BY {PATIENT} ORDER BY bronze_load_date)"
    return last_per_key(
        snapshots_df,
        [PATIENT, "bronze_load_date"],
        get_arrival_order_columns(snapshots_df),
    ).select(
        PATIENT,
        F.expr("bronze_load_date AS valid_from"),
        F.expr(f"lead(bronze_load_date) {window_sql} AS valid_until"),
        *(column.alias(name) for name, column in attributes.items()),
    )


def join_patient_attributes_as_of(
    df: DataFrame,
    history_df: DataFrame,
    date_col: str = "service_date",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join the patient attributes in effect on ``date_col``; null if no version existed yet."""
    return join_as_of(df, history_df, PATIENT, date_col, hot)
