"""Streaming claims jobs: the yearly report and high-cost claim alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import LOAD_ID, PATIENT, Tables
from claimlake.functions import money
from claimlake.functions.demographics import chronic_condition_count
from claimlake.plans.layers import LAYOUTS
from claimlake.plans.silver import unify_claims
from claimlake.plans.views import (
    patient_attribute_history,
    join_patient_attributes_as_of,
)
from claimlake.runtime import materialize
from claimlake.sources.loads import KeyedTable, LoadLog
from claimlake.streaming.runner import create_append_writer, run_streams, update


def maintain_claims_report(
    feeds: Tables, target: str, every: str | None = None
) -> DataFrame:
    """Append streaming claims to ``claims_unified``, and update and return the yearly report.

    The aggregation has no watermark, so late claims are never dropped. Its state is one row per
    year and claim type.
    """
    claims_df = unify_claims(feeds)
    spark = claims_df.sparkSession
    group_cols = ["claim_year", "claim_type"]
    unified_table = LoadLog(
        spark, f"{target}/claims_unified", layout=LAYOUTS["claims_unified"]
    )
    report_table = KeyedTable(spark, f"{target}/report", group_cols)
    totals_df = claims_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS claim_count"),
        F.expr("count_if(is_high_cost) AS high_cost_count"),
        F.expr(money.total("payment_amount")).alias("total_payment"),
        F.expr("max(bronze_load_timestamp) AS last_loaded"),
    )
    writers = {
        "claims_unified": create_append_writer(unified_table, claims_df),
        "report": update(report_table, totals_df),
    }
    run_streams(spark, writers, target, every)
    return report_table.read()


def emit_high_cost_alerts(
    feeds: Tables, beneficiary_df: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Write an alert for each high-cost claim in the streams, and return the alerts.

    Alerts include the patient's state code and chronic condition count as of the service date,
    using a snapshot of ``beneficiary_df`` taken at job start. Claims with no matching patient
    still produce an alert.
    """
    attributes = {
        "sp_state_code": F.col("sp_state_code"),
        "chronic_condition_count": chronic_condition_count(beneficiary_df.columns),
    }
    history_df = materialize(patient_attribute_history(beneficiary_df, attributes))
    spark = beneficiary_df.sparkSession
    alerts_table = LoadLog(spark, f"{target}/alerts")
    high_cost_df = (
        unify_claims(feeds)
        .filter("is_high_cost")
        .select("claim_type", "clm_id", PATIENT, "clm_from_dt", "payment_amount")
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.add(
            batch_id, join_patient_attributes_as_of(batch_df, history_df, "clm_from_dt")
        )

    run_streams(
        spark,
        {"alerts": high_cost_df.writeStream.foreachBatch(write_alerts)},
        target,
        every,
    )
    return alerts_table.read().drop(LOAD_ID)
