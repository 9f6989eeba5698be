"""Standard reports built from the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions import money


def cost_by_gender(dim_patient: DataFrame, patient_summary: DataFrame) -> DataFrame:
    """Compute patient count and mean total cost by gender, using each patient's current version."""
    current_patients = dim_patient.filter("is_current").join(
        patient_summary, "patient_key"
    )
    total_cost = F.expr(money.total("total_healthcare_cost"))
    return current_patients.groupBy("gender").agg(
        F.expr("count(*) AS patient_count"),
        (total_cost / F.count("*")).alias("avg_cost"),
    )


def claims_by_year_type(fact_claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and payments by year and type, with a ``position`` row number.

    Claims with a null date sort last. A group whose payments are all null has a null total.
    """
    totals = fact_claims.groupBy("claim_year", "claim_type").agg(
        F.expr("count(*) AS claim_count"),
        F.expr(money.total("payment_amount")).alias("total_payment"),
    )
    # An unpartitioned window is safe here: there is only one row per year and claim type.
    position_expr = (
        "row_number() OVER (ORDER BY claim_year NULLS LAST, claim_type) AS position"
    )
    return totals.selectExpr("*", position_expr).orderBy("position")
