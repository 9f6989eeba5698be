"""Diagnosis analytics: patient history, top categories by cost, and co-occurrence."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import (
    CLAIM_FEEDS,
    DIAGNOSIS_COLUMN_PREFIX,
    FACILITY_FEEDS,
    PATIENT,
    Tables,
)
from claimlake.functions import money
from claimlake.functions.keys import diagnosis_category
from claimlake.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from claimlake.operators.ranking import top_per_group
from claimlake.operators.reshape import distinct_codes
from claimlake.plans.views import TOTAL_PAID, union_services
from claimlake.runtime import materialize

PRINCIPAL_DIAGNOSIS = f"{DIAGNOSIS_COLUMN_PREFIX}1"


def build_diagnosis_history(bronze: Tables) -> DataFrame:
    """Return claim counts by feed and first and last seen dates per patient and diagnosis code."""
    claims = union_services(bronze, CLAIM_FEEDS).dropna(subset=PATIENT)
    exploded = claims.withColumn(
        "diagnosis_code", F.explode(distinct_codes(claims, DIAGNOSIS_COLUMN_PREFIX))
    )
    return exploded.groupBy(PATIENT, "diagnosis_code").agg(
        *(
            F.expr(f"count_if(feed = '{feed}') AS {feed}_claims")
            for feed in CLAIM_FEEDS
        ),
        F.expr(f"any(diagnosis_code <=> {PRINCIPAL_DIAGNOSIS}) AS ever_principal"),
        F.expr("min(service_date) AS first_seen"),
        F.expr("max(service_date) AS last_seen"),
    )


def rank_diagnosis_categories(bronze: Tables, top_n: int = 10) -> DataFrame:
    """Return the top principal diagnosis categories by cost per care setting and year.

    Each category includes its share of total payments for that setting and year.
    """
    group_keys = ["claim_type", "claim_year"]
    categories = materialize(
        union_services(bronze, FACILITY_FEEDS)
        .filter(f"service_date IS NOT NULL AND {PRINCIPAL_DIAGNOSIS} != ''")
        .selectExpr("*", "feed AS claim_type", "year(service_date) AS claim_year")
        .groupBy(*group_keys, diagnosis_category(PRINCIPAL_DIAGNOSIS))
        .agg(
            F.expr("count(*) AS claim_count"),
            F.expr(f"count(DISTINCT {PATIENT}) AS patient_count"),
            F.expr(f"{TOTAL_PAID} AS amount"),
        )
    )
    totals = categories.groupBy(*group_keys).agg(
        F.expr(money.total("amount")).alias("all_paid")
    )
    top_categories = top_per_group(
        categories, group_keys, [F.desc("amount"), "category"], top_n
    )
    return top_categories.join(totals, group_keys).selectExpr(
        *group_keys,
        "position",
        "category",
        "claim_count",
        "patient_count",
        "amount AS total_payment",
        "try_divide(amount, all_paid) AS payment_share",
    )


def find_comorbidity_pairs(inpatient: DataFrame, min_patients: int = 5) -> DataFrame:
    """Return pairs of diagnosis categories that co-occur in the same patients, with their lift."""
    basket_items = _build_basket_items(inpatient, PATIENT).select(
        "basket", diagnosis_category("item")
    )
    return find_frequent_pairs(basket_items.toDF("basket", "item"), min_patients).toDF(
        "category_a", "category_b", "pair_patients", "patients_a", "patients_b", "lift"
    )


def find_frequent_diagnosis_sets(
    inpatient: DataFrame, min_claims: int = 5, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return all frequent itemsets of diagnosis codes, with each inpatient claim as a basket."""
    return find_frequent_itemsets(
        _build_basket_items(inpatient, "clm_id"), min_claims, min_support
    ).selectExpr(
        "array_join(items, '|') AS codes",
        "size(items) AS set_size",
        "baskets AS claim_count",
        "support",
    )


def _build_basket_items(claims: DataFrame, basket_col: str) -> DataFrame:
    codes = F.explode(distinct_codes(claims, DIAGNOSIS_COLUMN_PREFIX))
    return (
        claims.dropna(subset=basket_col)
        .select(basket_col, codes)
        .toDF("basket", "item")
    )
