"""Billing anomaly detection and stratified sampling of claims for audit."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.analytics.diagnoses import PRINCIPAL_DIAGNOSIS
from claimlake.feeds import CLAIM_FEEDS, FACILITY_FEEDS, PATIENT, SERVICE_FEEDS, Tables
from claimlake.functions import money
from claimlake.operators.asof import aggregate_as_of
from claimlake.operators.dedup import group_by_hash
from claimlake.operators.ordered import add_row_number
from claimlake.operators.ranking import order_statistics
from claimlake.operators.skew import find_hot_keys, lookup_join, null_safe_join
from claimlake.plans.views import current_patients, standardize_services, union_services
from claimlake.runtime import materialize, materialize_as_table

# The probability that a stratum has fewer audit candidates than its quota is below exp(-exponent).
_SHORTFALL_EXPONENT = 60
_MAX_COPIES_PER_CHUNK = 100_000


def find_services_after_death(bronze: Tables) -> DataFrame:
    """Return claims and fills dated after the death date in the patient's latest snapshot."""
    deaths = (
        current_patients(bronze["beneficiary"])
        .filter("is_deceased")
        .selectExpr(PATIENT, "bene_death_dt AS death_date")
    )
    services = union_services(bronze, SERVICE_FEEDS).select(
        "feed", "record_id", PATIENT, "service_date", "payment_amount"
    )
    return (
        lookup_join(services.dropna(subset=PATIENT), deaths, [PATIENT])
        .filter("service_date > death_date")
        .selectExpr(
            "* EXCEPT (payment_amount)",
            "datediff(service_date, death_date) AS days_after_death",
            "coalesce(payment_amount, 0) AS amount",
        )
    )


def find_duplicate_billing(bronze: Tables) -> DataFrame:
    """Return facility services billed under multiple claim ids, with the potential overpayment."""
    claims = (
        union_services(bronze, FACILITY_FEEDS)
        .filter(f"{PATIENT} != '' AND clm_id != '' AND prvdr_num != ''")
        .selectExpr(
            "feed AS claim_type",
            PATIENT,
            "prvdr_num",
            "service_date AS clm_from_dt",
            "end_date AS clm_thru_dt",
            "payment_amount",
            "clm_id",
        )
        .filter(
            "clm_from_dt IS NOT NULL AND clm_thru_dt IS NOT NULL AND payment_amount > 0"
        )
        .distinct()
    )
    service_keys = claims.drop("clm_id").columns
    return (
        group_by_hash(claims, service_keys)
        .agg(
            F.expr("count(*) AS claim_ids"),
            F.expr("min(clm_id) AS first_clm_id"),
            F.expr("max(clm_id) AS last_clm_id"),
        )
        .filter("claim_ids > 1")
        .select(*service_keys, "claim_ids", "first_clm_id", "last_clm_id")
        .selectExpr("*", "payment_amount * (claim_ids - 1) AS excess_payment")
    )


def visits_during_stays(bronze: Tables) -> DataFrame:
    """Return outpatient claims dated strictly between a patient's admission and discharge.

    To avoid a range join between visits and stays, each stay becomes two events: +1 on the day
    after admission and -1 on the discharge date. While any stay is open, the latest discharge
    among started stays and the earliest admission among unfinished stays both belong to open stays.
    """
    stay_events = (
        standardize_services(bronze["inpatient"], "inpatient")
        .selectExpr(PATIENT, "service_date AS admitted", "end_date AS discharged")
        .filter("datediff(discharged, admitted) > 1")
        .distinct()
        .selectExpr(
            "*", "stack(2, admitted + 1, 1, discharged, -1) AS (visit_date, step)"
        )
        .groupBy(PATIENT, "visit_date")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("min(admitted) AS admitted"),
            F.expr("max(discharged) AS discharged"),
        )
    )
    visits = standardize_services(bronze["outpatient"], "outpatient").selectExpr(
        PATIENT, "clm_id", "prvdr_num", "service_date AS visit_date", "payment_amount"
    )
    visits_with_stays = aggregate_as_of(
        visits,
        stay_events,
        PATIENT,
        "visit_date",
        so_far={"stay_count": F.sum("step"), "latest_discharge": F.max("discharged")},
        later={"earliest_admission": F.min("admitted")},
    )
    return visits_with_stays.filter("stay_count > 0").select(
        *visits.columns, "stay_count", "earliest_admission", "latest_discharge"
    )


def find_payment_outliers(
    bronze: Tables, min_peers: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return claims whose payment exceeds their peer group's Q3 + ``iqr_multiplier`` * IQR.

    A peer group is the set of paid claims with the same care setting and principal diagnosis.
    """
    peer_keys = ["claim_type", "diagnosis_code"]
    claims = (
        union_services(bronze, FACILITY_FEEDS)
        .filter(f"payment_amount > 0 AND {PRINCIPAL_DIAGNOSIS} != ''")
        .selectExpr(
            "feed AS claim_type",
            "clm_id",
            PATIENT,
            "prvdr_num",
            f"{PRINCIPAL_DIAGNOSIS} AS diagnosis_code",
            "payment_amount",
        )
    )
    hot_keys = find_hot_keys(claims, peer_keys)
    quartile_ranks = {
        "lower_quartile": "(n + 3) DIV 4",
        "upper_quartile": "(3 * n + 3) DIV 4",
    }
    quartiles = order_statistics(
        claims, peer_keys, "payment_amount", quartile_ranks, hot_keys
    )
    with_quartiles = lookup_join(
        claims, quartiles.filter(f"n >= {min_peers:d}"), peer_keys, hot=hot_keys
    )

    def exceeds_upper_fence(to_sql: Callable[[str], str]) -> Column:
        q3 = to_sql("upper_quartile")
        q1 = to_sql("lower_quartile")
        return F.expr(
            f"{to_sql('payment_amount')} > {q3} + ({q3} - {q1}) * {iqr_multiplier}"
        )

    # Compare in whole units so that floating-point error cannot flag a payment exactly on the
    # fence. Fall back to doubles when that comparison is null.
    is_outlier = F.coalesce(exceeds_upper_fence(money.units), exceeds_upper_fence(str))
    return with_quartiles.filter(is_outlier).withColumnRenamed("n", "peer_count")


def draw_audit_sample(
    bronze: Tables, seed: int = 0, percent: int = 1, at_least: int = 30
) -> DataFrame:
    """Draw a reproducible random sample stratified by claim type and year, with sampling weights.

    Every row, including each duplicate, gets a random key (``ticket``) hashed from its values and
    the seed, and the rows with the lowest keys are selected. As in Meng, "Scalable Simple Random
    Sampling and Stratified Sampling" (2013), only the few candidates below a threshold are sorted.
    If a stratum has fewer candidates than its quota, the threshold is raised.
    """
    stratum_keys = ["claim_type", "claim_year"]
    claims = union_services(bronze, CLAIM_FEEDS).selectExpr(
        "feed AS claim_type",
        "year(service_date) AS claim_year",
        PATIENT,
        "clm_id",
        "payment_amount",
    )
    copy_count = F.expr("count(*) AS copies")
    row_counts = materialize_as_table(claims.groupBy(*claims.columns).agg(copy_count))
    proportional_size = f"(sum(copies) * {percent:d} + 99) DIV 100"
    strata = row_counts.groupBy(*stratum_keys).agg(
        F.expr("sum(copies) AS stratum_rows"),
        F.expr(
            f"least(sum(copies), greatest({proportional_size}, {at_least:d})) AS quota"
        ),
    )
    strata = materialize(strata)
    # Safe to broadcast: there is at most one stratum per claim type and calendar year.
    keyed_claims = null_safe_join(
        _tickets(row_counts, claims.columns, seed), F.broadcast(strata), stratum_keys
    )
    exponent = _SHORTFALL_EXPONENT
    while True:
        margin = f"{exponent}D * (1 + sqrt(1 + 2 * quota / {exponent}D))"
        candidates = materialize(
            keyed_claims.filter(f"ticket * stratum_rows <= quota + {margin}")
        )
        candidate_counts = null_safe_join(
            strata, candidates.groupBy(*stratum_keys).count(), stratum_keys, "left"
        )
        if candidate_counts.filter("coalesce(count, 0) < quota").isEmpty():
            break
        exponent *= 100
    ranked = add_row_number(
        candidates, stratum_keys, ["ticket", *claims.columns], "draw"
    )
    return ranked.filter("draw <= quota").selectExpr(
        *claims.columns, "stratum_rows", "stratum_rows / quota AS weight"
    )


def _tickets(row_counts: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    """Explode each row into ``copies`` rows, each with a pseudorandom ``ticket`` between 0 and 1."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    chunk_end = f"least(first + {_MAX_COPIES_PER_CHUNK} - 1, copies)"
    return (
        row_counts.selectExpr(
            "*", f"explode(sequence(1, copies, {_MAX_COPIES_PER_CHUNK})) AS first"
        )
        .selectExpr("*", f"explode(sequence(first, {chunk_end})) AS n")
        .selectExpr(
            *columns,
            f"xxhash64({seed:d}L, {hash_inputs}, n) / pow(2, 64) + 0.5 AS ticket",
        )
    )
