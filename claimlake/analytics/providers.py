"""Provider analytics: facility scorecards, hospital transfer networks and physician PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import FACILITY_FEEDS, HIGH_COST_THRESHOLD, PATIENT, Tables
from claimlake.operators.graph import connected_components, pagerank
from claimlake.operators.ordered import Scan, scan_in_order
from claimlake.operators.ranking import order_statistics, rank_descending
from claimlake.operators.skew import find_hot_keys, lookup_join, null_safe_join
from claimlake.plans.views import TOTAL_PAID, standardize_services, union_services
from claimlake.runtime import materialize, get_shuffle_partitions

# Two hospitals are linked once this many distinct patients have transferred between them.
MIN_TRANSFER_PATIENTS = 2

_PAIRS_PER_SALT_BUCKET = 50_000


def build_scorecard(bronze: Tables) -> DataFrame:
    """Compute volume, payments, duration and payment rank per facility, care setting and year."""
    group_keys = ["prvdr_num", "claim_type", "claim_year"]
    claims = (
        union_services(bronze, FACILITY_FEEDS)
        .filter("prvdr_num != ''")
        .selectExpr(
            "*",
            "feed AS claim_type",
            "year(service_date) AS claim_year",
            "datediff(end_date, service_date) + 1 AS days",
        )
    )
    totals = claims.groupBy(*group_keys).agg(
        F.expr("count(*) AS claim_count"),
        F.expr(f"count(DISTINCT {PATIENT}) AS patient_count"),
        F.expr(f"{TOTAL_PAID} AS amount"),
        F.expr("avg(IF(days >= 1, days, NULL)) AS avg_duration_days"),
        F.expr(f"count_if(payment_amount > {HIGH_COST_THRESHOLD}) AS high_cost_count"),
    )
    ranked = rank_descending(
        materialize(totals), ["claim_type", "claim_year"], "amount"
    )
    median_ranks = {"lower_middle": "(n + 1) DIV 2", "upper_middle": "n DIV 2 + 1"}
    medians = order_statistics(claims, group_keys, "payment_amount", median_ranks)
    return null_safe_join(ranked, medians, group_keys, "left").selectExpr(
        *group_keys,
        "claim_count",
        "patient_count",
        "amount AS total_payment",
        "lower_middle / 2 + upper_middle / 2 AS median_payment",
        "avg_duration_days",
        "high_cost_count / claim_count AS high_cost_share",
        "rank AS payment_rank",
    )


def find_transfer_links(inpatient: DataFrame) -> DataFrame:
    """Return hospital pairs (``low`` < ``high``) with at least ``MIN_TRANSFER_PATIENTS`` patients.

    A transfer is an admission on the day of, or the day after, a discharge from another hospital,
    so the join key is patient and day. A placeholder patient id can appear at every hospital on
    every day, which would produce a cross join of hospitals. Since one patient is never enough
    for a link, single-patient hospitals are filtered out, and the patient with the most events is
    excluded from the join and only checked against pairs found from other patients. Skew from
    any other such ids is handled by salting.
    """
    events = materialize(
        standardize_services(inpatient, "inpatient")
        .filter(f"{PATIENT} IS NOT NULL AND prvdr_num != ''")
        .selectExpr(
            PATIENT,
            "prvdr_num",
            "stack(3, true, end_date, true, end_date + 1, false, service_date) AS (leaves, day)",
        )
        .dropna(subset="day")
        .distinct()
    )
    patient_counts = events.groupBy("prvdr_num").agg(
        F.expr(f"count(DISTINCT {PATIENT}) AS patients")
    )
    eligible_hospitals = patient_counts.filter(f"patients >= {MIN_TRANSFER_PATIENTS}")
    events = materialize(
        lookup_join(events, eligible_hospitals, ["prvdr_num"], "left_semi")
    )
    hot_patient_rows = events.groupBy(PATIENT).count().orderBy(F.desc("count")).take(1)
    is_hot_patient = F.col(PATIENT).isin([row[PATIENT] for row in hot_patient_rows])
    pairs = (
        _join_same_day_transfers(events.filter(~is_hot_patient))
        .filter("origin != prvdr_num")
        .groupBy(
            F.expr("least(origin, prvdr_num) AS low"),
            F.expr("greatest(origin, prvdr_num) AS high"),
        )
        .agg(F.expr(f"count(DISTINCT {PATIENT}) AS patients"))
    )
    # Each list holds distinct dates, so its size is bounded by the date range.
    hot_patient_dates = (
        events.filter(is_hot_patient)
        .groupBy("prvdr_num")
        .agg(
            F.expr("collect_list(day) FILTER (WHERE leaves)"),
            F.expr("collect_list(day) FILTER (WHERE NOT leaves)"),
        )
    )
    for side in ("low", "high"):
        pairs = pairs.join(
            hot_patient_dates.toDF(side, f"left_{side}", f"entered_{side}"),
            side,
            "left",
        )
    hot_patient_transferred = "arrays_overlap(left_low, entered_high) OR arrays_overlap(left_high, entered_low)"
    is_linked = (
        f"patients + IF({hot_patient_transferred}, 1, 0) >= {MIN_TRANSFER_PATIENTS}"
    )
    return pairs.filter(is_linked).select("low", "high")


def find_transfer_networks(inpatient: DataFrame) -> DataFrame:
    """Assign every hospital to a network: its connected component in the transfer graph."""
    links = materialize(find_transfer_links(inpatient))
    hospitals = inpatient.filter("prvdr_num != ''").selectExpr(
        "prvdr_num", "0 AS partners"
    )
    partner_counts = (
        hospitals.union(links.selectExpr("explode(array(low, high))", "1"))
        .groupBy("prvdr_num")
        .agg(F.expr("sum(partners) AS partner_count"))
    )
    networks = connected_components(links).toDF("prvdr_num", "network_id")
    network_sizes = networks.groupBy("network_id").agg(
        F.expr("count(*) AS network_size")
    )
    members = lookup_join(networks, network_sizes, ["network_id"])
    return partner_counts.join(members, "prvdr_num", "left").selectExpr(
        "prvdr_num",
        "coalesce(network_id, prvdr_num) AS network_id",
        "coalesce(network_size, 1) AS network_size",
        "partner_count",
    )


def compute_physician_pagerank(carrier: DataFrame) -> DataFrame:
    """Compute each physician's PageRank in the graph of consecutive patient visits."""
    visits = (
        standardize_services(carrier, "carrier")
        .filter(
            f"{PATIENT} IS NOT NULL AND service_date IS NOT NULL AND prf_physn_npi != ''"
        )
        .selectExpr(PATIENT, "service_date", "prf_physn_npi AS target")
        .distinct()
    )
    lag_scan = Scan(previous={"source": F.col("target")})
    transitions = scan_in_order(
        visits,
        [PATIENT],
        ["service_date", "target"],
        lag_scan,
        find_hot_keys(carrier, [PATIENT]),
    )
    edges = materialize(
        transitions.groupBy("source", "target").agg(F.expr("count(*) AS weight"))
    )
    flow_weight = "IF(source != target, weight, 0)"
    endpoint_flows = f"stack(2, target, {flow_weight}, 0L, source, 0L, {flow_weight}) AS (node, came, went)"
    physicians = (
        edges.selectExpr(endpoint_flows)
        .dropna(subset="node")
        .groupBy("node")
        .agg(F.expr("sum(came) AS flow_in"), F.expr("sum(went) AS flow_out"))
    )
    scores = pagerank(physicians, edges.filter("source != target"))
    return physicians.join(scores, "node").withColumnRenamed("node", "prf_physn_npi")


def _join_same_day_transfers(events: DataFrame) -> DataFrame:
    """Join discharges to admissions on patient and day, with the discharging hospital as ``origin``.

    Skewed keys are salted: each discharge is hashed to one salt bucket (``lane``), and that day's
    admissions are replicated to every bucket.
    """
    pair_count = "count_if(leaves) * count_if(NOT leaves)"
    bucket_counts = events.groupBy(PATIENT, "day").agg(
        F.expr(f"ceil({pair_count} / {_PAIRS_PER_SALT_BUCKET}) AS lanes")
    )
    salts = "IF(leaves, array(pmod(hash(prvdr_num), lanes)), sequence(0, lanes - 1))"
    join_keys = [PATIENT, "day", "lane"]
    salted = events.join(
        bucket_counts.filter("lanes > 0"), [PATIENT, "day"]
    ).selectExpr(PATIENT, "day", "leaves", "prvdr_num", f"explode({salts}) AS lane")
    # The join has a high fan-out, so pin the partition count to stop AQE coalescing by input size.
    repartitioned = materialize(salted).repartition(
        get_shuffle_partitions(events.sparkSession), *join_keys
    )
    origins = repartitioned.filter("leaves").selectExpr(
        *join_keys, "prvdr_num AS origin"
    )
    return origins.join(
        repartitioned.filter("NOT leaves").hint("shuffle_hash"), join_keys
    )
