"""Peer-group anomaly scoring of facilities, used to prioritize audits.

A peer group consists of the facilities in the same care setting. Each facility is measured on five
signals, which are converted to robust z-scores relative to the peer median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.analytics.diagnoses import PRINCIPAL_DIAGNOSIS
from claimlake.feeds import DIAGNOSIS_COLUMN_PREFIX, FACILITY_FEEDS, PATIENT, Tables
from claimlake.functions.keys import diagnosis_category
from claimlake.operators.ranking import rank_descending
from claimlake.operators.reshape import distinct_codes
from claimlake.operators.skew import lookup_join
from claimlake.plans.views import TOTAL_PAID, union_services
from claimlake.runtime import materialize

# Minimum z-score scale for each signal, so that noise is not flagged as an anomaly when
# peer variance is near zero.
SIGNAL_MIN_SCALES = {
    "code_mix": 0.02,
    "payment_level": 0.02,
    "codes_per_claim": 0.05,
    "claims_per_patient": 0.05,
    "volume": 0.5,
}

# Shrinkage: a facility's averages are smoothed as if it had this many additional typical claims.
_PRIOR_CLAIM_COUNT = 20
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_FACILITY_KEY = ("prvdr_num", "claim_type")


def compute_facility_signals(bronze: Tables) -> DataFrame:
    """Compute claim, patient and payment totals and anomaly signals per facility and care setting.

    * ``code_mix``: distance between the facility's principal diagnosis category distribution and
      that of its peers, corrected for sampling noise.
    * ``payment_level``: excess log payment over the average for the same categories.
    * ``codes_per_claim``: excess diagnosis count over the average for the same categories.
    * ``claims_per_patient`` and ``volume``: log of claims per patient and log of claim count.
    """
    claims = union_services(bronze, FACILITY_FEEDS).filter("prvdr_num != ''")
    claims = claims.withColumns(
        {
            "claim_type": F.col("feed"),
            "codes": F.size(distinct_codes(claims, DIAGNOSIS_COLUMN_PREFIX)),
            "log_payment": F.expr("IF(payment_amount > 0, ln(payment_amount), NULL)"),
        }
    )
    volumes = claims.groupBy(*_FACILITY_KEY).agg(
        F.expr("count(*) AS claim_count"),
        F.expr(f"count(DISTINCT {PATIENT}) AS patient_count"),
        F.expr(f"{TOTAL_PAID} AS total_payment"),
    )
    prior_count = _PRIOR_CLAIM_COUNT
    return volumes.join(
        _compute_category_signals(claims), list(_FACILITY_KEY)
    ).selectExpr(
        "*",
        f"ln((claim_count + {prior_count}) / (patient_count + {prior_count})) AS claims_per_patient",
        "ln(claim_count) AS volume",
    )


def score_facilities(bronze: Tables) -> DataFrame:
    """Rank facilities within each care setting by ``anomaly_score`` and report the ``top_signal``.

    The score is the L2 norm of a facility's positive z-scores, so values below the peer median do
    not contribute. Each z-score is returned in a ``SIGNAL_z`` column.
    """
    facilities = materialize(compute_facility_signals(bronze))
    quartiles = (
        f"approx_percentile({s}, array(0.25, 0.5, 0.75)) AS {s}_among"
        for s in SIGNAL_MIN_SCALES
    )
    # Small enough to broadcast: one row per care setting.
    peer_stats = F.broadcast(
        facilities.groupBy("claim_type").agg(*map(F.expr, quartiles))
    )

    def z_score_expr(signal: str) -> str:
        scale = f"({signal}_among[2] - {signal}_among[0]) / {_NORMAL_IQR}"
        return f"({signal} - {signal}_among[1]) / greatest({scale}, {SIGNAL_MIN_SCALES[signal]})"

    z_scores = facilities.join(peer_stats, "claim_type").selectExpr(
        *_FACILITY_KEY,
        "claim_count",
        "patient_count",
        "total_payment",
        *(f"{z_score_expr(signal)} AS {signal}_z" for signal in SIGNAL_MIN_SCALES),
    )
    sum_of_squares = " + ".join(
        f"pow(greatest({signal}_z, 0), 2)" for signal in SIGNAL_MIN_SCALES
    )
    signal_structs = ", ".join(
        f"({signal}_z AS z, '{signal}' AS signal)" for signal in SIGNAL_MIN_SCALES
    )
    # Round the score so that ranks are stable regardless of floating-point summation order.
    scored = z_scores.selectExpr(
        "*",
        f"bround(sqrt({sum_of_squares}), 6) AS anomaly_score",
        f"greatest({signal_structs}).signal AS top_signal",
    )
    ranked = rank_descending(materialize(scored), ["claim_type"], "anomaly_score")
    return ranked.selectExpr(*scored.columns, "rank AS audit_rank")


def _compute_category_signals(claims: DataFrame) -> DataFrame:
    """Compute the signals that compare a facility's claims with diagnosis category baselines."""
    facility_category_stats = materialize(
        claims.groupBy(*_FACILITY_KEY, diagnosis_category(PRINCIPAL_DIAGNOSIS)).agg(
            F.expr("count(*) AS claims"),
            F.expr("sum(codes) AS codes"),
            F.expr("count(log_payment) AS paid"),
            F.expr("sum(log_payment) AS log_payments"),
        )
    )
    setting_window = "OVER (PARTITION BY claim_type)"
    category_baselines = (
        facility_category_stats.groupBy("claim_type", "category")
        .agg(
            F.expr("sum(claims) AS usual_claims"),
            F.expr("sum(codes) / sum(claims) AS usual_codes"),
            F.expr("try_divide(sum(log_payments), sum(paid)) AS usual_log_payment"),
        )
        .selectExpr("*", f"usual_claims / sum(usual_claims) {setting_window} AS share")
        .selectExpr("*", f"sum(share * share) {setting_window} AS concentration")
    )
    # Unbiased estimate of the squared distance between facility and peer category shares.
    facility_concentration = (
        "try_divide(sum(claims * (claims - 1D)), sum(claims) * (sum(claims) - 1D))"
    )
    squared_distance = f"{facility_concentration} - 2 * sum(claims * share) / sum(claims) + max(concentration)"
    shrinkage_weight = f"sum(claims) / (sum(claims) + {_PRIOR_CLAIM_COUNT})"
    excess_log_payment = "coalesce(sum(log_payments - paid * usual_log_payment), 0)"
    excess_codes = "sum(codes - claims * usual_codes)"
    return (
        lookup_join(
            facility_category_stats, category_baselines, ["claim_type", "category"]
        )
        .groupBy(*_FACILITY_KEY)
        .agg(
            F.expr(
                f"{shrinkage_weight} * sqrt(greatest({squared_distance}, 0)) AS code_mix"
            ),
            F.expr(
                f"{excess_log_payment} / (sum(paid) + {_PRIOR_CLAIM_COUNT}) AS payment_level"
            ),
            F.expr(
                f"{excess_codes} / (sum(claims) + {_PRIOR_CLAIM_COUNT}) AS codes_per_claim"
            ),
        )
    )
