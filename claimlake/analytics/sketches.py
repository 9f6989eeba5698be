"""Approximate aggregates from mergeable sketches. Each takes one pass and shuffles only sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import PAID_FEEDS, PATIENT, SERVICE_FEEDS, Tables
from claimlake.functions.quoting import identifier, literal
from claimlake.operators.reshape import union_by_name
from claimlake.plans.views import union_services

PERCENTILES = (25, 50, 75, 90, 95, 99)

# The key columns of each feed that are prone to skew.
KEY_COLUMNS = {
    "inpatient": (PATIENT, "prvdr_num"),
    "outpatient": (PATIENT, "prvdr_num"),
    "carrier": (PATIENT, "prf_physn_npi"),
    "prescription": (PATIENT, "prod_srvc_id"),
}

# Log2 of the HyperLogLog register count: at most 16 KB, with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, a frequent value's count error is below 0.05% of the total count.
_MAX_ITEMS_TRACKED = 10_000


def build_patient_sketches(bronze: Tables) -> DataFrame:
    """Return the exact ``row_count`` and a patient HLL ``sketch`` per ``feed`` and ``month_start``."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64({PATIENT}), {_HLL_PRECISION_BITS}) AS sketch"
    return (
        union_services(bronze, SERVICE_FEEDS)
        .dropna(subset=[PATIENT, "service_date"])
        .groupBy("feed", F.expr("trunc(service_date, 'MM') AS month_start"))
        .agg(F.expr("count(*) AS row_count"), F.expr(sketch))
    )


def distinct_patients(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and estimated patients by feed or 'all', and by month, year or 'all'."""
    periods = "array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')"
    return (
        sketches.withColumn("feed", F.expr("explode(array(feed, 'all'))"))
        .withColumn("period", F.expr(f"explode({periods})"))
        .groupBy("feed", "period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_patients"),
        )
    )


def estimate_cost_quantiles(
    bronze: Tables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate payment percentiles per feed and year. Each is an observed amount, not interpolated."""
    percentile_array = (
        f"array({', '.join(f'{percentile:d}' for percentile in percentiles)})"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = (
        union_services(bronze, PAID_FEEDS)
        .groupBy("feed", F.expr("year(service_date) AS service_year"))
        .agg(
            F.expr("count(payment_amount) AS value_count"),
            F.percentile_approx(
                "payment_amount", fractions, _PERCENTILE_ACCURACY
            ).alias("amounts"),
        )
    )
    estimates = aggregated.filter("value_count > 0").selectExpr(
        "*",
        f"inline(arrays_zip({percentile_array}, amounts)) AS (percentile, approx_amount)",
    )
    return estimates.select(
        "feed", "service_year", "percentile", "value_count", "approx_amount"
    )


def estimate_frequent_keys(
    bronze: Tables,
    key_columns: Mapping[str, Sequence[str]] = KEY_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Return values that make up at least ``min_share`` of a key column, with estimated counts.

    The threshold is lowered to 90% of ``min_share`` to avoid false negatives.
    """
    threshold = 0.9 * min_share

    def build_summary_sql(column: str) -> str:
        quoted_col = identifier(column)
        top_k = f"approx_top_k({quoted_col}, {int(1 / threshold) + 1}, {_MAX_ITEMS_TRACKED})"
        return f"""({literal(column)} AS column_name, count({quoted_col}) AS value_count,
            {top_k} FILTER (WHERE {quoted_col} IS NOT NULL) AS top)"""

    summaries = union_by_name(
        bronze[feed].selectExpr(
            f"{literal(feed)} AS table_name",
            f"inline(array({', '.join(map(build_summary_sql, keys))}))",
        )
        for feed, keys in key_columns.items()
        if feed in bronze
    )
    return summaries.selectExpr(
        "table_name",
        "column_name",
        "inline(top) AS (key_value, approx_count)",
        "value_count",
    ).filter(f"approx_count >= {threshold!r}D * value_count")
