"""Streaming prescription jobs: fill deduplication and windowed spend per drug."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import LOAD_ID, get_business_columns
from claimlake.operators.dedup import find_new_rows
from claimlake.plans.audit import LATE_ARRIVAL_DAYS
from claimlake.plans.views import TOTAL_PAID, standardize_services
from claimlake.runtime import materialize
from claimlake.sources.loads import DEFAULT_BUCKETS, KeyBuckets, KeyedTable, LoadLog
from claimlake.streaming.runner import create_append_writer, run_streams, update


def pass_on_once(
    prescription: DataFrame,
    target: str,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Deduplicate a stream of fills, however late duplicates arrive, and return the stored fills.

    Without a watermark, the state store would have to retain every fill indefinitely. The target
    table already does, so each batch is deduplicated against the table's matching ``buckets``.
    """
    spark = prescription.sparkSession
    fills_df = prescription.select(*get_business_columns(prescription))
    bucketing = KeyBuckets(tuple(fills_df.columns), buckets)
    schema = bucketing.assign(fills_df).schema
    fills_table = LoadLog(
        spark, f"{target}/fills", layout=bucketing.layout, schema=schema
    )

    def append_new_fills(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if fills_table.loads():
            new_df = materialize(new_df)
            new_df = find_new_rows(
                new_df, bucketing.touched(fills_table.read(), new_df), new_df.columns
            )
        fills_table.add(batch_id, bucketing.assign(new_df))

    run_streams(
        spark,
        {"fills": fills_df.writeStream.foreachBatch(append_new_fills)},
        target,
        every,
    )
    return fills_table.read().drop(LOAD_ID, bucketing.column)


def monitor_drug_spend(
    prescription: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Maintain and return fill count and cost per drug in 28-day windows starting every Monday.

    Undated fills, and those loaded over 90 days after the service date, are quarantined in
    ``target/set_aside``. Lateness is derived from each row rather than a watermark, so the result
    does not depend on arrival order. The state is one row per drug and week.
    """
    spark = prescription.sparkSession
    windows_table = KeyedTable(
        spark, f"{target}/windows", ["window_start", "prod_srvc_id"]
    )
    quarantine_table = LoadLog(spark, f"{target}/set_aside")
    fills_df = standardize_services(prescription, "prescription").selectExpr(
        "*",
        f"""CASE WHEN service_date IS NULL THEN 'undated'
            WHEN datediff(bronze_load_date, service_date) > {LATE_ARRIVAL_DAYS} THEN 'late'
            END AS reason""",
    )
    rejected_df = fills_df.filter("reason IS NOT NULL").select(
        *prescription.columns, "reason"
    )
    # Windows are aligned to 1970-01-01, a Thursday, so a four-day offset starts them on Monday.
    window = F.window(
        F.expr("CAST(service_date AS TIMESTAMP_NTZ)"), "28 days", "7 days", "4 days"
    )
    totals_df = (
        fills_df.filter("reason IS NULL")
        .select(window, "prod_srvc_id", "payment_amount")
        .groupBy(F.expr("date(window.start) AS window_start"), "prod_srvc_id")
        .agg(
            F.expr("count(*) AS fill_count"),
            F.expr(f"{TOTAL_PAID} AS total_cost"),
        )
    )
    writers = {
        "windows": update(windows_table, totals_df),
        "set_aside": create_append_writer(quarantine_table, rejected_df),
    }
    run_streams(spark, writers, target, every)
    return windows_table.read()
