"""Incremental loading of new and late-arriving fills into the ``prescriptions_clean`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions import money
from claimlake.operators.dedup import prefilter_by_key_hash
from claimlake.operators.reshape import union_by_name
from claimlake.plans.layers import LAYOUTS
from claimlake.plans.silver import clean_prescriptions
from claimlake.sources.tables import read_table_with_schema, save

LAYOUT = LAYOUTS["prescriptions_clean"]
MONTH_PARTITION = LAYOUT.partition_by


def refresh_prescriptions(path: str, fills: DataFrame) -> DataFrame:
    """Clean bronze ``fills``, append them to the table at ``path``, and return the table.

    Only rows missing from the table are appended, as new files in their month partitions; existing
    files are never modified or deleted. A refresh is therefore idempotent and safe to rerun after
    an interruption, and the result matches a full rebuild. Exact duplicates (including load and
    source file) are kept as separate rows only if they arrive in the same batch.
    """
    spark = fills.sparkSession
    cleaned = clean_prescriptions(fills)
    min_load_date = fills.selectExpr("min(bronze_load_date)").first()[0]
    # Parquet statistics let the scan skip files from earlier loads without reading their rows.
    existing = read_table_with_schema(spark, path, cleaned.schema)
    recent = existing.filter(F.col("bronze_load_date") >= F.lit(min_load_date))
    lineage_cols = ["bronze_load_timestamp", "bronze_source_file"]
    already_loaded = prefilter_by_key_hash(
        recent, fills.select(*lineage_cols).distinct(), lineage_cols
    )
    save(
        cleaned if already_loaded.isEmpty() else cleaned.exceptAll(already_loaded),
        path,
        LAYOUT,
        mode="append",
    )
    return read_table_with_schema(spark, path, cleaned.schema)


def compute_monthly_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each month's row counts before and after refreshing, and its resulting total cost."""
    combined = union_by_name(
        [
            before.select(*MONTH_PARTITION),
            after.selectExpr(*MONTH_PARTITION, "total_cost", "true AS after"),
        ]
    )
    monthly_totals = combined.groupBy(*MONTH_PARTITION).agg(
        F.expr("count_if(after IS NULL) AS rows_before"),
        F.expr("count(after) AS rows_after"),
        F.expr(money.total_or_zero("total_cost")).alias("total_cost"),
    )
    return monthly_totals.selectExpr(
        *MONTH_PARTITION,
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
        "rows_after > rows_before AS refreshed",
        "total_cost",
    )
