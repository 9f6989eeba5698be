"""Write and register the tables of the silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from claimlake.runtime import run_in_parallel
from claimlake.sources import catalog
from claimlake.sources.tables import UNPARTITIONED, PartitionLayout, write_table

# The partition layout of each partitioned table.
LAYOUTS = {
    "beneficiary_clean": PartitionLayout(("is_current",)),
    "claims_unified": PartitionLayout(("claim_year", "claim_type")),
    "prescriptions_clean": PartitionLayout(
        ("prescription_year", "prescription_month"), regroup=True
    ),
    "diagnosis_normalized": PartitionLayout(("diagnosis_sequence",)),
    "procedure_normalized": PartitionLayout(("procedure_sequence",)),
    "dim_patient": PartitionLayout(("is_current",)),
    "fact_claims": PartitionLayout(("claim_year",)),
    "fact_prescriptions": PartitionLayout(("prescription_year",)),
}


def publish_tables(
    spark: SparkSession,
    build_table: Callable[[str], DataFrame | None],
    table_names: Iterable[str],
    target: str,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Build the tables in parallel, overwrite them in ``target``, and return them as written.

    A table is skipped if ``build_table`` returns None. If ``database`` is set, written tables are
    registered in it and skipped tables are unregistered, so downstream jobs don't read stale data.
    """
    if database:
        catalog.create_database(spark, database, target)

    def publish_table(name: str) -> DataFrame | None:
        df = build_table(name)
        if df is None:
            if database:
                catalog.unregister_table(spark, database, name)
            return None
        path = f"{target}/{name}"
        layout = LAYOUTS.get(name, UNPARTITIONED)
        written_df = write_table(df, path, layout)
        if database:
            catalog.register_table(
                spark, database, name, path, df.schema, layout.partition_by
            )
        return written_df

    results = run_in_parallel(spark, publish_table, table_names)
    return {name: df for name, df in results.items() if df is not None}
