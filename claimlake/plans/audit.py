"""Bronze table audits: cast failures, invalid claims and load lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.feeds import CLAIM_FEEDS, PATIENT, SERVICE_FEEDS, Tables
from claimlake.functions.parsing import number, strict_date, whole_number
from claimlake.functions.quoting import identifier, literal
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import lookup_join
from claimlake.plans.silver import claim_payment
from claimlake.plans.views import union_services
from claimlake.sources.tables import PartitionLayout, write_table

# Rows loaded more than this many days after their service date count as late-arriving.
LATE_ARRIVAL_DAYS = 90

_COUNT_COLUMNS = ("qty_dspnsd_num", "days_suply_num")
_PARSERS = {"date": strict_date, "double": number, "int": whole_number}
# This string parses as every target type, so it can stand in for any successfully cast value.
_VALID_VALUE_PLACEHOLDER = "20000101"


def get_target_type(column: str) -> str | None:
    """Return the type that a bronze column is cast to, or None if it remains a string."""
    if column.endswith("_dt"):
        return "date"
    if "_amt" in column:
        return "double"
    return "int" if column in _COUNT_COLUMNS else None


def audit_cast_losses(bronze: Tables) -> DataFrame:
    """Count null, empty, lost and successfully cast values per table, typed column and load year.

    A lost value is a non-empty string that casts to null. The smallest is reported as an example.
    """
    value_counts_df = union_by_name(
        _count_column_values(df, name) for name, df in bronze.items()
    )
    is_lost = f"text NOT IN ('', '{_VALID_VALUE_PLACEHOLDER}')"

    def count_where(condition: str) -> str:
        return f"sum(IF({condition}, count, 0))"

    return value_counts_df.groupBy(
        "table_name", "column_name", "load_year", "target_type"
    ).agg(
        F.expr("sum(count) AS row_count"),
        F.expr(count_where("text IS NULL")).alias("null_count"),
        F.expr(count_where("text = ''")).alias("empty_count"),
        F.expr(count_where(is_lost)).alias("lost_count"),
        F.expr(count_where(f"text = '{_VALID_VALUE_PLACEHOLDER}'")).alias(
            "typed_count"
        ),
        F.expr(f"min(IF({is_lost}, text, NULL)) AS smallest_lost_value"),
    )


def flag_invalid_claims(bronze: Tables) -> DataFrame:
    """Return every raw claim row with its ``claim_type`` and validation failure ``reasons``.

    ``reasons`` is a comma-separated string, and is empty for a valid claim.
    """
    claims_df = union_by_name(
        bronze[feed].withColumns(
            {"claim_type": F.lit(feed), "_paid": claim_payment(bronze[feed])}
        )
        for feed in CLAIM_FEEDS
        if feed in bronze
    )
    patients_df = bronze["beneficiary"].selectExpr(PATIENT, "true AS _known").distinct()
    enriched_df = lookup_join(claims_df, patients_df, [PATIENT], "left").withColumns(
        {"_from": strict_date("clm_from_dt"), "_thru": strict_date("clm_thru_dt")}
    )
    failure_conditions = {
        "no_patient_id": f"coalesce({PATIENT}, '') = ''",
        "unknown_patient": f"{PATIENT} != '' AND _known IS NULL",
        "no_claim_id": "coalesce(clm_id, '') = ''",
        "bad_date": "_from IS NULL OR _thru IS NULL",
        "reversed_dates": "_thru < _from",
        "bad_payment": "_paid IS NULL",
    }
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in failure_conditions.items()
    )
    return enriched_df.selectExpr(
        "* EXCEPT (_known, _paid, _from, _thru)",
        f"concat_ws(',', {reason_exprs}) AS reasons",
    )


def quarantine_claims(bronze: Tables, target_dir: str) -> DataFrame:
    """Write the claims to ``target_dir/screened_claims``, partitioned by ``outcome``.

    The accepted and quarantined partitions come from a single write, so every claim is in exactly
    one of them. Returns the written table.
    """
    outcome_expr = "IF(reasons = '', 'accepted', 'quarantined') AS outcome"
    flagged_df = flag_invalid_claims(bronze).selectExpr("*", outcome_expr)
    return write_table(
        flagged_df, f"{target_dir}/screened_claims", PartitionLayout(("outcome",))
    )


def audit_load_lineage(bronze: Tables) -> DataFrame:
    """Summarize files, rows, patients, service dates and late rows per service table and load run.

    ``known_id_rows`` counts the rows whose claim or fill id was already loaded by an earlier run.
    """
    run_keys = ["table_name", "bronze_load_timestamp"]
    services_df = union_services(bronze, SERVICE_FEEDS).withColumnRenamed(
        "feed", "table_name"
    )
    file_stats_df = services_df.groupBy(*run_keys, "bronze_source_file").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(service_date) AS first_day"),
        F.expr("max(service_date) AS last_day"),
        F.expr(
            f"count_if(datediff(bronze_load_date, service_date) > {LATE_ARRIVAL_DAYS}) AS late"
        ),
    )
    patients_df = services_df.select(*run_keys, PATIENT).distinct()
    # After aggregation, the window sees one row per id and load run, however often the id was sent.
    first_run = F.min("bronze_load_timestamp").over(
        Window.partitionBy("table_name", "record_id")
    )
    resubmitted_df = (
        services_df.dropna(subset="record_id")
        .groupBy(*run_keys, "record_id")
        .agg(F.expr("count(*) AS known"))
        .withColumn("first_run", first_run)
        .filter("bronze_load_timestamp > first_run")
        .select(*run_keys, "known")
    )
    return (
        union_by_name([file_stats_df, patients_df, resubmitted_df])
        .groupBy(*run_keys)
        .agg(
            F.expr("count(bronze_source_file) AS file_count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr(f"count({PATIENT}) AS patient_count"),
            F.expr("min(first_day) AS first_service_date"),
            F.expr("max(last_day) AS last_service_date"),
            F.expr("sum(late) AS late_rows"),
            F.expr("coalesce(sum(known), 0) AS known_id_rows"),
        )
    )


def _count_column_values(df: DataFrame, table_name: str) -> DataFrame:
    """Count each ``text`` value per typed column, replacing castable values with a placeholder.

    This makes nearly all rows identical, so they are aggregated before being unpivoted.
    """
    target_types = {
        column: dtype for column in df.columns if (dtype := get_target_type(column))
    }
    normalized_cols = (
        F.nvl2(_PARSERS[dtype](column), F.lit(_VALID_VALUE_PLACEHOLDER), column).alias(
            column
        )
        for column, dtype in target_types.items()
    )
    counts_df = df.groupBy(
        F.expr("year(bronze_load_date) AS load_year"), *normalized_cols
    ).count()
    stack_args = ", ".join(
        f"{literal(c)}, '{dtype}', {identifier(c)}" for c, dtype in target_types.items()
    )
    return counts_df.selectExpr(
        f"{literal(table_name)} AS table_name",
        "load_year",
        "count",
        f"stack({len(target_types)}, {stack_args}) AS (column_name, target_type, text)",
    )
