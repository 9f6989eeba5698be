"""Reference implementations of the queries in DuckDB SQL.

Each query has a SQL file of the same name in the ``sql`` directory next to its module. For
approximate results, separate statements define the invariants that must hold. The statements
favor simplicity over scalability, and the tests compare the Spark jobs against them. Each may
use the typed views below as well as the bronze tables.
"""

from __future__ import annotations

from pathlib import Path
from types import ModuleType

from claimlake.feeds import CHRONIC_FLAGS, DEFAULT_RULES


def _parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'
        THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


def _parse_number_sql(expr: str, sql_type: str = "DOUBLE") -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast(trim({expr}) AS {sql_type}) END"""


def _parse_decimal_sql(expr: str) -> str:
    return _parse_number_sql(expr, "DECIMAL(38, 8)")


def _typed_feed_sql(
    feed: str, id_col: str, start_col: str, end_col: str, cost_expr: str
) -> str:
    return f"""SELECT *, '{feed}' AS feed, {id_col} AS record_id,
        {_parse_date_sql(start_col)} AS service_date, {_parse_date_sql(end_col)} AS end_date,
        {_parse_number_sql(cost_expr)} AS payment, {_parse_decimal_sql(cost_expr)} AS amount FROM {feed}"""


_SNAPSHOT_ORDER = ", ".join(
    f"{column} NULLS FIRST"
    for column in (
        "bronze_load_timestamp",
        "bronze_source_file",
        *DEFAULT_RULES["beneficiary"].columns,
        "bronze_load_date",
    )
)

TYPED_VIEWS = f"""
WITH claims AS (
    SELECT *, feed AS claim_type, year(service_date)::INT AS claim_year,
        list_value(*COLUMNS('^icd9_dgns_cd_')) AS diagnoses,
        list_value(*COLUMNS('^icd9_prcdr_cd_')) AS procedures,
        [{", ".join(_parse_decimal_sql(f"line_nch_pmt_amt_{line}") for line in (1, 2, 3))}] AS line_amounts
    FROM (
        {_typed_feed_sql("inpatient", "clm_id", "clm_from_dt", "clm_thru_dt", "clm_pmt_amt")}
        UNION ALL BY NAME
        {_typed_feed_sql("outpatient", "clm_id", "clm_from_dt", "clm_thru_dt", "clm_pmt_amt")}
        UNION ALL BY NAME
        {_typed_feed_sql("carrier", "clm_id", "clm_from_dt", "clm_thru_dt", "'0'")}
    )
), fills AS (
    SELECT *,
        year(service_date)::INT AS prescription_year,
        month(service_date)::INT AS prescription_month,
        try_cast(trunc({_parse_number_sql("qty_dspnsd_num")}) AS INT) AS qty_dispensed,
        try_cast(trunc({_parse_number_sql("days_suply_num")}) AS INT) AS days_supply,
        CASE WHEN ptnt_pay_amt IS NULL THEN 0 ELSE {_parse_number_sql("ptnt_pay_amt")} END AS patient_pay,
        if(days_supply > 0 AND payment > 0, payment / days_supply, 0) AS cost_per_day
    FROM ({_typed_feed_sql("prescription", "pde_id", "srvc_dt", "srvc_dt", "tot_rx_cst_amt")})
), services AS (
    SELECT * FROM claims UNION ALL BY NAME SELECT * FROM fills
), versions AS (
    SELECT *,
        (row_number() OVER history)::INT AS patient_version,
        bronze_load_date AS effective_start_date,
        coalesce(lead(bronze_load_date) OVER history, DATE '9999-12-31') AS effective_end_date,
        lead(bronze_load_date) OVER history IS NULL AS is_current,
        {_parse_date_sql("bene_birth_dt")} AS born,
        {_parse_date_sql("bene_death_dt")} AS died,
        floor((DATE '2011-01-01' - born) / 365.25)::BIGINT AS age,
        CASE WHEN age < 65 THEN 'under 65' WHEN age < 75 THEN '65-74' WHEN age < 85 THEN '75-84'
            WHEN age >= 85 THEN '85+' ELSE 'Unknown' END AS age_band,
        CASE bene_sex_ident_cd WHEN '1' THEN 'Male' WHEN '2' THEN 'Female'
            ELSE 'Unknown' END AS gender,
        CASE bene_race_cd WHEN '1' THEN 'White' WHEN '2' THEN 'Black' WHEN '3' THEN 'Other'
            WHEN '5' THEN 'Hispanic' ELSE 'Unknown' END AS race,
        flatten([{", ".join(f"if({flag} = '1', ['{flag}'], [])" for flag in CHRONIC_FLAGS)}]) AS conditions,
        len(conditions)::INT AS chronic_condition_count
    FROM beneficiary
    WINDOW history AS (PARTITION BY desynpuf_id ORDER BY {_SNAPSHOT_ORDER})
), patients AS (
    SELECT versions.*, coalesce(cost, 0) AS cost
    FROM versions
    LEFT JOIN (SELECT desynpuf_id, sum(amount) AS cost FROM services GROUP BY 1) USING (desynpuf_id)
    WHERE is_current AND desynpuf_id IS NOT NULL
)"""


def load_sql_statements(module: ModuleType, subfolder: str = "") -> dict[str, str]:
    """Load a module's ``sql`` files, keyed by name, with the typed views prepended to each."""
    files = sorted((Path(module.__file__).with_name("sql") / subfolder).glob("*.sql"))
    return {
        file.stem: f"{TYPED_VIEWS}\nSELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in files
    }
