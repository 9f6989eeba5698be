"""Column definitions and file validation rules for the five feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

FACILITY_FEEDS = ("inpatient", "outpatient")
CLAIM_FEEDS = (*FACILITY_FEEDS, "carrier")
PAID_FEEDS = (*FACILITY_FEEDS, "prescription")
SERVICE_FEEDS = (*CLAIM_FEEDS, "prescription")
FEEDS = ("beneficiary", *SERVICE_FEEDS)

PATIENT = "desynpuf_id"
AUDIT_COLUMNS = ("bronze_load_timestamp", "bronze_load_date", "bronze_source_file")
# Partition column of every incrementally loaded table.
LOAD_ID = "load_id"

# Name prefixes of the numbered columns that hold a claim's codes and line payments.
DIAGNOSIS_COLUMN_PREFIX = "icd9_dgns_cd_"
PROCEDURE_COLUMN_PREFIX = "icd9_prcdr_cd_"
LINE_PAYMENT_COLUMN_PREFIX = "line_nch_pmt_amt_"

# The eleven chronic-condition flags of a patient snapshot; '1' means the condition is present.
CHRONIC_FLAGS = (
    "sp_alzhdmta",
    "sp_chf",
    "sp_chrnkidn",
    "sp_cncr",
    "sp_copd",
    "sp_depressn",
    "sp_diabetes",
    "sp_ischmcht",
    "sp_osteoprs",
    "sp_ra_oa",
    "sp_strketia",
)

# A payment strictly above this many dollars is high-cost.
HIGH_COST_THRESHOLD = 10_000

# Study period of the standard analyses, and the reference date for calculating age.
STUDY_YEARS = range(2008, 2011)
STUDY_END = date(2011, 1, 1)

_MAX_FEEDS = 1_000


@dataclass(frozen=True)
class FeedRule:
    """Validation rule for a feed's files. Column names are spelled as in the file headers."""

    feed: str
    min_rows: int
    required_columns: tuple[str, ...]
    optional_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The business columns of the feed's bronze table."""
        names = (*self.required_columns, *self.optional_columns)
        return list(dict.fromkeys(name.lower() for name in names))


Rules = Mapping[str, FeedRule]
Tables = Mapping[str, DataFrame]


def _numbered_columns(prefix: str, first: int, last: int) -> tuple[str, ...]:
    return tuple(f"{prefix.upper()}{number}" for number in range(first, last + 1))


# Minimum data rows per file, and required and optional header columns, for each feed.
DEFAULT_RULES: Rules = {
    "beneficiary": FeedRule(
        feed="beneficiary",
        min_rows=100,
        required_columns=(
            "DESYNPUF_ID",
            "BENE_BIRTH_DT",
            "BENE_DEATH_DT",
            "BENE_SEX_IDENT_CD",
            "BENE_RACE_CD",
            "BENE_ESRD_IND",
            "SP_STATE_CODE",
            "BENE_COUNTY_CD",
        ),
        optional_columns=tuple(flag.upper() for flag in CHRONIC_FLAGS),
    ),
    "inpatient": FeedRule(
        feed="inpatient",
        min_rows=50,
        required_columns=(
            "DESYNPUF_ID",
            "CLM_ID",
            "SEGMENT",
            "CLM_FROM_DT",
            "CLM_THRU_DT",
            "PRVDR_NUM",
            "CLM_PMT_AMT",
            "NCH_PRMRY_PYR_CLM_PD_AMT",
        ),
        optional_columns=_numbered_columns(DIAGNOSIS_COLUMN_PREFIX, 1, 10)
        + _numbered_columns(PROCEDURE_COLUMN_PREFIX, 1, 6),
    ),
    "outpatient": FeedRule(
        feed="outpatient",
        min_rows=50,
        required_columns=(
            "DESYNPUF_ID",
            "CLM_ID",
            "SEGMENT",
            "CLM_FROM_DT",
            "CLM_THRU_DT",
            "PRVDR_NUM",
            "CLM_PMT_AMT",
        ),
        optional_columns=_numbered_columns(DIAGNOSIS_COLUMN_PREFIX, 1, 3),
    ),
    "carrier": FeedRule(
        feed="carrier",
        min_rows=100,
        required_columns=(
            "DESYNPUF_ID",
            "CLM_ID",
            "CLM_FROM_DT",
            "CLM_THRU_DT",
            "ICD9_DGNS_CD_1",
            "PRF_PHYSN_NPI",
        ),
        optional_columns=_numbered_columns(DIAGNOSIS_COLUMN_PREFIX, 2, 4)
        + _numbered_columns(LINE_PAYMENT_COLUMN_PREFIX, 1, 3),
    ),
    "prescription": FeedRule(
        feed="prescription",
        min_rows=50,
        required_columns=(
            "DESYNPUF_ID",
            "PDE_ID",
            "SRVC_DT",
            "PROD_SRVC_ID",
            "QTY_DSPNSD_NUM",
            "DAYS_SUPLY_NUM",
            "TOT_RX_CST_AMT",
        ),
        optional_columns=("PTNT_PAY_AMT",),
    ),
}


def rules_from_table(rules_df: DataFrame) -> Rules:
    """Read the rules from a config table with one row per feed."""
    rows = rules_df.limit(_MAX_FEEDS + 1).collect()
    if len(rows) > _MAX_FEEDS:
        raise ValueError(f"A rules table may describe at most {_MAX_FEEDS} feeds")
    return {
        row.feed: FeedRule(
            row.feed,
            row.min_rows,
            tuple(row.required_columns),
            tuple(row.optional_columns or ()),
        )
        for row in rows
    }


def get_business_columns(df: DataFrame) -> list[str]:
    """Return the columns of a bronze table that came from the feed, in schema order."""
    return [name for name in df.columns if name not in (*AUDIT_COLUMNS, LOAD_ID)]


def get_arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort bronze rows from oldest to newest.

    Business columns break ties within a load and file, so the order is deterministic regardless
    of the table's physical layout.
    """
    business_columns = get_business_columns(df)
    return [
        "bronze_load_timestamp",
        "bronze_source_file",
        *business_columns,
        "bronze_load_date",
    ]
