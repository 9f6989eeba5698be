"""Small synthetic test datasets. None of the IDs, codes or amounts are real.

The data is far dirtier than real feeds and is skewed: one patient has a third of each table's rows.
"""

from __future__ import annotations

import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimlake.feeds import DEFAULT_RULES
from claimlake.plans.bronze import bronze_schema

Row = dict[str, Any]

HOT_PATIENT = "HOT"

EDGE_CASE_DATES = (
    None,
    "",
    "20090230",
    "2009-06-17",
    "2009011",
    " 20100412",
    "00000101",
    "19991231",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "N/A",
    "$40",
    "1,250.00",
    "NaN",
    "1e999",
    "1d",
    " -12.5 ",
    "0",
    "1e2",
)
EDGE_CASE_CODES = (None, "", " ", "a10", "é𝔘𝔫x", "\uffee", "A10 ", "it's", "x" * 300)

_FEED_ROW_COUNTS = {
    "beneficiary": 150,
    "inpatient": 240,
    "outpatient": 240,
    "carrier": 200,
}
_LOAD_TIMESTAMPS = [
    datetime(year, month, 5, hour, 0, 0, 123456, UTC)
    for year in range(2008, 2012)
    for month, hour in ((1, 2), (1, 23), (8, 2))
]


def make_bronze_row(
    feed: str, loaded: str = "2009-01-05", source: str = "a.csv", **values: Any
) -> Row:
    """Build a bronze row, defaulting unspecified business columns to null."""
    load_timestamp = datetime.fromisoformat(loaded).replace(tzinfo=UTC)
    return {
        **dict.fromkeys(DEFAULT_RULES[feed].columns),
        **values,
        "bronze_load_timestamp": load_timestamp,
        "bronze_load_date": load_timestamp.date(),
        "bronze_source_file": source,
    }


def make_bronze_table(feed: str, rows: Iterable[Row]) -> pa.Table:
    """Convert rows to an Arrow table with the feed's bronze schema."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(bronze_schema(DEFAULT_RULES[feed]))
    )


def make_bronze_df(spark: SparkSession, feed: str, *values: Row) -> DataFrame:
    """Build a bronze DataFrame with one row per dict of ``make_bronze_row`` arguments."""
    return spark.createDataFrame(
        make_bronze_table(feed, (make_bronze_row(feed, **row) for row in values))
    )


def make_dirty_rows(feed: str) -> list[Row]:
    """Generate feed rows with invalid values, ties, corrections, double billing and many duplicates."""
    rng = random.Random(feed)
    rows = []
    for _ in range(_FEED_ROW_COUNTS.get(feed, 400)):
        base_date = date(
            rng.choice((2008, 2009, 2009, 2010)),
            rng.choice((1, 12)),
            rng.randint(1, 28),
        )
        values = {
            column: _generate_value(rng, column, base_date)
            for column in DEFAULT_RULES[feed].columns
        }
        loaded = rng.choice(_LOAD_TIMESTAMPS).isoformat()
        source = rng.choice(("a.csv", "b.csv"))
        rows.append(make_bronze_row(feed, loaded, source, **values))
    for row in rng.sample(rows, 40):
        column = rng.choice(
            [DEFAULT_RULES[feed].columns[1]] * 8 + DEFAULT_RULES[feed].columns
        )
        rows.append({**row, column: _generate_value(rng, column, date(2009, 1, 9))})
    rows += [
        make_bronze_row(feed, "2011-08-05", **_drop_bronze_metadata(row))
        for row in rng.sample(rows, 15)
    ]
    rows += rng.sample(rows, 10) + [{**rows[0], "desynpuf_id": HOT_PATIENT}] * 40
    rng.shuffle(rows)
    return rows


def make_csv_file(
    feed: str, num_rows: int = 120, tag: str = "", columns: list[str] | None = None
) -> bytes:
    """Generate a valid CSV file for the feed. The same ``tag`` produces the same records."""
    rng = random.Random(f"{feed}{tag}")
    all_columns = DEFAULT_RULES[feed].columns
    lines = [",".join(columns or all_columns).upper()]
    for row_index in range(num_rows):
        values = {
            column: _generate_value(rng, column, date(2009, 3, 1)) or ""
            for column in all_columns
        }
        values["desynpuf_id"] = f"P{row_index % 70:03}"
        cells = (values[column] for column in columns or all_columns)
        lines.append(",".join(f'"{cell}"' if "," in cell else cell for cell in cells))
    return "\n".join([*lines, ""]).encode()


def landing_files() -> list[Row]:
    """Build a batch of landing files with valid files and each kind of deliberate corruption."""
    valid_csv = make_csv_file("outpatient", 60)
    header, *lines = valid_csv.splitlines()
    first_column, *other_columns = DEFAULT_RULES["outpatient"].columns

    def join_lines(*parts: bytes) -> bytes:
        return b"\n".join(parts)

    def make_record(patient_id: bytes, last_field: bytes = b"") -> bytes:
        return patient_id + b",C1,1,20090101,20090102,H1,5.00,,," + last_field

    outpatient_files = {
        "good.csv": valid_csv,
        "sent again (copy).csv": valid_csv,
        "deep/er/good.csv": make_csv_file("outpatient", 55, "other"),
        "100% odd+name#1.csv": make_csv_file("outpatient", 50, "odd"),
        "reordered.csv": make_csv_file(
            "outpatient", 70, columns=[first_column, *reversed(other_columns)]
        ),
        "crlf.csv": make_csv_file("outpatient", 50, "crlf").replace(b"\n", b"\r\n"),
        "cr.csv": make_csv_file("outpatient", 50, "cr")
        .replace(b"\n", b"\r")
        .rstrip(b"\r"),
        "mixed ends.csv": header + b"\r\r\n\n\r" + lines[0] + b"\r\n\r\n",
        "short.csv": make_csv_file("outpatient", 49),
        "empty.csv": b"",
        "only a line end.csv": b"\n",
        "header only.csv": header,
        "bom.csv": b"\xef\xbb\xbf" + join_lines(header, make_record(b""), *lines),
        "lower.csv": join_lines(header.lower(), *lines),
        "padded.csv": join_lines(header.replace(b",", " \u00a0,\t".encode()), *lines),
        "quoted.csv": join_lines(
            b'"' + header.replace(b",", b'","') + b'"', make_record(b'""'), *lines
        ),
        "lacking.csv": make_csv_file(
            "outpatient", 50, columns=[first_column, *other_columns[2:-1]]
        ),
        "extra.csv": join_lines(
            header + b",\xc3\x89XTRA,N,", *(line + b",x, 7 ," for line in lines)
        ),
        "repeated.csv": join_lines(
            header + b",DESYNPUF_ID", make_record(b"", b","), make_record(b"P1", b",P2")
        ),
        "blank ids.csv": join_lines(
            header, *map(make_record, (b"", b"\t", "\u3000".encode())), b"", *lines
        ),
        "ragged.csv": join_lines(
            header, b"P1,C1", make_record(b"P2", b",,more"), *lines
        ),
        "quotes.csv": join_lines(
            header,
            *(
                make_record(b"Q", last_field)
                for last_field in (b'"a,""b"""', b'"open', b'"a"b', b'" x "', b'""""')
            ),
        ),
        "latin1.csv": join_lines(
            header, *lines[:3], *[make_record(b"", b"caf\xe9")] * 12, make_record(b"")
        ),
        "late faults.csv": join_lines(
            header, *lines * 3, b"\xff", make_record(b""), b"\xed\xa0\x80"
        ),
        "utf16.csv": valid_csv.decode().encode("utf-16"),
        "semicolons.csv": valid_csv.replace(b",", b";"),
        "UPPER.CSV": valid_csv,
        "notes.txt": b"made-up notes",
    }
    contents = {
        **{f"outpatient/{name}": content for name, content in outpatient_files.items()},
        "beneficiary/2008.csv": make_csv_file("beneficiary")
        + make_csv_file("beneficiary").split(b"\n")[1],
        "beneficiary/2009.csv": make_csv_file("beneficiary"),
        "inpatient/stays.csv": make_csv_file("inpatient"),
        "prescription/fills.csv": make_csv_file("prescription"),
        "prescription/more.csv": make_csv_file("prescription", 150),
        "dental/teeth.csv": b"TOOTH\n7\n",
        "dental/none.csv": b"TOOTH\n",
        "hospice/care.CSV": b"A\n1\n",
    }
    return [
        {
            "file_path": f"landing/{path}",
            "landed_at": _LOAD_TIMESTAMPS[-n % 11],
            "file_content": content,
        }
        for n, (path, content) in enumerate(contents.items())
    ]


def make_fuzzed_files(count: int) -> list[Row]:
    """Generate fuzzed landing files with random delimiters, quotes and invalid UTF-8."""
    rng = random.Random(count)
    tokens = [
        b",",
        b",",
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        b'"',
        b'""',
        b" ",
        b"\t",
        b"a",
        b"1",
        b"\0",
    ]
    tokens += [
        b"\xc3\xa9",
        b"\xc2\x85",
        b"\xef\xbb\xbf",
        b"\xc3",
        b"\xf0\x9f",
        b"DESYNPUF_ID",
    ]
    headers = [b"", b"DESYNPUF_ID", b"DESYNPUF_ID,CLM_ID\n", b'clm_id,"desynpuf_id"\r']
    return [
        {
            "file_path": f"landing/carrier/{file_index}.csv",
            "landed_at": rng.choice(_LOAD_TIMESTAMPS),
            "file_content": rng.choice(headers)
            + b"".join(rng.choices(tokens, k=file_index % 60)),
        }
        for file_index in range(count)
    ]


def make_zip_archive(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(folder: Path, contents: Mapping[str, bytes]) -> str:
    """Write files at paths relative to ``folder`` and return the folder path."""
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def write_landing_files(parent: Path, files: Iterable[Row]) -> str:
    """Write landing file rows as files under ``parent/landing`` and return that path."""
    return (
        write_files(parent, {f["file_path"]: f["file_content"] for f in files})
        + "/landing"
    )


def write_data_folder(folder: Path, include_rows: bool = True) -> str:
    """Write all synthetic tables, or only their schemas, to ``folder`` as Parquet files."""
    rules = [vars(rule) for rule in DEFAULT_RULES.values()]
    tables = {
        **{
            feed: make_bronze_table(feed, make_dirty_rows(feed))
            for feed in DEFAULT_RULES
        },
        "landing_files": pa.Table.from_pylist(landing_files()),
        "feed_rules": pa.Table.from_pylist(rules),
    }
    for name, table in tables.items():
        pq.write_table(
            table if include_rows else table.slice(0, 0), folder / f"{name}.parquet"
        )
    return str(folder)


def _drop_bronze_metadata(row: Row) -> Row:
    return {
        column: value
        for column, value in row.items()
        if not column.startswith("bronze_")
    }


def _generate_value(rng: random.Random, column: str, base_date: date) -> str | None:
    def maybe_inject_edge_case(
        value: Any, edge_cases: tuple[str | None, ...]
    ) -> str | None:
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    if column == "desynpuf_id":
        patient_id = HOT_PATIENT if rng.random() < 0.33 else f"P{rng.randint(1, 14)}"
        return maybe_inject_edge_case(
            patient_id, (None, None, "", "p1", "P1 ", f"X{rng.randint(1, 99)}")
        )
    if column == "bene_birth_dt":
        return maybe_inject_edge_case(
            f"{rng.choice((1920, 1926, 1936, 1946, 1960))}0101", EDGE_CASE_DATES
        )
    if column == "bene_death_dt":
        return maybe_inject_edge_case(
            rng.choice((None, f"{base_date:%Y%m%d}")), EDGE_CASE_DATES
        )
    if column.endswith("_dt"):
        offset_days = (
            rng.choice((-2, 0, 0, 1, 2, 5, 9, 45)) if column == "clm_thru_dt" else 0
        )
        return maybe_inject_edge_case(
            f"{base_date + timedelta(offset_days):%Y%m%d}", EDGE_CASE_DATES
        )
    if "_amt" in column:
        candidates = [f"{rng.uniform(1, 300):.2f}"] * 12 + [
            "0.1",
            "0.2",
            "10000",
            "10000.01",
            "-9000",
        ]
        return maybe_inject_edge_case(rng.choice(candidates), EDGE_CASE_NUMBERS)
    if column in ("qty_dspnsd_num", "days_suply_num"):
        candidates = (
            "1",
            "2.9",
            "7",
            "30",
            "30.900",
            "90",
            "365",
            "366",
            "-30",
            "2147483648",
        )
        return maybe_inject_edge_case(rng.choice(candidates), EDGE_CASE_NUMBERS)
    if column.startswith("icd9"):
        codes = ["A10", "A10", "A101", "B20", "0389", "C3"]
        nulls = [] if column.endswith("_1") else [None] * 12
        return maybe_inject_edge_case(rng.choice(codes + nulls), EDGE_CASE_CODES)
    cardinalities = {
        "clm_id": 200,
        "pde_id": 350,
        "prvdr_num": 14,
        "prf_physn_npi": 9,
        "prod_srvc_id": 14,
    }
    cardinality = cardinalities.get(
        column, 5 if column in ("bene_race_cd", "sp_state_code") else 2
    )
    return maybe_inject_edge_case(str(rng.randint(1, cardinality)), (None, "", " 1"))
