"""CSV records of landing files, each read by the header of its own file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from claimlake.feeds import PATIENT, FeedRule
from claimlake.functions import csv_text
from claimlake.functions.quoting import literal, literal_array
from claimlake.sources.landing import read_blocks, read_header_lines

# What can become of a line. Every status after the first three is a reason for rejection.
HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"
LINE_REJECT_REASONS = ("bad_utf8", "bad_quoting", "wrong_field_count")
FILE_REJECT_REASONS = ("cannot_open", "unreadable_header", "no_patient_id_column")


def read_headers(files: DataFrame) -> DataFrame:
    """Each CSV file with the normalized ``names`` in its header; null if that is unreadable."""
    heads = read_header_lines(files)
    return heads.selectExpr(
        "*", f"{csv_text.parse_normalized_header('header')} AS names"
    )


def parse_lines(files: DataFrame, rules: Iterable[FeedRule] = ()) -> DataFrame:
    """One row for each CSV file's header and one for each of its other lines.

    Fields are separated by commas and may be double-quoted; a record never spans lines. A row
    has the file's ``file_path``, ``feed`` and ``landed_at``, and:

    * ``line``: the bytes as sent, null on the header's row.
    * ``status``: what became of it. A rejected file passes its reason to all non-empty lines.
    * ``names`` and ``fields``: the header's names, null where repeated, and the line's values.
    * ``record``: the values of the columns in its feed's rule, untrimmed, null if empty or absent.
    """
    named = read_blocks(files).selectExpr(
        "*", f"{csv_text.parse_normalized_header('header')} AS names"
    )
    columns = build_feed_names_expr({rule.feed: rule.columns for rule in rules})
    about = ("file_path", "feed", "landed_at")
    blocks = named.selectExpr(
        *about,
        "transform(names, (name, i) -> IF(array_position(names, name) > i, name, NULL)) AS names",
        f"transform({columns}, name -> int(array_position(names, name)) - 1) AS places",
        f"""CASE WHEN size_bytes IS NULL THEN 'cannot_open'
            WHEN names IS NULL THEN 'unreadable_header'
            WHEN NOT array_contains(names, '{PATIENT}') THEN 'no_patient_id_column' END AS fault""",
        "IF(block = 0, concat(array(string(NULL)), lines), lines) AS lines",
    )
    lines = blocks.selectExpr(
        *about,
        "names",
        "places",
        "fault",
        "posexplode_outer(lines) AS (position, line)",
    ).filter("position IS NOT NULL")
    # As the output of a generator, the fields are split off once instead of wherever they are used.
    split = lines.selectExpr(
        "*", f"explode_outer(array({csv_text.parse_fields('line')})) AS fields"
    )
    return split.selectExpr(
        *about,
        "line",
        f"""CASE WHEN line IS NULL THEN coalesce(fault, '{HEADER}')
            WHEN line = '' THEN '{EMPTY}'
            WHEN fault IS NOT NULL THEN fault
            WHEN NOT is_valid_utf8(line) THEN 'bad_utf8'
            WHEN NOT {csv_text.is_well_quoted("line")} THEN 'bad_quoting'
            WHEN size(fields) != size(names) THEN 'wrong_field_count'
            ELSE '{ACCEPTED}' END AS status""",
        "names",
        "fields",
        "transform(places, place -> nullif(get(fields, place), '')) AS record",
    )


def build_feed_names_expr(names: Mapping[str, Iterable[str]]) -> str:
    """SQL for the lower-case names that are given for a row's ``feed``; none for other feeds."""
    cases = (
        f"WHEN feed = {literal(feed)} THEN {literal_array(map(str.lower, columns))}"
        for feed, columns in names.items()
    )
    return f"CASE {' '.join(cases)} WHEN true THEN {literal_array([])} END"
