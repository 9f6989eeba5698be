"""Plain Python reference implementations for Spark jobs whose logic SQL cannot express."""

from __future__ import annotations

import csv
import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date
from typing import Any

import numpy as np

from claimlake.feeds import DEFAULT_RULES, FeedRule

Row = dict[str, Any]


def parse_date(text: str | None) -> date | None:
    if text is None or not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def parse_number(text: str | None) -> float | None:
    if text is None or set(text) - set("0123456789+-.eE "):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def exact_pagerank(nodes, weights):
    """Solve PageRank as a linear system, given edge weights keyed by (source, target)."""
    adjacency = np.array(
        [[weights.get((src, dst), 0.0) for dst in nodes] for src in nodes]
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


class LandingFile:
    """A landing file decoded line by line, with ``None`` for lines that are not valid UTF-8."""

    def __init__(self, row: Row) -> None:
        self.path = row["file_path"]
        self.landed_at = row["landed_at"]
        self.feed = self.path.split("/")[1]
        self.size = len(row["file_content"])
        self.rule = DEFAULT_RULES.get(self.feed, FeedRule(self.feed, 1, ()))
        header, *self.raw_lines = row["file_content"].splitlines() or [b"\xff"]
        self.header = _decoded(header)
        self.lines = [_decoded(line) for line in self.raw_lines]
        self.names = [name.strip() for name in (self.header or "").split(",")]

    def blanks(self, lines: list[str | None]) -> Counter[str]:
        rows = (zip(self.names, line.split(",")) for line in lines if line is not None)
        return Counter(name for row in rows for name, cell in row if not cell.strip())

    def columns(self) -> list[str]:
        header = (self.header or "").removeprefix("\ufeff")
        return [
            name.strip().lower() for name in _parse_fields(header) or header.split(",")
        ]

    def records(self) -> Iterator[Row]:
        columns = self.columns()
        for line in self.lines if "desynpuf_id" in columns else []:
            fields = _parse_fields(line) if line else None
            if fields and len(fields) == len(columns):
                yield {name: fields[columns.index(name)] or None for name in columns}


def parse_csv_files(
    rows: list[Row], readable: bool = False, known: bool = False
) -> list[LandingFile]:
    files = (LandingFile(row) for row in rows if row["file_path"].endswith(".csv"))
    filtered_files = (f for f in files if f.header is not None or not readable)
    filtered_files = (f for f in filtered_files if f.feed in DEFAULT_RULES or not known)
    return sorted(filtered_files, key=lambda file: (file.landed_at, file.path))


def routes(rows: list[Row]) -> Iterator[Row]:
    targets = {
        f.path: f"landing/{f.feed}/{f.path.rpartition('/')[2]}"
        for f in parse_csv_files(rows)
    }
    target_counts = Counter(targets.values())
    for file in map(LandingFile, rows):
        target = targets.get(file.path)
        yield {
            "file_path": file.path,
            "feed": file.feed,
            "known_feed": file.feed in DEFAULT_RULES,
            "size_bytes": file.size,
            "is_csv": target is not None,
            "target_path": target,
            "name_clashes": target and target_counts[target] - 1,
        }


def file_reports(rows: list[Row]) -> Iterator[Row]:
    for file in parse_csv_files(rows):
        blanks = file.blanks(file.lines)
        unique_names = list(dict.fromkeys(file.names))
        metrics = {
            "row_count": len(file.lines),
            "sampled_rows": len(file.lines),
            "column_count": len(file.names),
            "header_names": file.names[:10],
            "missing_columns": [
                c for c in file.rule.required_columns if c not in file.names
            ],
            "malformed_rows": file.lines.count(None),
            "blank_ids": blanks["DESYNPUF_ID"],
            "blank_counts": [
                (name, blanks[name]) for name in unique_names[:10] if blanks[name]
            ],
            "other_blank_counts": [
                (name, blanks[name]) for name in unique_names[10:] if blanks[name]
            ],
        }
        check_results = {
            **metrics,
            "insufficient_rows": len(file.lines) < file.rule.min_rows,
        }
        checks = ("missing_columns", "malformed_rows", "insufficient_rows", "blank_ids")
        failed_checks = [check for check in checks if check_results[check]]
        malformed_line_numbers = [
            line_number
            for line_number, line in enumerate(file.lines, 1)
            if line is None
        ]
        if file.header is None:
            metrics = dict.fromkeys(metrics)
            failed_checks = ["unreadable"]
            malformed_line_numbers = []
        yield {
            "file_path": file.path,
            "feed": file.feed,
            "valid": not failed_checks,
            "faults": failed_checks,
            "malformed_lines": malformed_line_numbers[:10],
            "size_bytes": file.size,
            "small_file": file.size < 1000,
            **metrics,
        }


def feed_status(rows: list[Row]) -> Iterator[Row]:
    reports = list(file_reports(rows))
    for feed in {*DEFAULT_RULES, *(LandingFile(row).feed for row in rows)}:
        valid_flags = [report["valid"] for report in reports if report["feed"] == feed]
        status = (
            ("PASSED" if all(valid_flags) else "FAILED") if valid_flags else "ERROR"
        )
        yield {
            "feed": feed,
            "validation_status": status,
            "status_code": {"PASSED": 200, "FAILED": 400, "ERROR": 500}[status],
            "files_validated": len(valid_flags),
            "files_failed": valid_flags.count(False),
        }


def outcomes(rows: list[Row]) -> Iterator[Row]:
    valid_by_path = {
        report["file_path"]: report["valid"] for report in file_reports(rows)
    }
    for file in map(LandingFile, rows):
        outcome = {True: "accepted", False: "quarantined", None: "ignored"}[
            valid_by_path.get(file.path)
        ]
        yield {"file_path": file.path, "feed": file.feed, "outcome": outcome}


def failure_digest(rows: list[Row]) -> Iterator[Row]:
    failures_by_feed = defaultdict(list)
    for report in sorted(file_reports(rows), key=lambda report: report["file_path"]):
        if not report["valid"]:
            failures_by_feed[report["feed"]].append(report)
    for feed, reports in failures_by_feed.items():
        for position, report in enumerate(reports[:5], 1):
            line_errors = [
                f"malformed_row:{line}" for line in report["malformed_lines"]
            ]
            error_groups = [
                line_errors if check == "malformed_rows" else [check]
                for check in report["faults"]
            ]
            yield {
                "feed": feed,
                "position": position,
                "file_path": report["file_path"],
                "first_errors": ", ".join(
                    [error for group in error_groups for error in group][:3]
                ),
                "failed_files": len(reports),
                "more_files": len(reports[5:]),
            }


def blank_counts(rows: list[Row]) -> Iterator[Row]:
    for file in parse_csv_files(rows, readable=True):
        blanks = file.blanks(file.lines)
        for position, name in enumerate(dict.fromkeys(file.names), 1):
            yield {
                "file_path": file.path,
                "column_name": name,
                "position": position,
                "blank_count": blanks[name],
                "in_report": position <= 10 and blanks[name] > 0,
            }


def malformed_lines(rows: list[Row]) -> Iterator[Row]:
    for file in parse_csv_files(rows, readable=True):
        for line_number, raw_line in enumerate(file.raw_lines, 1):
            if _decoded(raw_line) is None:
                yield {
                    "file_path": file.path,
                    "line_number": line_number,
                    "feed": file.feed,
                    "length_bytes": len(raw_line),
                    "line_md5": hashlib.md5(raw_line).hexdigest(),
                }


def head_samples(rows: list[Row]) -> Iterator[Row]:
    for file in parse_csv_files(rows, readable=True):
        valid_line_numbers = [
            line_number
            for line_number, line in enumerate(file.lines, 1)
            if line is not None
        ]
        for setting, size_threshold, row_limit in (
            ("standard", 52_428_800, 10_000),
            ("quick", 10_000, 100),
        ):
            is_large = file.size > size_threshold
            sample_end = (
                valid_line_numbers[row_limit - 1]
                if is_large and len(valid_line_numbers) >= row_limit
                else len(file.lines)
            )
            yield {
                "file_path": file.path,
                "setting": setting,
                "is_large_file": is_large,
                "row_count": len(file.lines),
                "sampled_rows": (
                    len(valid_line_numbers[:row_limit]) if is_large else len(file.lines)
                ),
                "malformed_rows": file.lines[:sample_end].count(None),
                "missed_malformed_rows": file.lines[sample_end:].count(None),
                "blank_ids": file.blanks(file.lines[:sample_end])["DESYNPUF_ID"],
            }


def schema_drift(rows: list[Row]) -> Iterator[Row]:
    for file in parse_csv_files(rows, known=True):
        name_counts = Counter(file.columns())
        columns_by_drift = {
            "missing_required": set(map(str.lower, file.rule.required_columns))
            - set(name_counts),
            "missing_optional": set(map(str.lower, file.rule.optional_columns))
            - set(name_counts),
            "extra": set(name_counts) - set(file.rule.columns),
            "repeated": {name for name in name_counts if name_counts[name] > 1},
        }
        for drift, columns in (
            {"unreadable": [None]} if file.header is None else columns_by_drift
        ).items():
            base_row = {"file_path": file.path, "drift": drift, "feed": file.feed}
            yield from ({**base_row, "column_name": column} for column in columns)


def column_profile(rows: list[Row]) -> Iterator[Row]:
    file_counts = Counter()
    values_by_column = defaultdict(list)
    for file in parse_csv_files(rows, known=True):
        if "desynpuf_id" in file.columns():
            file_counts.update((file.feed, name) for name in set(file.columns()))
        for record in file.records():
            for name, value in record.items():
                values_by_column[file.feed, name] += [value] if value else []
    for (feed, name), file_count in file_counts.items():
        values = values_by_column[feed, name]
        type_counts = {
            "date": sum(parse_date(text) is not None for text in values),
            "bigint": sum(
                bool(re.fullmatch(" *[+-]?[0-9]{1,18} *", text)) for text in values
            ),
            "double": sum(parse_number(text) is not None for text in values),
        }
        is_code = any(part in name for part in ("_id", "_cd", "_code", "_npi", "prvdr"))
        candidate_types = [
            dtype
            for dtype in type_counts
            if type_counts[dtype] == len(values) and values and not is_code
        ]
        yield {
            "feed": feed,
            "column_name": name,
            "file_count": file_count,
            "value_count": len(values),
            **dict(
                zip(
                    ("date_count", "integer_count", "number_count"),
                    type_counts.values(),
                )
            ),
            "inferred_type": [*candidate_types, "string"][0],
        }


def iter_bronze_rows(
    rows: list[Row], feed: str, keep_copies: bool = False
) -> Iterator[Row]:
    seen = set()
    for file in parse_csv_files(rows):
        for record in file.records() if file.feed == feed else []:
            values = {name: record.get(name) for name in file.rule.columns}
            dedup_key = (feed == "beneficiary" and file.path, *values.values())
            if keep_copies or dedup_key not in seen:
                seen.add(dedup_key)
                yield {
                    **values,
                    "bronze_load_timestamp": file.landed_at,
                    "bronze_load_date": file.landed_at.date(),
                    "bronze_source_file": file.path,
                }


def reconciliation(rows: list[Row]) -> Iterator[Row]:
    bronze_rows = (
        row for feed in DEFAULT_RULES for row in iter_bronze_rows(rows, feed)
    )
    loaded_counts = Counter(row["bronze_source_file"] for row in bronze_rows)
    for file in parse_csv_files(rows, known=True):
        accepted_count = len(list(file.records()))
        empty_count = file.lines.count("")
        yield {
            "file_path": file.path,
            "feed": file.feed,
            "data_lines": len(file.lines),
            "empty_lines": empty_count,
            "rejected_lines": len(file.lines) - empty_count - accepted_count,
            "duplicate_lines": accepted_count - loaded_counts[file.path],
            "loaded_lines": loaded_counts[file.path],
        }


def _decoded(raw_line: bytes) -> str | None:
    try:
        return raw_line.decode()
    except UnicodeDecodeError:
        return None


def _parse_fields(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None
