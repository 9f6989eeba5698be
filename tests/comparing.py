"""Helpers for comparing a job's output with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

Rows = list[dict[str, Any]]


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, query: str) -> Rows:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Iterable[Mapping[str, Any]]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or _rows_approx_equal(
            left, right
        ), f"\n got {left}\nwant {right}"
    assert len(actual_rows) == len(expected_rows)


def get_parquet_file_stats(directory: str | Path) -> dict[str, tuple[int, int]]:
    """Return the mtime and size of each Parquet file under ``directory``, to detect rewrites."""
    stats = {str(path): path.stat() for path in Path(directory).rglob("*.parquet")}
    return {path: (stat.st_mtime_ns, stat.st_size) for path, stat in stats.items()}


def _sort_key(row: Mapping[str, Any]) -> tuple[list[str], list[str]]:
    values = [row[name] for name in sorted(row)]
    non_float_keys = [
        f"{value is None}{value}" for value in values if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.9g}" for value in values if isinstance(value, float)
    ]


def _rows_approx_equal(left: Mapping[str, Any], right: Mapping[str, Any]) -> bool:
    def values_match(a: Any, b: Any) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-12) if both_floats else a == b

    return left.keys() == right.keys() and all(
        values_match(left[name], right[name]) for name in left
    )
