"""Gaps-and-islands operators for overlapping date intervals.

Intervals are first aggregated to one per key and start date. This bounds each window partition
by the number of calendar days, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sweep_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute gaps and overlaps between each key's ``[first_day, last_day]`` spans, in start order.

    Spans with a null ``last_day`` are dropped. Returns one row per key and ``first_day``, with the
    maximum ``last_day`` and:

    * ``gap_days``: the number of uncovered days just before the span; null for a key's first span.
    * ``new_from``: the first day not covered by an earlier span; after ``last_day`` if none is.
    """
    longest_df = spans_df.groupBy(*keys, "first_day").agg(
        F.expr("max(last_day) AS last_day")
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end_df = longest_df.dropna(subset="last_day").withColumn(
        "_reach", prev_max_end
    )
    return with_prev_end_df.selectExpr(
        "* EXCEPT (_reach)",
        "IF(first_day <= _reach, 0, datediff(first_day, _reach) - 1) AS gap_days",
        "greatest(first_day, _reach + 1) AS new_from",
    )


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each key and ``first_day`` to ``run_start``, the start of its contiguous date range."""
    island_start = F.expr("IF(gap_days = 0, NULL, first_day)")
    running_window = Window.partitionBy(*keys).orderBy("first_day")
    run_start = F.max(island_start).over(running_window).alias("run_start")
    return sweep_spans(spans_df, keys).select(*keys, "first_day", run_start)
