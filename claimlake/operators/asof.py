"""As-of (point-in-time) joins and aggregations over past or future events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.quoting import identifier
from claimlake.operators.skew import HotKeys, find_hot_keys
from claimlake.runtime import required_task_count

_IS_ROW_COLUMN = "_is_row"


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    day: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each row to the version of its ``key`` that is valid on its ``day``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive), which is null
    for the latest version. This is the fastest lookup when each key has few versions, such as one
    per load date. If a key may have many events, use ``aggregate_as_of``.

    ``versions_df`` is never broadcast. Spark would estimate its size from the selected columns'
    share of the compressed files, and could collect millions of history rows on the driver. Larger
    inputs increase the number of tasks rather than the size of each task.
    """
    hot = find_hot_keys(df, [key], required_task_count(df)) if hot is None else hot
    quoted_day = identifier(day)
    is_valid = f"valid_from <= {quoted_day} AND (valid_until IS NULL OR {quoted_day} < valid_until)"
    joined_df = hot.join(df, versions_df.hint("merge"), "left", "=", is_valid)
    return joined_df.drop("valid_from", "valid_until")


def aggregate_as_of(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    day: str,
    *,
    so_far: Mapping[str, Column] | None = None,
    later: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add point-in-time aggregates over the events that share each row's ``key``.

    Rows and events are unioned, sorted and aggregated with running windows, which avoids a range
    join and keeps the work linear. Hot keys are salted across tasks and their events replicated to
    each one, so pre-aggregate the events to about one per key and day.

    Args:
        df: Rows to enrich. All rows are preserved; a null key or day matches no events.
        events_df: Events with ``key``, ``day`` and other columns whose names are not in ``df``.
        key: Join key column, present in both DataFrames.
        day: Ordering column, present in both DataFrames.
        so_far: Aggregates over events on or before the row's day. They must ignore nulls.
        later: Aggregates over events strictly after the row's day. They must ignore nulls.
        hot: Precomputed hot keys of ``df``, if available.
    """
    conflicting_columns = set(df.columns) & set(events_df.columns) - {key, day}
    if conflicting_columns:
        raise ValueError(
            f"Rows and events both have the columns {sorted(conflicting_columns)}"
        )
    hot = find_hot_keys(df, [key]) if hot is None else hot
    salted_df = hot.spread(df).withColumn(_IS_ROW_COLUMN, F.lit(True))
    replicated_events_df = hot.replicate(events_df.dropna(subset=[key, day]))
    combined_df = salted_df.unionByName(replicated_events_df, allowMissingColumns=True)

    running_window = Window.partitionBy(*hot.salted_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    past_window = running_window.orderBy(day, _IS_ROW_COLUMN)
    future_window = running_window.orderBy(
        F.desc_nulls_first(day), F.desc_nulls_last(_IS_ROW_COLUMN)
    )
    agg_columns = [
        *(agg.over(past_window).alias(name) for name, agg in (so_far or {}).items()),
        *(agg.over(future_window).alias(name) for name, agg in (later or {}).items()),
    ]
    return (
        combined_df.select(*df.columns, _IS_ROW_COLUMN, *agg_columns)
        .filter(_IS_ROW_COLUMN)
        .drop(_IS_ROW_COLUMN)
    )
