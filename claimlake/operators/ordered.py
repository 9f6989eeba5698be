"""Skew-tolerant window functions.

A standard window sorts each group in a single task. Here only non-skewed groups take that path.
Hot groups are range-partitioned into consecutive slices, which are processed in parallel and then
adjusted with carry values from the group's other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.quoting import identifier
from claimlake.operators.skew import (
    HotKeys,
    repartition_by_keys,
    find_hot_keys,
    null_safe_join,
)
from claimlake.runtime import materialize, get_shuffle_partitions

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Scan:
    """The window expressions to compute for each group, keyed by output column name.

    Attributes:
        sums: running sums, including the current row. The values must not be null.
        totals: sums over the whole group.
        previous: ``lag`` values from the previous row, null on the first row.
        following: ``lead`` values from the next row, null on the last row.
    """

    sums: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    scan: Scan,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the window columns in ``scan``, partitioned by ``keys`` and ordered by ``order_by``.

    With no keys, the whole table is one group. Ties in ``order_by`` are broken arbitrarily.
    Pass ``hot_keys`` to reuse the hot keys detected in an earlier step, or to sort with the task
    count it specifies.
    """
    if not keys:
        return _scan_slices(df, keys, order_by, scan)
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    unskewed_df = df.filter(~hot_keys.is_hot) if hot_keys else df
    windowed_df = _scan_groups(
        repartition_by_keys(unskewed_df, keys, hot_keys.tasks), keys, order_by, scan
    )
    if not hot_keys:
        return windowed_df
    return windowed_df.unionByName(
        _scan_slices(df.filter(hot_keys.is_hot), keys, order_by, scan, hot_keys.tasks)
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 64-bit row number that starts at 1 within each group."""
    return scan_in_order(df, keys, order_by, Scan(sums={output_col: F.lit(1)}))


def _scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], scan: Scan
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            **{
                name: F.sum(value).over(running_window)
                for name, value in scan.sums.items()
            },
            **{
                name: F.sum(value).over(full_window)
                for name, value in scan.totals.items()
            },
            **{
                name: F.lag(value).over(window) for name, value in scan.previous.items()
            },
            **{
                name: F.lead(value).over(window)
                for name, value in scan.following.items()
            },
        }
    )


def _scan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    scan: Scan,
    num_tasks: int = 1,
) -> DataFrame:
    # Break ties by input partition id so that large runs of identical rows are split too. Such rows
    # compress to almost nothing, so fix the task count rather than derive it from the data size.
    num_tasks = max(num_tasks, get_shuffle_partitions(df.sparkSession))
    sliced_df = (
        df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        .repartitionByRange(num_tasks, *keys, *order_by, _SLICE_COLUMN)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
        .repartitionById(num_tasks, _SLICE_COLUMN)
    )
    slice_scan = Scan(
        sums=scan.sums,
        previous={**scan.previous, "_has_previous": F.col(_SLICE_COLUMN)},
        following={**scan.following, "_has_following": F.col(_SLICE_COLUMN)},
    )
    # Range boundaries vary between executions, so materialize to keep the slices stable.
    partial_df = materialize(
        _scan_groups(sliced_df, [*keys, _SLICE_COLUMN], order_by, slice_scan)
    )
    # Small enough to broadcast: one row per slice of a hot key, at most three times the task count.
    carries_df = F.broadcast(_compute_slice_carries(partial_df, keys, scan))

    def fill_boundary(marker_col: str, name: str) -> Column:
        return (
            F.when(F.isnull(marker_col), F.col(_carry_column_name(name)))
            .otherwise(F.col(name))
            .alias(name)
        )

    return null_safe_join(partial_df, carries_df, [*keys, _SLICE_COLUMN]).select(
        *map(identifier, df.columns),
        *(
            (F.col(name) + F.zeroifnull(_carry_column_name(name))).alias(name)
            for name in scan.sums
        ),
        *(F.col(_carry_column_name(name)).alias(name) for name in scan.totals),
        *(fill_boundary("_has_previous", name) for name in scan.previous),
        *(fill_boundary("_has_following", name) for name in scan.following),
    )


def _compute_slice_carries(
    partial_df: DataFrame, keys: Sequence[str], scan: Scan
) -> DataFrame:
    """Compute each slice's running-sum offsets, group totals and boundary lag/lead values."""

    def get_boundary_value(marker_col: str, value: Column) -> Column:
        return F.any_value(F.when(F.isnull(marker_col), value), True)

    summary_df = partial_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *(
            F.sum(value).alias(name)
            for name, value in {**scan.sums, **scan.totals}.items()
        ),
        *(
            get_boundary_value("_has_following", value).alias(name)
            for name, value in scan.previous.items()
        ),
        *(
            get_boundary_value("_has_previous", value).alias(name)
            for name, value in scan.following.items()
        ),
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return summary_df.select(
        *keys,
        _SLICE_COLUMN,
        *(
            F.sum(name).over(preceding_window).alias(_carry_column_name(name))
            for name in scan.sums
        ),
        *(
            F.sum(name).over(full_window).alias(_carry_column_name(name))
            for name in scan.totals
        ),
        *(
            F.lag(name).over(window).alias(_carry_column_name(name))
            for name in scan.previous
        ),
        *(
            F.lead(name).over(window).alias(_carry_column_name(name))
            for name in scan.following
        ),
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
