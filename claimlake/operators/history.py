"""SCD Type 2 operators: build the version history of an entity with validity date ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.quoting import identifier
from claimlake.operators.ordered import Scan, scan_in_order
from claimlake.operators.skew import HotKeys, find_hot_keys
from claimlake.runtime import required_task_count

# Sentinel end date for the current version.
OPEN_END_DATE = "9999-12-31"

VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")


def build_scd2_from_snapshots(
    snapshots_df: DataFrame,
    key: str,
    order: Sequence[str],
    start: str,
    version: str,
    hot_keys: HotKeys | None = None,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD2 history with one version per snapshot, even if nothing changed.

    Adds ``version``, numbered from 1 by ``order``, and the validity columns. A version is valid
    from its ``start`` date (inclusive) to that of the next version (exclusive), so two versions on
    the same day produce an empty interval. The task count scales with the input to bound task size.
    Input already ``partitioned_by`` columns derived from the key is sorted without another shuffle.
    """
    hot_keys = (
        find_hot_keys(snapshots_df, [key], required_task_count(snapshots_df))
        if hot_keys is None
        else hot_keys
    )
    scan = Scan(sums={version: F.lit(1)}, following={"_next": F.struct(start)})
    versions_df = scan_in_order(
        snapshots_df, [key, *partitioned_by], _quote_identifiers(order), scan, hot_keys
    )
    return _add_validity_columns(versions_df, start, version)


def build_scd2_from_changes(
    snapshots_df: DataFrame,
    key: str,
    order: Sequence[str],
    start: str,
    version: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Build an SCD2 history with a new version only when a ``tracked`` column changes.

    Consecutive unchanged snapshots collapse into the first, and ``snapshot_count`` counts them.
    """
    hot_keys = find_hot_keys(snapshots_df, [key], required_task_count(snapshots_df))
    tracked_values = F.struct(*tracked)
    lag_scan = Scan(
        sums={"_position": F.lit(1)},
        totals={"_snapshots": F.lit(1)},
        previous={"_before": tracked_values},
    )
    lagged_df = scan_in_order(
        snapshots_df, [key], _quote_identifiers(order), lag_scan, hot_keys
    )
    changes_df = lagged_df.filter(~tracked_values.eqNullSafe(F.col("_before"))).drop(
        "_before"
    )
    lead_scan = Scan(
        sums={version: F.lit(1)}, following={"_next": F.struct(start, "_position")}
    )
    versions_df = scan_in_order(
        changes_df, [key], ["_position"], lead_scan, hot_keys
    ).withColumn(
        "snapshot_count",
        F.expr("coalesce(_next._position, _snapshots + 1) - _position"),
    )
    return _add_validity_columns(versions_df, start, version).drop(
        "_position", "_snapshots"
    )


def detect_attribute_changes(
    snapshots_df: DataFrame,
    key: str,
    order: Sequence[str],
    version: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Return one row per snapshot and ``tracked`` string column changed since the prior snapshot.

    Adds ``version``, ``column_name``, ``old_value`` and ``new_value``.
    """
    hot_keys = find_hot_keys(snapshots_df, [key], required_task_count(snapshots_df))
    scan = Scan(sums={version: F.lit(1)}, previous={"_before": F.array(*tracked)})
    return (
        scan_in_order(snapshots_df, [key], _quote_identifiers(order), scan, hot_keys)
        .withColumn("_after", F.array(*tracked))
        .filter("_before != _after")
        .selectExpr("*", "posexplode(_before) AS (_index, old_value)")
        .filter("NOT old_value <=> _after[_index]")
        .select(
            *_quote_identifiers(snapshots_df.columns),
            F.col(version).cast("int"),
            F.get(F.lit(list(tracked)), "_index").alias("column_name"),
            "old_value",
            F.expr("_after[_index] AS new_value"),
        )
    )


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    """Quote source column names so that Spark does not parse a dot as nested field access."""
    return [identifier(name) for name in names]


def _add_validity_columns(
    versions_df: DataFrame, start: str, version: str
) -> DataFrame:
    return versions_df.withColumns(
        {
            version: F.col(version).cast("int"),
            "effective_start_date": F.col(start),
            "effective_end_date": F.coalesce(
                F.col("_next")[start], F.expr(f"DATE '{OPEN_END_DATE}'")
            ),
            "is_current": F.isnull("_next"),
        }
    ).drop("_next")
