"""Union DataFrames and unpivot numbered (slot) columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.quoting import identifier, quote_identifiers


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def slot_columns(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def slot_values(df: DataFrame, prefix: str) -> Column:
    """Return a row's slot values as a string array, in schema order."""
    return F.expr(
        f"CAST(array({quote_identifiers(slot_columns(df, prefix))}) AS ARRAY<STRING>)"
    )


def distinct_codes(df: DataFrame, prefix: str) -> Column:
    """Return an array of a row's distinct slot values, excluding nulls and empty strings."""
    slot_exprs = [
        f"coalesce({identifier(name)}, '')" for name in slot_columns(df, prefix)
    ]
    array_expr = f"CAST(array({', '.join(slot_exprs)}) AS ARRAY<STRING>)"
    return F.expr(f"array_distinct(array_remove({array_expr}, ''))")


def unpivot_slots(
    df: DataFrame, prefix: str, id_cols: Sequence[str], code_col: str, sequence_col: str
) -> DataFrame:
    """Unpivot to one row per non-empty slot, in a single scan regardless of the slot count.

    ``code_col`` holds the slot's unmodified value. ``sequence_col`` holds its 1-based position
    among the slot columns; empty slots leave gaps in the sequence.
    """
    exploded_df = df.select(
        *id_cols, F.posexplode(slot_values(df, prefix)).alias(sequence_col, code_col)
    )
    non_empty_df = exploded_df.filter(f"{identifier(code_col)} != ''")
    return non_empty_df.select(
        *id_cols, code_col, (F.col(sequence_col) + 1).alias(sequence_col)
    )
