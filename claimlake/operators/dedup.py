"""Deduplicate rows by key and detect new rows for incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.quoting import quote_identifiers
from claimlake.operators.skew import (
    HotKeys,
    find_hot_keys,
    key_hash,
    lookup_join,
    null_safe_join,
)

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS_SETTING = "spark.claimlake.broadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 2_000_000

_KEY_HASH_COLUMN = "_key_hash"


def group_by_hash(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` for an aggregation over strings or structs.

    Spark uses sort-based aggregation for these types, and the sort is only fast when the first
    eight bytes of the leading key differ. Composite keys are therefore prefixed with their hash.
    Select the required columns after aggregating to drop the hash column.
    """
    return df.groupBy(
        *([key_hash(keys).alias(_KEY_HASH_COLUMN)] if len(keys) > 1 else []), *keys
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls first. Other columns are dropped."""
    return _select_one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, nulls first. Other columns are dropped."""
    return _select_one_per_key(df, keys, order_by, F.max)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of keys that may be broadcast."""
    return int(
        spark.conf.get(MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS))
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return (
        F.broadcast(keys_df)
        if keys_df.count() <= get_broadcast_limit(keys_df.sparkSession)
        else keys_df
    )


def prefilter_by_key_hash(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_count: int | None = None,
) -> DataFrame:
    """Return the rows whose key hash is in ``lookup_df``, including rare hash collisions.

    If ``lookup_df`` is small, its hashes are broadcast so that the much larger ``df`` is scanned
    but not shuffled. Otherwise a shuffle join is used. Pass the row count of ``lookup_df`` as
    ``lookup_count``, if known, to avoid recounting it.
    """
    lookup_count = lookup_df.count() if lookup_count is None else lookup_count
    lookup_hashes_df = lookup_df.select(key_hash(keys).alias(_KEY_HASH_COLUMN))
    hashed_df = df.withColumn(_KEY_HASH_COLUMN, key_hash(keys))
    if lookup_count <= get_broadcast_limit(df.sparkSession):
        matched_df = hashed_df.join(
            F.broadcast(lookup_hashes_df), _KEY_HASH_COLUMN, "left_semi"
        )
    else:
        matched_df = lookup_join(
            hashed_df, lookup_hashes_df.distinct(), [_KEY_HASH_COLUMN], "left_semi"
        )
    return matched_df.drop(_KEY_HASH_COLUMN)


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose key is in ``lookup_df`` and the unmatched rows.

    ``lookup_df`` must be materialized and have unique keys. Unlike hashes, full keys can be of any
    width, so Spark decides whether to broadcast them based on their stored size. Pass ``hot`` to
    reuse the hot keys computed for another step.
    """
    # A fixed task count would force a shuffle even when the keys are broadcast.
    hot = find_hot_keys(df, keys) if hot is None else replace(hot, tasks=1)
    keys_df = lookup_df.select(*keys)
    matched_df, unmatched_df = (
        lookup_join(df, keys_df, keys, how, hot) for how in ("semi", "anti")
    )
    return matched_df, unmatched_df


def find_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` with no null-safe match in ``existing_df`` on ``columns``.

    The batch should be deduplicated. It should also be materialized, as it is read more than once.
    """
    candidates_df = prefilter_by_key_hash(
        existing_df.select(*columns), batch_df, columns
    )
    return null_safe_join(batch_df, candidates_df, columns, "left_anti")


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Unlike a window, partial aggregation reduces a hot key to one row per task before the shuffle.
    order_struct = F.expr(
        f"struct({quote_identifiers(name for name in order_by if name not in keys)})"
    )
    return (
        group_by_hash(df, keys)
        .agg(agg_func(order_struct).alias("_row"))
        .select(*keys, "_row.*")
    )
