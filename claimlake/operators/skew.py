"""Hot key detection and salted joins for skewed data.

Feeds contain placeholder patient ids, null ids and bulk resubmissions. Adaptive query execution
(AQE) splits a skewed join only when both sides come directly from a shuffle, and never splits a
window, so these operators handle skew explicitly. The detected hot keys affect only the query
plan, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.quoting import identifier, quote_identifiers
from claimlake.runtime import get_shuffle_partitions

# Session config for the row count below which a key is never worth splitting.
HOT_KEY_THRESHOLD_SETTING = "spark.claimlake.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000

_SAMPLE_ROWS_PER_HOT_KEY = 200
_SALT_COLUMN = "_salt"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a non-null 64-bit hash of the key columns."""
    return F.expr(f"xxhash64({quote_identifiers(keys)})")


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``num_tasks`` partitions, with at least one per core.

    By default Spark uses at most the session's shuffle partitions and coalesces them by compressed
    size, so task size grows with the table. Data that fits in one task is returned unchanged.
    """
    if num_tasks <= 1:
        return df
    num_tasks = max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(num_tasks, *map(identifier, keys))


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a set of key columns, identified by hash, and their salting settings.

    ``tasks`` is the minimum task count for the data, regardless of the session config.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int
    tasks: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return F.expr(
            f"xxhash64({quote_identifiers(self.keys)}) IN ({hashes})"
            if hashes
            else "false"
        )

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, including the salt column if there are any hot keys."""
        return [*self.keys, _SALT_COLUMN] if self else list(self.keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each row with a hot key.

        The salt is a hash of the row's values and its input partition id. This also distributes
        exact duplicates, and is deterministic across task retries.
        """
        if not self:
            return df
        salt_expr = f"pmod(hash(spark_partition_id(), {quote_identifiers(df.columns)}), {self.salts})"
        return df.withColumn(
            _SALT_COLUMN, F.when(self.is_hot, F.expr(salt_expr)).otherwise(0)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row with a hot key once per salt value."""
        if not self:
            return df
        max_salt = F.when(self.is_hot, self.salts - 1).otherwise(0)
        return df.withColumn(_SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str,
        equality_op: str,
        condition: str = "true",
    ) -> DataFrame:
        """Join salted ``df`` to replicated ``lookup_df`` on the keys and an extra condition."""
        left_df = repartition_by_keys(self.spread(df), self.salted_keys, self.tasks)
        right_df = repartition_by_keys(
            self.replicate(lookup_df), self.salted_keys, self.tasks
        )
        return _join_on_keys(
            left_df, right_df, self.salted_keys, how, equality_op, condition
        ).drop(_SALT_COLUMN)


def find_hot_keys(df: DataFrame, keys: Sequence[str], num_tasks: int = 1) -> HotKeys:
    """Estimate from a small sample which keys have more than half of an average task's rows.

    The number of hot keys is at most twice the shuffle partition count, or twice ``num_tasks`` if
    the join or scan needs more tasks than that.
    """
    spark = df.sparkSession
    max_hot_keys = 2 * max(get_shuffle_partitions(spark), num_tasks)
    min_rows = int(
        spark.conf.get(HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / min_rows)
    sample_df = df.sample(fraction, seed=0).select(key_hash(keys).alias("hash"))
    counts = dict(
        sample_df.rollup("hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    threshold = max(min_rows * fraction, counts.pop(None, 0) / max_hot_keys)
    return HotKeys(
        tuple(keys),
        tuple(key for key, n in counts.items() if n > threshold),
        max_hot_keys,
        num_tasks,
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left (outer, semi or anti) equi-join in which null keys match."""
    return _join_on_keys(left_df, right_df, keys, how, "<=>", "true")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Pass ``hot`` to reuse the hot keys detected in an earlier step.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    return hot.join(df, lookup_df, how, "<=>")


def _join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    equality_op: str,
    condition: str,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{identifier(key)} {equality_op} {identifier(alias)}"
        for key, alias in aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases),
        F.expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined_df.drop(*aliases.values())
