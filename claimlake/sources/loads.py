"""Incrementally loaded Parquet tables with atomic commits.

Each load is written to its own directory and is committed once Spark writes its ``_SUCCESS``
marker, so a write can be interrupted safely. Committed loads are never modified or deleted.
A table supports one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.feeds import LOAD_ID
from claimlake.operators.dedup import get_broadcast_limit, prefilter_by_key_hash
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import HotKeys, key_hash, lookup_join
from claimlake.runtime import materialize_as_table
from claimlake.sources.paths import find_paths
from claimlake.sources.tables import (
    UNPARTITIONED,
    PartitionLayout,
    create_empty_table,
    save,
)

DEFAULT_BUCKETS = 16

# The shuffle partition id column added by ``KeyBuckets.deal``.
BUCKET_PART = "_bucket_part"

_KEY_HASH_COLUMN = "_bucket_key_hash"


class LoadLog:
    """An append-only table whose writes are idempotent per load id.

    Args:
        spark: the Spark session used for reads.
        path: the table's root directory.
        column: the name of the load id partition column.
        layout: how the rows are partitioned within each load.
        schema: the row schema. It avoids schema inference and allows reading an empty table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        column: str = LOAD_ID,
        layout: PartitionLayout = UNPARTITIONED,
        schema: StructType | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.column = column
        self.layout = layout
        self.schema = schema

    def loads(self) -> list[int]:
        """Return the committed load ids in ascending order."""
        markers = find_paths(self.spark, f"{self._folder('*')}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def next_id(self) -> int:
        """Return the latest committed load id plus one, or 0 if there are no loads."""
        return max(self.loads(), default=-1) + 1

    def add(self, load_id: int, df: DataFrame, *, grouped: bool = False) -> bool:
        """Write a load unless it is already committed, and return whether it was written.

        Partial output from an interrupted attempt at the same load is overwritten. Rows that are
        already ``grouped`` by partition are written without another shuffle.
        """
        df = df.drop(self.column)
        self.schema = self.schema or df.schema
        if load_id in self.loads():
            return False
        layout = PartitionLayout(self.layout.partition_by) if grouped else self.layout
        save(df, self._folder(load_id), layout)
        return True

    def read(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default, with the load id column."""
        load_ids = self.loads() if load_ids is None else load_ids
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            if not load_ids:
                raise FileNotFoundError(f"No finished load in {self.path}")
            return reader.parquet(*map(self._folder, load_ids))
        schema = StructType(list(self.schema)).add(self.column, "integer")
        if not load_ids:
            return create_empty_table(self.spark, schema)
        return reader.schema(schema).parquet(*map(self._folder, load_ids))

    def _folder(self, load_id: int | str) -> str:
        return f"{self.path}/{self.column}={load_id}"


@dataclass(frozen=True)
class KeyBuckets:
    """Hash partitioning on ``keys``, which enables partition pruning for key lookups.

    Choose ``count`` so that each bucket holds a few gigabytes. It is fixed once data is written.
    """

    keys: tuple[str, ...]
    count: int = DEFAULT_BUCKETS

    @property
    def column(self) -> str:
        """The partition column. Its name includes the count, so a mismatched count fails on read."""
        return f"bucket_of_{self.count}"

    @property
    def layout(self) -> PartitionLayout:
        """The partition layout for writing rows that have the bucket column."""
        return PartitionLayout((self.column,), regroup=True)

    @property
    def of_row(self) -> Column:
        """The expression that computes a row's bucket id."""
        return F.pmod(key_hash(self.keys), self.count).cast("int")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the bucket column."""
        return df.withColumn(self.column, self.of_row)

    def deal(self, df: DataFrame, tasks: int) -> DataFrame:
        """Repartition into at least ``tasks`` partitions, each one ``BUCKET_PART`` of one bucket.

        Grouping by that column and the keys, and then writing, requires no further shuffle.
        """
        num_partitions = math.ceil(tasks / self.count) * self.count
        partition_id = F.pmod(key_hash(self.keys), num_partitions).cast("int")
        return df.withColumn(BUCKET_PART, partition_id).repartitionById(
            num_partitions, BUCKET_PART
        )

    def touched(
        self, stored: DataFrame, batch: DataFrame, buckets: list[int] | None = None
    ) -> DataFrame:
        """Prune ``stored`` to the ``buckets`` of a materialized batch, computing them if omitted."""
        if buckets is None:
            batch_buckets = self.assign(batch)[[self.column]].distinct()
            buckets = [bucket for (bucket,) in batch_buckets.collect()]
        return stored.filter(F.col(self.column).isin(buckets)).drop(self.column)


class KeyedTable:
    """A merge-on-read table with one row per key, where the latest load takes precedence.

    An upsert writes only the changed rows, so its cost scales with the batch size, and it is
    atomic for readers. After ``compact_after`` upserts the table is compacted into a snapshot,
    which bounds the number of directories that a reader has to merge. ``read_for`` requires
    ``buckets`` defined on a subset of the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        buckets: KeyBuckets | None = None,
    ) -> None:
        self.keys = list(keys)
        self.compact_after = compact_after
        self.buckets = buckets
        layout = buckets.layout if buckets else UNPARTITIONED
        self._changes = LoadLog(spark, f"{path}/changes", layout=layout)
        self._snapshots = LoadLog(spark, f"{path}/snapshots", layout=layout)
        # An empty upsert writes no files to a bucketed table, so the schema is stored separately.
        self._shape = LoadLog(spark, f"{path}/shape")

    def loads(self) -> list[int]:
        """Return the load ids of the committed upserts in ascending order."""
        return self._changes.loads()

    def upsert(
        self, df: DataFrame, load_id: int | None = None, *, grouped: bool = False
    ) -> None:
        """Insert or replace the rows of ``df``, which must be unique by key.

        An upsert whose ``load_id`` is already committed is ignored. New ids must be increasing.
        Set ``grouped`` if the rows are already partitioned by ``KeyBuckets.deal``; this is
        detected automatically when they still have the ``BUCKET_PART`` column.
        """
        load_ids = self.loads()
        latest_id = max(load_ids, default=-1)
        load_id = latest_id + 1 if load_id is None else load_id
        if load_id < latest_id and load_id not in load_ids:
            raise ValueError(f"Load {load_id} cannot be applied after load {latest_id}")
        grouped = grouped or BUCKET_PART in df.columns
        df = self._bucketed(df.drop(BUCKET_PART))
        if self.buckets:
            self._shape.add(0, create_empty_table(df.sparkSession, df.schema))
        self._changes.add(load_id, df, grouped=grouped)
        _, uncompacted_ids = self._parts(None)
        if len(uncompacted_ids) >= self.compact_after:
            self._snapshots.add(uncompacted_ids[-1], self._bucketed(self.read()))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state after the load ``as_of``."""
        snapshot_ids, change_ids = self._parts(as_of)
        candidates = self._candidates(snapshot_ids, change_ids).drop(
            *self._changes.layout.partition_by
        )
        return self._newest(candidates, len(snapshot_ids + change_ids))

    def read_for(
        self,
        batch: DataFrame,
        size: int | None = None,
        buckets: list[int] | None = None,
        *,
        with_replaced: bool = False,
    ) -> DataFrame:
        """Read the rows that match a materialized batch on the bucket keys.

        The result may contain rare false positives from hash collisions. Pass the batch's
        ``size`` and ``buckets`` if they are known; each saves a scan of the batch.
        ``with_replaced`` also returns superseded row versions, which avoids a shuffle.
        """
        size = batch.count() if size is None else size
        snapshot_ids, change_ids = self._parts(None)
        pruned = self.buckets.touched(
            self._candidates(snapshot_ids, change_ids), batch, buckets
        )
        matched = self._narrowed(pruned, batch, size)
        return (
            matched.drop(LOAD_ID)
            if with_replaced
            else self._newest(matched, len(snapshot_ids + change_ids))
        )

    def _narrowed(self, stored: DataFrame, batch: DataFrame, size: int) -> DataFrame:
        """Filter stored rows to a batch's keys, avoiding a shuffle of the rows in most loads.

        A batch that is too large to broadcast is first semi-joined on key hashes only. The matches
        are usually small enough to broadcast; only the loads with the most matches are shuffled.
        """
        keys = self.buckets.keys
        broadcast_limit = get_broadcast_limit(batch.sparkSession)
        if size <= broadcast_limit:
            return prefilter_by_key_hash(stored, batch, keys, size)
        hashed = stored.withColumn(_KEY_HASH_COLUMN, key_hash(keys))
        batch_hashes = (
            batch.select(key_hash(keys).alias(_KEY_HASH_COLUMN))
            .distinct()
            .hint("merge")
        )
        stored_hashes = hashed.select(_KEY_HASH_COLUMN, LOAD_ID)
        # A full key has at most one row per load, so only a partial key can be skewed.
        hot_keys = (
            HotKeys((_KEY_HASH_COLUMN,), hashes=(), salts=1)
            if set(keys) == set(self.keys)
            else None
        )
        matched_hashes = materialize_as_table(
            lookup_join(
                stored_hashes, batch_hashes, [_KEY_HASH_COLUMN], "left_semi", hot_keys
            )
        )
        match_counts = dict(
            matched_hashes.groupBy(LOAD_ID).count().orderBy("count").collect()
        )
        large_loads = [
            load
            for load, total in zip(match_counts, accumulate(match_counts.values()))
            if total > broadcast_limit
        ]
        small_loads = [load for load in match_counts if load not in large_loads]

        def read_matches(load_ids: list[int]) -> DataFrame:
            in_loads = F.col(LOAD_ID).isin(load_ids)
            num_matches = sum(match_counts[load] for load in load_ids)
            return prefilter_by_key_hash(
                hashed.filter(in_loads),
                matched_hashes.filter(in_loads),
                [_KEY_HASH_COLUMN],
                num_matches,
            )

        return union_by_name(
            map(
                read_matches,
                [small_loads, large_loads] if large_loads else [small_loads],
            )
        ).drop(_KEY_HASH_COLUMN)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return self.buckets.assign(df) if self.buckets else df

    def _parts(self, as_of: int | None) -> tuple[list[int], list[int]]:
        """Return the load ids of the latest snapshot, if any, and of the changes after it."""

        def list_visible_loads(log: LoadLog) -> list[int]:
            return [load for load in log.loads() if as_of is None or load <= as_of]

        snapshot_ids = list_visible_loads(self._snapshots)[-1:]
        return snapshot_ids, [
            c
            for c in list_visible_loads(self._changes)
            if all(c > s for s in snapshot_ids)
        ]

    def _candidates(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        if self.buckets:
            self._changes.schema = self._snapshots.schema = (
                self._shape.read().drop(LOAD_ID).schema
            )
        dfs = [self._snapshots.read(snapshot_ids)] if snapshot_ids else []
        if change_ids or not snapshot_ids:
            dfs.append(self._changes.read(change_ids))
        return union_by_name(dfs)

    def _newest(self, candidates: DataFrame, num_loads: int) -> DataFrame:
        if num_loads <= 1:
            return candidates.drop(LOAD_ID)
        # A key has at most one row per load, so each window partition stays small.
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(LOAD_ID))
        )
        return (
            candidates.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", LOAD_ID)
        )
