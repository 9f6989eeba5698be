"""Spark session utilities: configuration, shared scratch storage and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Target number of rows per sort task, for jobs that size a shuffle by row count.
ROWS_PER_TASK_SETTING = "spark.claimlake.taskRows"
DEFAULT_ROWS_PER_TASK = 500_000

# A map task that only reads and shuffles can handle several times as many rows as a sort task.
_SHUFFLE_TASKS_PER_SPLIT = 4
_MIN_READ_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

_MAX_CONCURRENT_ACTIONS = 8
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Jobs also run on any session."""
    builder = SparkSession.builder.appName("claimlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark SQL config value within a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary directory only in local mode when none is configured.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimlake-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique name suitable for a directory or database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/claimlake/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. Iterative self-joins square that estimate on
    every iteration, until computing it takes longer than the job itself.

    Materialize an aggregate this way before joining skewed data to it: adaptive query execution
    (AQE) splits skewed partitions only when both sides of the join come directly from a shuffle.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "intermediate")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def required_task_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the minimum task count (at least 1) that keeps ``rows`` within the per-task target.

    Pass ``row_count`` if it is already known to avoid an extra count action.
    """
    row_count = rows.count() if row_count is None else row_count
    rows_per_task = int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(1, math.ceil(row_count / rows_per_task))


def scale_read_partitions(
    spark: SparkSession, shuffle_tasks: int
) -> AbstractContextManager[None]:
    """Within a ``with`` block, read files in enough partitions to feed ``shuffle_tasks`` tasks.

    A map task that feeds a wide shuffle holds its whole input split in memory. Spark sizes splits
    by compressed bytes, so a single split can contain ten million rows.
    """
    min_partitions = (
        spark.conf.get(_MIN_READ_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    required_partitions = math.ceil(shuffle_tasks / _SHUFFLE_TASKS_PER_SPLIT)
    if required_partitions <= int(min_partitions):
        return nullcontext()
    return session_setting(spark, _MIN_READ_PARTITIONS_SETTING, required_partitions)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark action per item concurrently, so small jobs leave no cores idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
