"""Utilities for starting streaming queries and awaiting their termination.

Each job stores its tables and checkpoints in one ``target`` directory and resumes from there on
restart. Writes are idempotent by batch ID, so replaying a batch neither loses nor duplicates
data. By default a job processes all available data and returns; with a trigger interval in
``every``, such as ``"1 minute"``, it keeps running.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimlake.runtime import session_setting
from claimlake.sources.loads import KeyedTable, LoadLog
from claimlake.sources.tables import read_tables

# Approximate maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 << 30

_POLL_SECONDS = 1
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_table_streams(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables from ``data_dir`` as streams that include both existing and new files."""
    return {
        # The file stream source only accepts a single-file table when given a glob pattern.
        name: spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
        for name, df in read_tables(spark, data_dir, names).items()
    }


def create_append_writer(table: LoadLog, df: DataFrame) -> DataStreamWriter:
    """Create a writer that appends each micro-batch of ``df`` to ``table`` as one load."""
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.add(batch_id, batch_df)
    )


def update(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Create a writer that upserts the rows of a streaming aggregation changed by each batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.loads():
            # This replayed batch is already written, but must still run to update the state store.
            batch_df.write.save(format="noop", mode="overwrite")
        else:
            table.upsert(batch_df, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    target: str,
    every: str | None,
) -> None:
    """Run the named streams concurrently until all terminate. If one fails, stop them all."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries: list[StreamingQuery] = []
    # By default, Spark would launch one task per file in a batch just to look up its size.
    with session_setting(
        spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    ):
        try:
            for name, writer in writers.items():
                checkpoint_path = f"{target}/progress/{name}"
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
                )
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()
