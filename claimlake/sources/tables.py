"""Utilities for reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.feeds import Rules, Tables, rules_from_table
from claimlake.functions.quoting import identifier, literal
from claimlake.operators.reshape import union_by_name
from claimlake.runtime import run_in_parallel
from claimlake.sources.paths import find_paths

_WRITE_PARALLELISM = 4


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning options for writing a table.

    Attributes:
        partition_by: the partition columns.
        regroup: rebalance rows by the partition columns before writing, splitting large
            partitions. Useful when every task would otherwise write a small file to each of
            many partitions.
    """

    partition_by: tuple[str, ...] = ()
    regroup: bool = False


UNPARTITIONED = PartitionLayout()


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables from ``data_dir`` in parallel and return them keyed by name."""
    return run_in_parallel(spark, lambda name: read_table(spark, data_dir, name), names)


def read_existing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Tables:
    """Read the named tables, skipping any that are missing. ``data_dir`` itself must exist."""
    if not find_paths(spark, data_dir):
        raise FileNotFoundError(f"There is no data folder {data_dir}")
    existing_names = [
        name for name in names if find_paths(spark, get_table_path(data_dir, name))
    ]
    return read_tables(spark, data_dir, existing_names)


def read_rules(spark: SparkSession, data_dir: str) -> Rules:
    """Read the feed rules from the ``feed_rules`` table in ``data_dir``."""
    return rules_from_table(read_table(spark, data_dir, "feed_rules"))


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct).alias("row"))
        .select("row.*")
        .limit(0)
    )


def save(
    rows: DataFrame,
    path: str,
    layout: PartitionLayout = UNPARTITIONED,
    *,
    mode: str = "overwrite",
    only_written_partitions: bool = False,
) -> None:
    """Write ``rows`` as Snappy-compressed Parquet.

    An overwrite replaces the whole table, unless ``only_written_partitions`` is set to enable
    dynamic partition overwrite.
    """
    if layout.regroup:
        # Spark splits skewed partitions by compressed size, which duplicate rows barely increase.
        # Salting each partition with a few values handles that kind of skew too.
        salted_df = rows.withColumn(
            "_lane", F.spark_partition_id() % _WRITE_PARALLELISM
        )
        rows = salted_df.hint("rebalance", *layout.partition_by, "_lane").drop("_lane")
    options = {
        "partitionOverwriteMode": "dynamic" if only_written_partitions else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.options(**options).parquet(
        path,
        mode=mode,
        partitionBy=list(layout.partition_by) or None,
        compression="snappy",
    )


def write_table(
    rows: DataFrame, path: str, layout: PartitionLayout = UNPARTITIONED
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    save(rows, path, layout)
    return read_table_with_schema(rows.sparkSession, path, rows.schema)


def read_table_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table with an explicit schema, preserving partition column types and positions."""
    df = spark.read.schema(schema).parquet(path)
    if df.columns == schema.names:
        return df
    return df.selectExpr(*map(identifier, schema.names))


def row_counts(tables: Tables) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def count_rows_by_partition(
    df: DataFrame, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return ``table_name``, ``partition_path`` and ``row_count`` for each non-empty partition."""
    counts_df = df.groupBy(*partition_by).agg(F.expr("count(*) AS row_count"))
    return counts_df.select(
        F.lit(name).alias("table_name"), _path(partition_by), "row_count"
    )


def _path(partition_by: Sequence[str]) -> Column:
    segments = [
        F.expr(f"{literal(name + '=')} || coalesce(string({identifier(name)}), 'null')")
        for name in partition_by
    ]
    return F.concat_ws("/", *segments).alias("partition_path")
