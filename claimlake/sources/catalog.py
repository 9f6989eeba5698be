"""Register stored tables in the Spark catalog so that they can be queried by name."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.quoting import (
    identifier,
    quote_identifiers,
    literal,
    literal_array,
)
from claimlake.operators.reshape import union_by_name
from claimlake.sources.paths import qualify_path
from claimlake.sources.tables import (
    count_rows_by_partition,
    read_existing_tables,
    get_table_path,
)

log = logging.getLogger(__name__)

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The table property that stores a hash of the table definition.
_DEFINITION_PROPERTY = "claimlake.definition"


def qualified_name(database: str, table: str) -> str:
    """Return the quoted, fully qualified table name."""
    return f"{identifier(database)}.{identifier(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = (
        f" LOCATION {literal(qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}{location_clause}")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table names in the database, excluding temporary views."""
    rows = spark.sql(f"SHOW TABLES IN {identifier(database)}").collect()
    return sorted(row.tableName for row in rows if not row.isTemporary)


def load_tables(
    spark: SparkSession, database: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load the named tables from the database, skipping any that do not exist."""
    existing_tables = list_tables(spark, database)
    return {
        name: spark.table(qualified_name(database, name))
        for name in names
        if name in existing_tables
    }


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    partitions: Collection[str] | None = None,
) -> None:
    """Register the Parquet directory ``path`` as the external table ``database.name``.

    ``partitions`` lists the partition paths to register, such as ``year=2009/kind=a``, and defaults
    to all. If the table exists with the same definition, only its partitions are synced, so it
    stays available to readers. Otherwise it is replaced, provided ``unregister_table`` can drop it.
    """
    table = qualified_name(database, name)
    columns = ", ".join(
        f"{identifier(c.name)} {c.dataType.simpleString()}" for c in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({quote_identifiers(partition_by)})" if partition_by else ""
    )
    location = literal(qualify_path(spark, path))
    definition = f"({columns}) USING parquet {partition_clause} LOCATION {location}"
    digest = hashlib.sha256(definition.encode()).hexdigest()
    digest_query = f"SHOW TBLPROPERTIES {table} ('{_DEFINITION_PROPERTY}')"
    if (
        spark.catalog.tableExists(table)
        and spark.sql(digest_query).first().value == digest
    ):
        spark.catalog.refreshTable(table)
    else:
        unregister_table(spark, database, name)
        spark.sql(
            f"CREATE TABLE {table} {definition} TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{digest}')"
        )
    if partition_by and partitions is None:
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    elif partition_by:
        registered = {
            row.partition for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        if added := set(partitions) - registered:
            spark.sql(
                f"ALTER TABLE {table} ADD {' '.join(map(_partition_spec, added))}"
            )
        if stale := registered - set(partitions):
            spark.sql(
                f"ALTER TABLE {table} DROP {', '.join(map(_partition_spec, stale))}"
            )


def unregister_table(spark: SparkSession, database: str, name: str) -> None:
    """Drop an external table if it exists. Raise for other table types to avoid deleting data."""
    table = qualified_name(database, name)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")


def register_data_folder(
    spark: SparkSession, database: str, data_dir: str, names: Iterable[str]
) -> None:
    """Register the named tables that exist in ``data_dir`` as external tables."""
    for name, df in read_existing_tables(spark, data_dir, names).items():
        register_table(spark, database, name, get_table_path(data_dir, name), df.schema)


def repair_tables(
    spark: SparkSession, database: str, tables: Sequence[str]
) -> DataFrame:
    """Register partitions that exist in storage but are missing from the catalog.

    No data is rewritten. Returns one row per table partition, with the ``row_count`` now visible
    through the catalog and a ``newly_registered`` flag.
    """
    if not tables:
        raise ValueError("Name at least one table to repair")
    create_database(spark, database)
    missing_tables = sorted(set(tables) - set(list_tables(spark, database)))
    if missing_tables:
        raise ValueError(f"Database {database} lacks the tables {missing_tables}")
    return union_by_name(_repair_table(spark, database, name) for name in tables)


def _repair_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    table = qualified_name(database, name)
    partition_by = _partition_columns(spark, table)
    added: set[str] = set()
    if partition_by:
        registered = _partition_paths(spark, table)
        spark.catalog.recoverPartitions(table)
        added = _partition_paths(spark, table) - registered
    spark.catalog.refreshTable(table)
    log.info("Registered %d new partitions of %s", len(added), table)
    is_new = F.expr(f"array_contains({literal_array(sorted(added))}, partition_path)")
    counts = count_rows_by_partition(spark.table(table), name, partition_by)
    return counts.withColumn("newly_registered", is_new)


def _partition_spec(folder: str) -> str:
    pairs = (map(unquote, segment.split("=")) for segment in folder.split("/"))
    assignments = (
        f"{identifier(column)} = {'NULL' if value == _NULL_PARTITION else literal(value)}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    col_names = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {table}").collect()]
    return (
        col_names[col_names.index("# col_name") + 1 :]
        if "# col_name" in col_names
        else []
    )


def _partition_paths(spark: SparkSession, table: str) -> set[str]:
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return {unquote(row.partition).replace(_NULL_PARTITION, "null") for row in rows}
