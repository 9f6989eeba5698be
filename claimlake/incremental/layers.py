"""Recurring job that incrementally processes new bronze loads into silver and gold.

A refresh first records the loads it will process in a bookmark. It then writes one new directory
per table, computed from those loads and from the table state before the refresh. As a result, the
next run resumes an interrupted refresh, and existing files are never modified.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.feeds import DEFAULT_RULES, FEEDS, LOAD_ID, PATIENT, Tables
from claimlake.incremental.relink import find_late_patients, relink_affected_years
from claimlake.operators.dedup import split_by_keys, find_new_rows
from claimlake.operators.history import build_scd2_from_snapshots
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import find_hot_keys
from claimlake.plans import gold, silver
from claimlake.plans.bronze import bronze_schema
from claimlake.plans.layers import LAYOUTS
from claimlake.runtime import (
    run_in_parallel,
    materialize,
    materialize_as_table,
    required_task_count,
)
from claimlake.sources import catalog
from claimlake.sources.loads import LoadLog
from claimlake.sources.paths import find_paths
from claimlake.sources.tables import UNPARTITIONED, PartitionLayout, create_empty_table

log = logging.getLogger(__name__)

TABLES = (*silver.STANDARD_TABLES, *gold.TABLES)

# Running totals for every patient ID. The summary only includes patients that have a snapshot.
_ACTIVITY_TABLE = "patient_activity"
_OVERWRITE_FLAG_COLUMN = "replaces_earlier"

# One row per load. The date range (in epoch days) and row count only reduce reads and may be null.
_BOOKMARK_SCHEMA = "feed string, load bigint, first_day int, last_day int, size bigint"


@dataclass(frozen=True)
class _FeedLoads:
    """Load IDs that a refresh processes for one feed, with their date range and row count."""

    ids: list[int]
    first_day: int | None = None
    last_day: int | None = None
    size: int | None = None

    def on_their_days(self, df: DataFrame) -> DataFrame:
        """Filter to the date range of these loads, keeping rows with a null load date."""
        if self.first_day is None:
            return df
        bounds = f"date_from_unix_date({self.first_day}) AND date_from_unix_date({self.last_day})"
        return df.filter(
            f"bronze_load_date IS NULL OR bronze_load_date BETWEEN {bounds}"
        )


class IncrementalTable:
    """A table that each refresh updates by appending rows or overwriting whole partitions."""

    def __init__(
        self, spark: SparkSession, layer: str, name: str, schema: StructType
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema
        layout = LAYOUTS.get(name, UNPARTITIONED)
        self._levels = (LOAD_ID, _OVERWRITE_FLAG_COLUMN, *layout.partition_by)
        refresh_layout = PartitionLayout(self._levels[1:], layout.regroup)
        self._log = LoadLog(spark, f"{layer}/{name}", layout=refresh_layout)

    def has(self, refresh_id: int) -> bool:
        """Return whether the given refresh has finished writing this table."""
        return refresh_id in self._log.loads()

    def write(self, refresh_id: int, df: DataFrame) -> None:
        """Write rows flagged by ``_mark_for_append`` or ``_mark_for_overwrite``."""
        self._log.add(
            refresh_id,
            df.to(StructType(list(self.schema)).add(_OVERWRITE_FLAG_COLUMN, "boolean")),
        )

    def read(self, refresh_ids: range | None = None) -> DataFrame:
        """Read the table state produced by the given refreshes (all of them by default)."""
        paths = [
            f"{self._log.path}/{folder}" for folder in self._live_folders(refresh_ids)
        ]
        if not paths:
            return create_empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self._log.path
        )
        return reader.parquet(*paths).to(self.schema)

    def register(self, database: str) -> None:
        """Register the active partitions in the catalog, with two extra partition columns."""
        definition = self._log.path, self._stored_schema, self._levels
        catalog.register_table(
            self.spark, database, self.name, *definition, self._live_folders()
        )

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema))
            .add(LOAD_ID, "integer")
            .add(_OVERWRITE_FLAG_COLUMN, "boolean")
        )

    def _live_folders(self, refresh_ids: range | None = None) -> list[str]:
        selected_ids = {
            load
            for load in self._log.loads()
            if refresh_ids is None or load in refresh_ids
        }
        pattern = "/".join([self._log.path, *(f"{level}=*" for level in self._levels)])
        path_parts = (
            path.split("/")[-len(self._levels) :]
            for path in find_paths(self.spark, pattern)
        )
        # Within a refresh, overwrites sort before appends to the same partition.
        writes = sorted(
            (int(p[0].split("=")[1]), p[1] == f"{_OVERWRITE_FLAG_COLUMN}=false", p)
            for p in path_parts
        )
        active: dict[tuple[str, ...], list[str]] = {}
        for refresh_id, is_append, parts in writes:
            if refresh_id in selected_ids:
                partition = tuple(parts[2:])
                active[partition] = [
                    *(active.get(partition, []) if is_append else []),
                    "/".join(parts),
                ]
        return [folder for folders in active.values() for folder in folders]


def refresh_layers(
    spark: SparkSession,
    bronze_database: str,
    target: str,
    *,
    name: str = "claims",
    as_of: date | None = None,
) -> Tables:
    """Incrementally refresh, register and return the four silver and seven gold tables.

    The result matches a full rebuild from bronze, regardless of how loads were batched into
    refreshes. A load is identified by the bronze table's ``load_id`` or, if that column is missing,
    by its load timestamp. It must be complete when first discovered. Nothing is written if there
    are no new loads.

    Args:
        spark: the Spark session.
        bronze_database: database containing the feed tables. Missing tables are treated as empty.
        target: root directory for ``silver``, ``gold`` and ``bookmarks``.
        name: prefix of the output databases, ``NAME_silver`` and ``NAME_gold``.
        as_of: reference date for computing age in new snapshots. Defaults to today.
    """
    existing_tables = catalog.load_tables(spark, bronze_database, FEEDS)
    empty_tables = {
        feed: create_empty_table(spark, bronze_schema(DEFAULT_RULES[feed]))
        for feed in FEEDS
    }
    layers = _LayerTables(spark, {**empty_tables, **existing_tables}, target, as_of)
    started_log = LoadLog(
        spark, f"{target}/bookmarks/taken", schema=StructType.fromDDL(_BOOKMARK_SCHEMA)
    )
    finished_log = LoadLog(spark, f"{target}/bookmarks/finished")

    def run_refresh(refresh_id: int) -> None:
        loads = started_log.read([refresh_id])
        layers.apply(refresh_id, _collect_loads_by_feed(loads))
        finished_log.add(refresh_id, loads)
        log.info("Finished refresh %d", refresh_id)

    for interrupted_id in sorted(set(started_log.loads()) - set(finished_log.loads())):
        run_refresh(interrupted_id)
    if not (
        new_loads := materialize(
            _find_unprocessed_loads(layers.bronze, started_log.read())
        )
    ).isEmpty():
        refresh_id = started_log.next_id()
        started_log.add(refresh_id, new_loads)
        run_refresh(refresh_id)
    for layer in ("silver", "gold"):
        catalog.create_database(spark, f"{name}_{layer}", f"{target}/{layer}")

    def publish_table(table: str) -> DataFrame:
        layers.tables[table].register(f"{name}_{_get_layer(table)}")
        return layers.tables[table].read()

    return run_in_parallel(spark, publish_table, TABLES)


class _LayerTables:
    """The silver and gold tables and their incremental update logic."""

    def __init__(
        self, spark: SparkSession, bronze: Tables, target: str, as_of: date | None
    ) -> None:
        self.spark = spark
        self.bronze = bronze
        self.as_of = as_of
        empty_bronze = {
            feed: table.drop(LOAD_ID).limit(0) for feed, table in bronze.items()
        }
        empty_silver = run_in_parallel(
            spark, partial(self._clean, bronze=empty_bronze), silver.STANDARD_TABLES
        )

        def init_table(name: str) -> IncrementalTable:
            """Initialize a table, inferring its schema by running its builder on empty input."""
            if name in empty_silver:
                df = empty_silver[name]
            else:
                builder = (
                    gold.patient_activity
                    if name == _ACTIVITY_TABLE
                    else gold.TABLE_BUILDERS[name][0]
                )
                df = builder(*map(empty_silver.get, _get_source_tables(name)))
            layer = f"{target}/{_get_layer(name)}"
            return IncrementalTable(spark, layer, name, df.schema.toNullable())

        self.tables = run_in_parallel(spark, init_table, (*TABLES, _ACTIVITY_TABLE))

    def apply(self, refresh_id: int, loads: dict[str, _FeedLoads]) -> None:
        """Apply each feed's loads to the affected tables that this refresh has not yet written."""
        batch = {
            feed: _filter_to_loads(self.bronze[feed], loads.get(feed, _FeedLoads([])))
            for feed in FEEDS
        }
        changed_tables = [
            name
            for name in silver.STANDARD_TABLES
            if loads.keys() & silver.SOURCE_FEEDS[name]
        ]

        def update_silver(name: str) -> None:
            if not self.tables[name].has(refresh_id):
                self.tables[name].write(
                    refresh_id, self._silver_changes(name, batch, refresh_id)
                )

        def needs_update(name: str) -> bool:
            return bool(
                set(changed_tables) & set(_get_source_tables(name))
            ) and not self.tables[name].has(refresh_id)

        def update_gold(name: str) -> None:
            if name == "patient_summary":
                update_gold(_ACTIVITY_TABLE)
            if needs_update(name):
                self.tables[name].write(
                    refresh_id, self._gold_changes(name, refresh_id)
                )

        run_in_parallel(self.spark, update_silver, changed_tables)
        run_in_parallel(
            self.spark,
            update_gold,
            (t for t in gold.TABLES if t not in gold.VERSION_LINKED_TABLES),
        )
        if fact_names := list(filter(needs_update, gold.VERSION_LINKED_TABLES)):
            self._update_facts(fact_names, refresh_id, loads)

    def _clean(self, name: str, bronze: Tables) -> DataFrame:
        df = silver.silver_table(name, bronze, self.as_of)
        return silver.empty_silver_table(self.spark, name) if df is None else df

    def _silver_changes(self, name: str, batch: Tables, refresh_id: int) -> DataFrame:
        df = self._clean(name, batch)
        if name != "beneficiary_clean" or not refresh_id:
            return _mark_for_append(df)
        return _mark_for_overwrite(
            _merge_histories(self.tables[name].read(range(refresh_id)), df)
        )

    def _gold_changes(self, name: str, refresh_id: int) -> DataFrame:
        def read_new(table: str) -> DataFrame:
            return self.tables[table].read(range(refresh_id, refresh_id + 1))

        def read_previous(table: str) -> DataFrame:
            return self.tables[table].read(range(refresh_id))

        if name == "dim_patient":
            return _mark_for_overwrite(
                gold.dim_patient(self.tables["beneficiary_clean"].read())
            )
        if name == "dim_provider":
            return _mark_for_overwrite(
                _merge_providers(read_previous(name), read_new("claims_unified"))
            )
        if name == "dim_diagnosis":
            source = "diagnosis_normalized"
            return _mark_for_overwrite(
                _merge_diagnoses(
                    read_previous(name), read_previous(source), read_new(source)
                )
            )
        if name == "dim_date":
            existing_dates = read_previous(name).selectExpr("calendar_date AS srvc_dt")
            dates = union_by_name([read_new("prescriptions_clean"), existing_dates])
            return _mark_for_overwrite(gold.dim_date(read_new("claims_unified"), dates))
        if name == _ACTIVITY_TABLE:
            activity = gold.patient_activity(*map(read_new, _get_source_tables(name)))
            return _mark_for_overwrite(
                gold.merge_activity(read_previous(name), activity)
            )
        return _mark_for_overwrite(gold.summarize_activity(read_new(_ACTIVITY_TABLE)))

    def _update_facts(
        self, fact_names: list[str], refresh_id: int, loads: dict[str, _FeedLoads]
    ) -> None:
        """Link new services to patient versions and relink existing ones.

        The patient history is processed once and shared by all fact tables.
        """
        patients = self.tables["beneficiary_clean"]
        history, new_snapshots, late_patients = patients.read(), None, None
        intervals = materialize_as_table(gold.build_version_intervals(history))
        if refresh_id and patients.has(refresh_id):
            filter_dates = loads["beneficiary"].on_their_days
            new_snapshots = _new_snapshots(
                filter_dates(patients.read(range(refresh_id))), filter_dates(history)
            )
            late_patients = find_late_patients(history, new_snapshots, intervals)

        def update_fact(name: str) -> None:
            fact, (builder, (source, _)) = self.tables[name], gold.TABLE_BUILDERS[name]
            services = self.tables[source].read(range(refresh_id, refresh_id + 1))
            # Silver rows map one-to-one to bronze rows, so reuse the bookmark's row counts.
            row_counts = [
                loads[feed].size
                for feed in silver.SOURCE_FEEDS[source]
                if feed in loads
            ]
            num_tasks = required_task_count(
                services, None if None in row_counts else sum(row_counts)
            )
            hot_keys = find_hot_keys(services, [PATIENT], num_tasks)
            changes = [
                _mark_for_append(builder(services, history, hot_keys, intervals))
            ]
            if late_patients:
                existing, (year_col,) = (
                    fact.read(range(refresh_id)),
                    LAYOUTS[name].partition_by,
                )
                changes.append(
                    _mark_for_overwrite(
                        relink_affected_years(
                            existing, year_col, history, new_snapshots, late_patients
                        )
                    )
                )
            fact.write(refresh_id, union_by_name(changes))

        run_in_parallel(self.spark, update_fact, fact_names)


def _get_layer(table: str) -> str:
    return "silver" if table in silver.SOURCE_FEEDS else "gold"


def _get_source_tables(gold_table: str) -> tuple[str, ...]:
    return gold.TABLE_BUILDERS[
        "patient_summary" if gold_table == _ACTIVITY_TABLE else gold_table
    ][1]


def _mark_for_append(df: DataFrame) -> DataFrame:
    return df.withColumn(_OVERWRITE_FLAG_COLUMN, F.lit(False))


def _mark_for_overwrite(df: DataFrame) -> DataFrame:
    return df.withColumn(_OVERWRITE_FLAG_COLUMN, F.lit(True))


def _select_loads(df: DataFrame, feed: str) -> DataFrame:
    timestamp_exprs = (
        "unix_micros(bronze_load_timestamp)",
        "unix_date(bronze_load_date)",
    )
    load_expr, day_expr = (
        (LOAD_ID, "NULL") if LOAD_ID in df.columns else timestamp_exprs
    )
    return df.selectExpr(
        f"'{feed}' AS feed", f"bigint({load_expr}) AS load", f"int({day_expr}) AS day"
    )


def _find_unprocessed_loads(bronze: Tables, bookmarks: DataFrame) -> DataFrame:
    """Return bookmark rows for the loads not yet assigned to a refresh."""
    load_rows = union_by_name(
        _select_loads(table, feed) for feed, table in bronze.items()
    )
    loads = load_rows.groupBy("feed", "load").agg(
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("count(*) AS size"),
    )
    # Use a left join and filter, since Spark would push an anti-join down to every feed's rows.
    joined = loads.join(
        bookmarks.select("feed", "load", LOAD_ID), ["feed", "load"], "left"
    )
    return joined.filter(F.isnull(LOAD_ID)).drop(LOAD_ID)


def _collect_loads_by_feed(bookmark: DataFrame) -> dict[str, _FeedLoads]:
    feed_stats = bookmark.groupBy("feed").agg(
        F.collect_list("load"), F.min("first_day"), F.max("last_day"), F.sum("size")
    )
    return {feed: _FeedLoads(*fields) for feed, *fields in feed_stats.collect()}


def _filter_to_loads(df: DataFrame, loads: _FeedLoads) -> DataFrame:
    """Filter to the given loads, using predicates that let the scan skip earlier loads' files."""
    if LOAD_ID in df.columns:
        return df.filter(F.col(LOAD_ID).isin(loads.ids)).drop(LOAD_ID)
    if not loads.ids:
        return df.limit(0)
    timestamps = [f"timestamp_micros({load})" for load in sorted(loads.ids)]
    timestamp_col = "bronze_load_timestamp"
    # Spark's default Parquet timestamps have no statistics for data skipping, but dates do.
    pruned = loads.on_their_days(df)
    return pruned.filter(
        f"{timestamp_col} >= {timestamps[0]} AND {timestamp_col} IN ({', '.join(timestamps)})"
    )


def _merge_histories(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of versions into the SCD2 history, sorting only the batch's patients.

    In both inputs, versions from the same load and file are already numbered in the correct order.
    """
    batch = materialize(batch)
    patient_ids = materialize_as_table(batch.select(PATIENT).distinct())
    affected, unaffected = split_by_keys(existing, patient_ids, [PATIENT])
    combined = affected.unionByName(batch).withColumnRenamed(
        "patient_version", "_place"
    )
    order_by = ["bronze_load_timestamp", "bronze_source_file", "_place"]
    merged = build_scd2_from_snapshots(
        materialize(combined), PATIENT, order_by, "bronze_load_date", "patient_version"
    )
    return unaffected.unionByName(merged.drop("_place"))


def _new_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    return after.select(PATIENT, "bronze_load_date").exceptAll(
        before.select(PATIENT, "bronze_load_date")
    )


def _merge_providers(existing: DataFrame, claims: DataFrame) -> DataFrame:
    by_provider = existing.unionByName(gold.dim_provider(claims)).groupBy(
        "prvdr_num", "provider_key"
    )
    return by_provider.agg(
        F.expr("sum(claim_count) AS claim_count"),
        F.expr("sum(inpatient_count) AS inpatient_count"),
        F.expr("min(first_claim_date) AS first_claim_date"),
        F.expr("max(last_claim_date) AS last_claim_date"),
    )


def _merge_diagnoses(
    existing: DataFrame, old_codes: DataFrame, new_codes: DataFrame
) -> DataFrame:
    """Add only new (code, claim) pairs to the claim counts, since a claim counts once per code."""
    key_cols = ["diagnosis_code", "clm_id"]
    new_pairs = find_new_rows(
        materialize(new_codes.select(*key_cols).distinct()), old_codes, key_cols
    )
    combined = existing.unionByName(gold.dim_diagnosis(new_pairs))
    by_code = combined.groupBy(*combined.drop("claim_count").columns)
    return by_code.agg(F.expr("sum(claim_count) AS claim_count"))
