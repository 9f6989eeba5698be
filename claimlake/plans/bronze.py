"""Bronze layer: append-only, deduplicated feed records stored as strings with audit columns."""

from __future__ import annotations

import logging
import re
from dataclasses import replace
from operator import call
from string import digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from claimlake.feeds import (
    AUDIT_COLUMNS,
    DEFAULT_RULES,
    LOAD_ID,
    PATIENT,
    FeedRule,
    Rules,
    Tables,
    get_business_columns,
)
from claimlake.functions.parsing import utc_day
from claimlake.functions.quoting import quote_identifiers, literal, literal_array
from claimlake.operators.dedup import first_per_key, find_new_rows
from claimlake.operators.reshape import slot_columns, union_by_name
from claimlake.operators.skew import null_safe_join
from claimlake.runtime import run_in_parallel, materialize, materialize_as_table
from claimlake.sources import catalog
from claimlake.sources.landing import IS_CSV, list_landing_files
from claimlake.sources.loads import LoadLog
from claimlake.sources.records import (
    ACCEPTED,
    EMPTY,
    HEADER,
    FILE_REJECT_REASONS,
    LINE_REJECT_REASONS,
    parse_lines,
    read_headers,
)
from claimlake.sources.tables import write_table

log = logging.getLogger(__name__)

DATABASE = "claims_bronze"

# Feeds whose files are full patient snapshots. Identical rows across files are not duplicates.
SNAPSHOT_FEEDS = ("beneficiary",)

# With schema evolution, a load with more extra columns than this fails rather than drop any.
MAX_EXTRA_COLUMNS = 5_000

_FILE_KEY = ("file_path", "size_bytes", "landed_at")
_RESERVED_COLUMN_PATTERN = re.compile(
    f"(sent_)*({'|'.join((*AUDIT_COLUMNS, LOAD_ID))})"
)
_COLUMN_LOG_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("file_path", StringType()),
    ]
)
_LOAD_ORDER = ("bronze_load_timestamp", "bronze_source_file", "bronze_load_date")


def bronze_schema(rule: FeedRule) -> StructType:
    """Return the feed's schema: its business columns as strings, followed by the audit columns."""
    audit_fields = zip(
        AUDIT_COLUMNS, (TimestampType(), DateType(), StringType()), strict=True
    )
    business_fields = ((stored_name(name), StringType()) for name in rule.columns)
    return StructType(
        [StructField(name, dtype) for name, dtype in (*business_fields, *audit_fields)]
    )


def stored_name(column: str) -> str:
    """Prefix a source column name with ``sent_`` if it could collide with a reserved column."""
    return f"sent_{column}" if _RESERVED_COLUMN_PATTERN.fullmatch(column) else column


class BronzeTable:
    """A feed's bronze table under ``target``, with its quarantine table and file ledger.

    The ledger acts as a write-ahead log: a load records its files before reading them, and the
    next load resumes an interrupted one, so every file is ingested exactly once. A file that is
    redelivered with a different size or timestamp is ingested again and adds only its new rows.

    The schema comes from the feed rule, and extra columns are dropped with a warning. ``widen``
    enables schema evolution, which keeps the extra columns of every accepted file. Earlier loads
    are not rewritten and read as null in the new columns.
    """

    def __init__(
        self, spark: SparkSession, target: str, rule: FeedRule, widen: bool = False
    ) -> None:
        self.spark = spark
        self.target = target
        self.rule = rule
        self.widen = widen
        self.quarantine = LoadLog(spark, f"{target}/{rule.feed}_quarantine")
        self.ledger = LoadLog(spark, f"{target}/{rule.feed}_files")
        self._columns = LoadLog(
            spark, f"{target}/{rule.feed}_columns", schema=_COLUMN_LOG_SCHEMA
        )

    def load(self, files: DataFrame, keep_copies: bool = False) -> None:
        """Ingest the feed's unprocessed CSV files, deduplicating unless ``keep_copies`` is set."""
        logged_loads = self.ledger.loads()
        completed_loads = set(self._records(self.rule).loads()) & set(
            self.quarantine.loads()
        )
        for load_id in logged_loads:
            if load_id not in completed_loads:
                self._store(load_id, keep_copies)
        new_files_df = files.filter(f"feed = {literal(self.rule.feed)} AND {IS_CSV}")
        if logged_loads:
            new_files_df = null_safe_join(
                new_files_df, self._settled_files(), _FILE_KEY, "left_anti"
            )
            if new_files_df.isEmpty():
                log.info("No new files for %s", self.rule.feed)
                return
        load_id = self.ledger.next_id()
        self.ledger.add(load_id, new_files_df)
        self._store(load_id, keep_copies)

    def read(self) -> DataFrame:
        """Return the rows of all completed loads."""
        return self._records(self._widened_rule()).read().drop(LOAD_ID)

    def register(self, database: str) -> None:
        """Register the completed loads in the catalog as a table named after the feed."""
        record_log = self._records(self._widened_rule())
        schema = StructType(list(record_log.schema)).add(LOAD_ID, "integer")
        partitions = [f"{LOAD_ID}={load_id}" for load_id in record_log.loads()]
        catalog.create_database(self.spark, database, self.target)
        catalog.register_table(
            self.spark,
            database,
            self.rule.feed,
            record_log.path,
            schema,
            [LOAD_ID],
            partitions,
        )

    def column_report(self) -> DataFrame:
        """Report the first source file and value counts of each column seen by schema evolution."""
        first_seen_df = first_per_key(
            self._columns.read(), ["column_name"], ["landed_at", "file_path"]
        )
        names = self._widened_rule().columns
        unpivot_expr = f"posexplode(array({quote_identifiers(map(stored_name, names))})) AS (place, value)"
        counts_df = (
            self.read()
            .selectExpr(unpivot_expr)
            .groupBy("place")
            .agg(
                F.expr(f"{literal_array(names)}[place] AS column_name"),
                F.expr("count(*) AS row_count"),
                F.expr("count(value) AS value_count"),
                F.expr("count(DISTINCT value) AS distinct_count"),
            )
        )
        lineage_df = first_seen_df.selectExpr(
            f"{literal(self.rule.feed)} AS feed",
            "column_name",
            f"array_contains({literal_array(self.rule.columns)}, column_name) AS in_rules",
            "file_path AS first_file",
        )
        report_df = lineage_df.join(counts_df, "column_name", "left").fillna(0)
        return report_df.select(
            *lineage_df.columns, "row_count", "value_count", "distinct_count"
        )

    def _settled_files(self) -> DataFrame:
        """Return the ledger's files, except those that disappeared between listing and reading."""
        join_keys = ["file_path", LOAD_ID]
        unreadable_df = (
            self.quarantine.read()
            .filter("reason = 'cannot_open'")
            .select(*join_keys, "reason")
        )
        ledger_df = self.ledger.read().join(unreadable_df, join_keys, "left")
        return ledger_df.filter("reason IS NULL OR size_bytes IS NULL").select(
            *_FILE_KEY
        )

    def _records(self, rule: FeedRule) -> LoadLog:
        return LoadLog(
            self.spark, f"{self.target}/{rule.feed}", schema=bronze_schema(rule)
        )

    def _widened_rule(self) -> FeedRule:
        """Return the feed rule with the columns added by schema evolution as optional columns."""
        if not self._columns.loads():
            return self.rule
        extra_cols = self._unlisted(self._columns.read())
        if len(extra_cols) > MAX_EXTRA_COLUMNS:
            raise ValueError(
                f"{self.rule.feed} has over {MAX_EXTRA_COLUMNS} unlisted columns"
            )
        return replace(
            self.rule, optional_columns=(*self.rule.optional_columns, *extra_cols)
        )

    def _unlisted(self, columns_df: DataFrame) -> list[str]:
        """Return each ``column_name`` not in the rule, with numbered slots sorted numerically."""
        extra_cols_df = columns_df.select("column_name").filter(
            ~F.col("column_name").isin(self.rule.columns)
        )
        extra_cols = [
            name for (name,) in extra_cols_df.distinct().take(MAX_EXTRA_COLUMNS + 1)
        ]
        return sorted(
            extra_cols, key=lambda name: (name.rstrip(digits), len(name), name)
        )

    def _store(self, load_id: int, keep_copies: bool) -> None:
        """Parse a logged load's files once and write the accepted and rejected records."""
        files = self.ledger.read([load_id])
        if self.widen:
            header_cols_df = _extract_header_columns(read_headers(files))
            first_seen_df = first_per_key(
                header_cols_df, ["column_name"], ["landed_at", "file_path"]
            )
            self._columns.add(load_id, first_seen_df)
        rule = self._widened_rule()
        lines_df = materialize_as_table(
            parse_lines(files, [rule]).selectExpr(
                "file_path",
                "landed_at",
                "status",
                f"IF(status = '{HEADER}', names, NULL) AS names",
                f"IF(status = '{ACCEPTED}', NULL, binary(line)) AS line",
                *(
                    f"record[{index}] AS value_{index}"
                    for index in range(len(rule.columns))
                ),
            )
        )
        record_log = self._records(rule)

        def write_records() -> None:
            records_df = self._unseen(
                _accepted_records(lines_df), record_log, load_id, keep_copies
            )
            record_log.add(load_id, records_df.toDF(*record_log.schema.names))

        def write_rejects() -> None:
            self.quarantine.add(load_id, _rejected_records(lines_df))

        def warn_on_extra_columns() -> None:
            if extra_cols := self._unlisted(_extract_header_columns(lines_df)):
                action = "kept" if self.widen else "discarded"
                log.warning(
                    "Unlisted columns of %s are %s: %s", rule.feed, action, extra_cols
                )

        run_in_parallel(
            self.spark, call, [write_records, write_rejects, warn_on_extra_columns]
        )
        log.info("Stored load %d of %s", load_id, rule.feed)

    def _unseen(
        self,
        records_df: DataFrame,
        record_log: LoadLog,
        load_id: int,
        keep_copies: bool,
    ) -> DataFrame:
        """Return the new records to append. Their columns match the table's by position."""
        if not keep_copies:
            records_df = drop_duplicate_rows(records_df, self.rule.feed)
        prior_loads = [load for load in record_log.loads() if load != load_id]
        if not prior_loads:
            return records_df
        existing_df = (
            record_log.read(prior_loads).drop(LOAD_ID).toDF(*records_df.columns)
        )
        dedup_keys = get_business_columns(records_df)
        if keep_copies or self.rule.feed in SNAPSHOT_FEEDS:
            new_files_df = self.ledger.read([load_id])
            prior_files_df = self.ledger.read(prior_loads)
            if new_files_df.join(prior_files_df, "file_path", "left_semi").isEmpty():
                return records_df
            dedup_keys.append("bronze_source_file")
        return find_new_rows(materialize(records_df), existing_df, dedup_keys)


def load_feed(
    spark: SparkSession,
    feed: str,
    landing_dir: str,
    target: str,
    *,
    database: str = DATABASE,
    rules: Rules = DEFAULT_RULES,
    arrivals: DataFrame | None = None,
    widen: bool = False,
) -> DataFrame:
    """Load a feed's new landing files into its bronze table, register it, and return it."""
    table = BronzeTable(spark, target, rules[feed], widen)
    table.load(list_landing_files(spark, landing_dir, [feed], arrivals))
    table.register(database)
    return table.read()


def drop_duplicate_rows(df: DataFrame, feed: str) -> DataFrame:
    """Deduplicate on the business columns, keeping the earliest loaded row."""
    business_cols = get_business_columns(df)
    dedup_keys = (
        [*business_cols, "bronze_source_file"]
        if feed in SNAPSHOT_FEEDS
        else business_cols
    )
    return first_per_key(df, dedup_keys, _LOAD_ORDER).select(
        *business_cols, *AUDIT_COLUMNS
    )


def deduplicate_tables(bronze: Tables, target: str) -> DataFrame:
    """Write each deduplicated table to ``target`` and return row counts per source file."""
    spark = next(iter(bronze.values())).sparkSession

    def write_deduplicated(feed: str) -> DataFrame:
        return write_table(drop_duplicate_rows(bronze[feed], feed), f"{target}/{feed}")

    tagged_df = union_by_name(
        df.selectExpr(
            f"{literal(feed)} AS table_name",
            "bronze_source_file",
            f"{is_deduped} AS kept",
        )
        for is_deduped, tables in (
            (False, bronze),
            (True, run_in_parallel(spark, write_deduplicated, bronze)),
        )
        for feed, df in tables.items()
    )
    return (
        tagged_df.groupBy("table_name", "bronze_source_file")
        .agg(
            F.expr("count_if(NOT kept) AS rows_in"),
            F.expr("count_if(kept) AS rows_kept"),
        )
        .selectExpr("*", "rows_in - rows_kept AS rows_dropped")
    )


def load_reconciliation(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the empty, rejected, duplicate and loaded data lines per CSV file of a known feed."""
    lines_df = parse_lines(
        files.filter(F.col("feed").isin(list(rules))), rules.values()
    )
    result_exprs = ("status", "line IS NULL AS is_header", "record")
    parsed_df = materialize_as_table(
        lines_df.selectExpr("file_path", "feed", "landed_at", *result_exprs)
    )
    counts_df = parsed_df.groupBy("file_path", "feed").agg(
        F.expr("count_if(NOT is_header) AS data_lines"),
        F.expr(f"count_if(status = '{EMPTY}') AS empty_lines"),
        F.expr(f"count_if(status = '{ACCEPTED}') AS accepted_lines"),
    )
    accepted_df = parsed_df.filter(f"status = '{ACCEPTED}'").withColumn(
        "snapshot", F.when(F.col("feed").isin(*SNAPSHOT_FEEDS), F.col("file_path"))
    )
    deduped_df = first_per_key(
        accepted_df, ["feed", "snapshot", "record"], ["landed_at", "file_path"]
    )
    return counts_df.join(
        deduped_df.groupBy("file_path").count(), "file_path", "left"
    ).selectExpr(
        "* EXCEPT (accepted_lines, count)",
        "data_lines - empty_lines - accepted_lines AS rejected_lines",
        "accepted_lines - coalesce(count, 0) AS duplicate_lines",
        "coalesce(count, 0) AS loaded_lines",
    )


def _extract_header_columns(headers_df: DataFrame) -> DataFrame:
    """Explode each accepted header into one row per non-empty ``column_name``."""
    accepted_df = headers_df.filter(F.array_contains("names", PATIENT))
    return accepted_df.withColumn("column_name", F.explode("names")).filter(
        "column_name != ''"
    )


def _accepted_records(lines_df: DataFrame) -> DataFrame:
    """Return the valid records with audit columns derived from their source file."""
    return lines_df.filter(f"status = '{ACCEPTED}'").select(
        *slot_columns(lines_df, "value_"),
        F.expr("landed_at AS bronze_load_timestamp"),
        utc_day("landed_at").alias("bronze_load_date"),
        F.expr("file_path AS bronze_source_file"),
    )


def _rejected_records(lines_df: DataFrame) -> DataFrame:
    """Return each rejected line as raw bytes, plus one row with a null line per rejected file."""
    reasons_df = lines_df.selectExpr(
        "file_path", "landed_at", "status AS reason", "line"
    )
    file_rejects_df = reasons_df.filter(
        F.col("reason").isin(*FILE_REJECT_REASONS) & F.isnull("line")
    )
    return reasons_df.filter(F.col("reason").isin(*LINE_REJECT_REASONS)).union(
        file_rejects_df.distinct()
    )
