"""Validate landing files before ingestion.

Validation is deliberately strict: lines are split on every comma, and header names must match
the rules exactly. It enforces the sender's data contract, whereas the bronze load is permissive.

Each file block is pre-aggregated map-side to one small row, so only those rows are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.feeds import DEFAULT_RULES, Rules
from claimlake.functions import csv_text
from claimlake.functions.quoting import literal, literal_array
from claimlake.operators.ranking import top_per_group
from claimlake.operators.reshape import union_by_name
from claimlake.runtime import run_in_parallel
from claimlake.sources.files import FILE_COLUMNS
from claimlake.sources.landing import (
    list_landing_files,
    read_numbered_lines,
    read_blocks,
)
from claimlake.sources.tables import write_table

# The ID column that must never be blank, and the minimum row count for feeds without rules.
PATIENT_ID_HEADER = "DESYNPUF_ID"
DEFAULT_MIN_ROWS = 1

# Size thresholds for flagging a file as suspiciously small or as large.
SMALL_FILE_BYTES = 1_000
LARGE_FILE_BYTES = 50 * 1024 * 1024

# Limits on the details listed in file reports and feed digests. Counts are never truncated.
MAX_REPORTED_COLUMNS = 10
MAX_REPORTED_LINE_ERRORS = 10
MAX_DIGEST_FILES = 5
MAX_DIGEST_ERRORS = 3

_SAMPLED_WARNING_SQL = (
    "printf('Large file: only %d of %d rows were checked', sampled_rows, row_count)"
)


@dataclass(frozen=True)
class HeadSample:
    """Limit validation to the first ``max_rows`` valid UTF-8 lines of files over ``max_bytes``."""

    setting: str
    max_bytes: int
    max_rows: int


STANDARD_SAMPLE = HeadSample("standard", LARGE_FILE_BYTES, 10_000)
HEAD_SAMPLES = (STANDARD_SAMPLE, HeadSample("quick", 10_000, 100))


@dataclass(frozen=True)
class ValidationResult:
    """Persisted validation tables, with one row per CSV file, feed and failed feed respectively."""

    file_reports: DataFrame
    feed_status: DataFrame
    digests: DataFrame


def validate_landing(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    *,
    feed: str | None = None,
    rules: Rules = DEFAULT_RULES,
    sample: HeadSample | None = None,
    manifest: DataFrame | None = None,
) -> ValidationResult:
    """Validate one feed or all feeds in a landing directory and write the results to ``target``.

    Every line is validated unless ``sample`` is given. Files listed in the sender's ``manifest``
    but missing from the directory are reported as unreadable.
    """
    feeds = None if feed is None else [feed]
    files = list_landing_files(spark, landing_dir, feeds, manifest=manifest)
    return write_validation_results(files, rules, feeds or rules, target, sample)


def write_file_reports(
    files: DataFrame, rules: Rules, target: str, sample: HeadSample | None = None
) -> DataFrame:
    """Validate ``files``, then write and return their reports with a ``checked_at`` timestamp."""
    return write_table(
        _add_checked_at(file_reports(files, rules, sample)), f"{target}/file_reports"
    )


def write_validation_results(
    files: DataFrame,
    rules: Rules,
    expected_feeds: Collection[str],
    target: str,
    sample: HeadSample | None = None,
) -> ValidationResult:
    """Validate ``files`` and write the file reports, feed statuses and failure digests."""
    reports_df = write_file_reports(files, rules, target, sample)
    summaries = {
        "feed_status": _add_checked_at(feed_status(files, reports_df, expected_feeds)),
        "digests": build_alert_messages(build_failure_digest(reports_df)),
    }
    written_tables = run_in_parallel(
        files.sparkSession,
        lambda name: write_table(summaries[name], f"{target}/{name}"),
        summaries,
    )
    return ValidationResult(reports_df, **written_tables)


def file_reports(
    files: DataFrame, rules: Rules = DEFAULT_RULES, sample: HeadSample | None = None
) -> DataFrame:
    """Return one validation report per CSV file, based on all lines or only the ``sample``.

    A file is ``valid`` if it has no ``faults``. Faults are listed in this order:
    ``missing_columns``, ``malformed_rows`` (invalid UTF-8), ``insufficient_rows`` and
    ``blank_ids``. A file that is empty, cannot be opened or has an undecodable header gets only
    the ``unreadable`` fault and null counts. ``errors`` and ``warnings`` hold the human-readable
    messages.
    """
    return _build_file_reports(
        _aggregate_per_file(_summarize_blocks(files, sample)), rules
    )


def feed_status(
    files: DataFrame, reports_df: DataFrame, expected_feeds: Collection[str]
) -> DataFrame:
    """Return the validation status of each feed that is expected or has at least one file.

    The status is ``PASSED`` (200) if all its CSV files are valid, ``FAILED`` (400) if any is
    invalid, and ``ERROR`` (500) if it has no CSV files.
    """
    expected_df = files.sparkSession.sql(
        f"SELECT explode({literal_array(expected_feeds)}) AS feed"
    )
    combined_df = union_by_name(
        [reports_df.select("feed", "valid"), files.select("feed"), expected_df]
    )
    counts_df = combined_df.groupBy("feed").agg(
        F.expr("count(valid) AS files_validated"),
        F.expr("count_if(NOT valid) AS files_failed"),
    )
    status_template = "CASE WHEN files_validated = 0 THEN {} WHEN files_failed > 0 THEN {} ELSE {} END"
    return counts_df.selectExpr(
        "feed",
        status_template.format("'ERROR'", "'FAILED'", "'PASSED'")
        + " AS validation_status",
        status_template.format(500, 400, 200) + " AS status_code",
        "files_validated",
        "files_failed",
    )


def build_failure_digest(reports_df: DataFrame) -> DataFrame:
    """List each feed's first invalid files by path, their first errors and the omitted file count."""
    invalid_df = reports_df.filter("NOT valid")
    failure_counts_df = invalid_df.groupBy("feed").agg(
        F.expr("count(*) AS failed_files")
    )
    errors_sql = """flatten(transform(faults, fault -> IF(fault = 'malformed_rows',
        transform(malformed_lines, line -> 'malformed_row:' || line), array(fault))))"""
    top_files_df = top_per_group(invalid_df, ["feed"], ["file_path"], MAX_DIGEST_FILES)
    return top_files_df.join(failure_counts_df, "feed").selectExpr(
        "feed",
        "position",
        "file_path",
        f"array_join(slice({errors_sql}, 1, {MAX_DIGEST_ERRORS}), ', ') AS first_errors",
        "failed_files",
        f"greatest(failed_files - {MAX_DIGEST_FILES}, 0) AS more_files",
    )


def build_alert_messages(digest_df: DataFrame) -> DataFrame:
    """Build an alert ``subject`` and ``message`` for each failed feed. Does not send the alerts."""
    entries_df = digest_df.groupBy("feed", "failed_files", "more_files").agg(
        F.expr(
            "sort_array(collect_list(struct(position, file_path, first_errors))) AS entries"
        )
    )
    return _add_checked_at(entries_df).selectExpr(
        "feed",
        "'Feed ' || feed || ' failed validation' AS subject",
        r"""concat_ws('\n',
            'Invalid files: ' || failed_files,
            transform(entries, entry -> entry.file_path || ': ' || entry.first_errors),
            IF(more_files > 0, more_files || ' more not shown', NULL)) AS message""",
        "checked_at",
    )


def blank_counts(files: DataFrame) -> DataFrame:
    """Count blank fields per readable CSV file and distinct column name.

    ``in_report`` indicates whether the count also appears in the file's report.
    """
    blocks_df = _read_blocks_with_header_names(files).filter("header IS NOT NULL")
    block_counts_df = blocks_df.selectExpr(
        "file_path",
        "array_distinct(names) AS distinct_names",
        f"inline(arrays_zip(names, {_blank_counts_sql()})) AS (column_name, blanks)",
    )
    position = F.expr("int(array_position(distinct_names, column_name)) AS position")
    return (
        block_counts_df.groupBy("file_path", "column_name", position)
        .agg(F.expr("sum(blanks) AS blank_count"))
        .selectExpr(
            "*", f"position <= {MAX_REPORTED_COLUMNS} AND blank_count > 0 AS in_report"
        )
    )


def malformed_lines(files: DataFrame) -> DataFrame:
    """Return the file, line number, byte length and MD5 hash of each invalid UTF-8 data line."""
    return read_numbered_lines(files, keep="NOT is_valid_utf8(line)").selectExpr(
        "file_path",
        "line_number",
        "feed",
        "bigint(octet_length(line)) AS length_bytes",
        "md5(binary(line)) AS line_md5",
    )


def head_sample_reports(
    files: DataFrame, samples: Sequence[HeadSample] = HEAD_SAMPLES
) -> DataFrame:
    """Report what head sampling of large files detects and misses, per file and sample setting.

    Lines outside the sample are only counted and checked for valid UTF-8. ``warning`` is set for
    each file that was sampled.
    """
    settings_sql = ", ".join(
        f"({literal(s.setting)}, {s.max_bytes}L, {s.max_rows})" for s in samples
    )
    blocks_df = (
        _read_blocks_with_header_names(
            files, max(sample.max_rows for sample in samples)
        )
        .filter("header IS NOT NULL")
        .selectExpr(
            "*",
            f"size({_malformed_positions_sql('lines', 'is_utf8')}) AS all_malformed",
        )
        .selectExpr(
            "*", f"inline(array({settings_sql})) AS (setting, max_bytes, max_rows)"
        )
    )
    is_blank_id = f"(name, field) -> name = '{PATIENT_ID_HEADER}' AND {csv_text.is_blank('field')}"
    line_blank_ids = (
        f"size(filter(zip_with(names, split(line, ','), {is_blank_id}), hit -> hit))"
    )
    block_blank_ids = f"aggregate(lines, 0, (n, line) -> IF(is_valid_utf8(line), n + {line_blank_ids}, n))"
    totals_df = (
        _select_lines_to_check(blocks_df, "size_bytes > max_bytes", "max_rows")
        .groupBy("file_path", "setting", F.expr("is_sampled AS is_large_file"))
        .agg(
            F.expr("sum(line_count) AS row_count"),
            F.expr("sum(sampled_rows) AS sampled_rows"),
            F.expr("sum(size(malformed)) AS malformed_rows"),
            F.expr("sum(all_malformed - size(malformed)) AS missed_malformed_rows"),
            F.expr(f"sum({block_blank_ids}) AS blank_ids"),
        )
    )
    return totals_df.selectExpr(
        "*", f"IF(is_large_file, {_SAMPLED_WARNING_SQL}, NULL) AS warning"
    )


def _read_blocks_with_header_names(files: DataFrame, head_rows: int = 0) -> DataFrame:
    names_sql = f"{csv_text.parse_raw_header('header')} AS names"
    return read_blocks(files, head_rows).selectExpr("*", names_sql)


def _malformed_positions_sql(lines_column: str, is_utf8: str = "false") -> str:
    """Return SQL for the 0-based positions of invalid UTF-8 lines; skips the scan if ``is_utf8``."""
    positions_sql = f"transform({lines_column}, (line, position) -> IF(is_valid_utf8(line), NULL, position))"
    return f"IF({is_utf8}, array(), array_compact({positions_sql}))"


def _select_lines_to_check(
    blocks_df: DataFrame, is_sampled: str, max_rows: str | int
) -> DataFrame:
    """Truncate the ``lines`` of sampled files to cover their first ``max_rows`` valid UTF-8 lines.

    Adds ``is_sampled``, the original ``line_count``, the ``malformed`` positions within the
    remaining lines, and ``sampled_rows``.
    """
    malformed_in_sample = f"filter({_malformed_positions_sql('head')}, (at, before) -> at - before < {max_rows})"
    truncated_df = blocks_df.selectExpr("*", f"{is_sampled} AS is_sampled").selectExpr(
        "* EXCEPT (lines, head, is_utf8)",
        "size(lines) AS line_count",
        "is_utf8 AND NOT is_sampled AS is_utf8",
        f"IF(is_sampled, slice(head, 1, {max_rows} + size({malformed_in_sample})), lines) AS lines",
    )
    return truncated_df.selectExpr(
        "*",
        f"{_malformed_positions_sql('lines', 'is_utf8')} AS malformed",
        "size(lines) - IF(is_sampled, size(malformed), 0) AS sampled_rows",
    )


def _blank_counts_sql(then: str = "counts") -> str:
    """Return SQL that counts a block's blank fields per header position.

    ``then`` is the aggregate's finish expression and can reference the ``counts`` array.
    """
    line_fields = "slice(split(line, ','), 1, size(counts))"
    increment_if_blank = f"(n, field) -> IF({csv_text.is_blank('field')}, n + 1, n)"
    updated_counts = f"zip_with(counts, {line_fields}, {increment_if_blank})"
    return f"""aggregate(lines, array_repeat(0, array_size(names)),
        (counts, line) -> IF(is_utf8 OR is_valid_utf8(line), {updated_counts}, counts), counts -> {then})"""


def _sum_over_preceding_blocks(value_sql: str) -> Column:
    file_window = Window.partitionBy("file_path").orderBy("block")
    running_total = F.sum(F.expr(value_sql)).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(running_total)


def _summarize_blocks(files: DataFrame, sample: HeadSample | None) -> DataFrame:
    """Compute each block's line counts, ``malformed`` line positions and blank field counts.

    ``blanks`` holds one count per distinct column name.
    """
    matching_counts = "zip_with(names, counts, (own, n) -> IF(own = name, n, 0))"
    total_for_name = f"aggregate({matching_counts}, 0L, (a, b) -> a + b)"
    counts_by_name = f"transform(array_distinct(names), name -> {total_for_name})"
    max_rows = sample.max_rows if sample else 0
    is_sampled = f"size_bytes > {sample.max_bytes:d}" if sample else "false"
    return _select_lines_to_check(
        _read_blocks_with_header_names(files, max_rows), is_sampled, max_rows
    ).selectExpr(
        *FILE_COLUMNS,
        "names",
        "is_sampled",
        "block",
        "line_count",
        "sampled_rows",
        "malformed",
        f"{_blank_counts_sql(then=counts_by_name)} AS blanks",
    )


def _aggregate_per_file(blocks_df: DataFrame) -> DataFrame:
    """Aggregate block summaries per file, listing ``malformed_lines`` up to the report limit."""
    offsets_df = blocks_df.withColumns(
        {
            "lines_before": _sum_over_preceding_blocks("line_count"),
            "malformed_before": _sum_over_preceding_blocks("size(malformed)"),
        }
    )
    remaining_limit = f"int(greatest({MAX_REPORTED_LINE_ERRORS} - malformed_before, 0))"
    line_numbers = f"transform(slice(malformed, 1, {remaining_limit}), position -> lines_before + position + 1)"
    merge_counts = (
        "(so_far, more) -> zip_with(so_far, more, (a, b) -> coalesce(a, 0) + b)"
    )
    blank_totals = f"aggregate(collect_list(blanks), CAST(array() AS ARRAY<BIGINT>), {merge_counts})"
    return offsets_df.groupBy(*FILE_COLUMNS, "names", "is_sampled").agg(
        F.expr("sum(IF(names IS NULL, NULL, line_count)) AS row_count"),
        F.expr("sum(IF(names IS NULL, NULL, size(malformed))) AS malformed_rows"),
        F.expr("sum(IF(names IS NULL, NULL, sampled_rows)) AS sampled_rows"),
        F.expr(f"map_from_arrays(array_distinct(names), {blank_totals}) AS blanks"),
        F.expr(
            f"""sort_array(flatten(collect_list({line_numbers})
                FILTER (WHERE names IS NOT NULL AND size(malformed) > 0 AND {remaining_limit} > 0)))"""
        ).alias("malformed_lines"),
    )


def _build_file_reports(totals_df: DataFrame, rules: Rules) -> DataFrame:
    """Apply the validation rules to each file's totals to build its report."""
    rules_json = literal(
        json.dumps({feed: asdict(rule) for feed, rule in rules.items()})
    )
    rules_schema = "MAP<STRING, STRUCT<min_rows: INT, required_columns: ARRAY<STRING>>>"
    rule_sql = f"from_json({rules_json}, '{rules_schema}')[feed]"
    metrics_df = totals_df.selectExpr(
        "*",
        f"coalesce({rule_sql}.min_rows, {DEFAULT_MIN_ROWS}) AS min_rows",
        f"array_except(coalesce({rule_sql}.required_columns, array()), names) AS missing_columns",
        f"IF(names IS NULL, NULL, coalesce(blanks['{PATIENT_ID_HEADER}'], 0)) AS blank_ids",
        f"try_divide(100 * blanks['{PATIENT_ID_HEADER}'], sampled_rows) AS blank_id_percent",
        f"slice(array_distinct(names), 1, {MAX_REPORTED_COLUMNS}) AS reported",
    )
    checks = {
        "unreadable": (
            "names IS NULL",
            """array(IF(size_bytes IS NULL,
                'The file cannot be opened', 'The file is empty or its header is not UTF-8'))""",
        ),
        "missing_columns": (
            "size(missing_columns) > 0",
            "array('The header lacks ' || array_join(missing_columns, ', '))",
        ),
        "malformed_rows": (
            "malformed_rows > 0",
            "transform(malformed_lines, line -> 'Line ' || line || ' is not UTF-8')",
        ),
        "insufficient_rows": (
            "row_count < min_rows",
            "array('Only ' || row_count || ' rows, but ' || min_rows || ' are needed')",
        ),
        "blank_ids": (
            "blank_ids > 0",
            f"array(printf('{PATIENT_ID_HEADER} is blank in %.1f%% of rows', blank_id_percent))",
        ),
    }
    faults_sql = ", ".join(
        f"IF({condition}, '{fault}', NULL)" for fault, (condition, _) in checks.items()
    )
    errors_sql = ", ".join(
        f"IF({condition}, {messages}, array())"
        for condition, messages in checks.values()
    )
    is_small = f"size_bytes < {SMALL_FILE_BYTES}"
    warnings_sql = f"""IF(is_sampled AND names IS NOT NULL, {_SAMPLED_WARNING_SQL}, NULL),
        IF({is_small}, 'The file has only ' || size_bytes || ' bytes', NULL)"""
    blanks_template = (
        "map_filter(blanks, (name, n) -> n > 0 AND array_contains(reported, name) = {})"
    )
    return metrics_df.selectExpr(
        *FILE_COLUMNS,
        f"coalesce({faults_sql}) IS NULL AS valid",
        f"array_compact(array({faults_sql})) AS faults",
        f"concat({errors_sql}) AS errors",
        f"array_compact(array({warnings_sql})) AS warnings",
        "row_count",
        "sampled_rows",
        "array_size(names) AS column_count",
        f"slice(names, 1, {MAX_REPORTED_COLUMNS}) AS header_names",
        "missing_columns",
        "malformed_rows",
        "malformed_lines",
        "blank_ids",
        "blank_id_percent",
        f"{blanks_template.format(True)} AS blank_counts",
        f"{blanks_template.format(False)} AS other_blank_counts",
        "bround(size_bytes / 1048576, 2) AS size_mb",
        f"{is_small} AS small_file",
        f"size_bytes > {LARGE_FILE_BYTES} AS large_file",
    )


def _add_checked_at(df: DataFrame) -> DataFrame:
    return df.withColumn("checked_at", F.current_timestamp())
