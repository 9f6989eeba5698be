"""Landing file profiling: column type inference and schema drift detection."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.feeds import DEFAULT_RULES, FEEDS, Rules
from claimlake.functions.parsing import is_integer, number, strict_date
from claimlake.sources.landing import list_landing_files
from claimlake.sources.records import (
    ACCEPTED,
    HEADER,
    build_feed_names_expr,
    parse_lines,
    read_headers,
)
from claimlake.sources.tables import save, write_table

# Columns whose names contain one of these hold IDs or codes, and stay strings to preserve
# leading zeros.
STRING_COLUMN_MARKERS = ("_id", "_cd", "_code", "_npi", "prvdr")


def infer_schemas(
    spark: SparkSession, landing_dir: str, target: str, feeds: Collection[str] = FEEDS
) -> DataFrame:
    """Profile the feeds in ``landing_dir``, write one schema per feed, and return the profile."""
    profile = column_profile(list_landing_files(spark, landing_dir, feeds))
    written_profile = write_table(profile, f"{target}/column_profile")
    save(build_feed_schemas(written_profile), f"{target}/schemas")
    return written_profile


def column_profile(files: DataFrame) -> DataFrame:
    """Count the values that parse as each type, per feed and column of the accepted records.

    ``inferred_type`` is the narrowest of date, bigint and double that fits every value, falling
    back to string. Values are not sampled, since a single invalid value can break a cast.
    """
    lines = parse_lines(files).filter(f"status IN ('{HEADER}', '{ACCEPTED}')")
    values = lines.selectExpr(
        "feed",
        "line IS NULL AS is_header",
        "fields",
        "posexplode_outer(names) AS (i, column_name)",
    ).selectExpr(
        "feed", "column_name", "is_header", "nullif(get(fields, i), '') AS value"
    )
    type_counts = (
        values.filter("column_name IS NOT NULL")
        .groupBy("feed", "column_name")
        .agg(
            F.count_if("is_header").alias("file_count"),
            F.count("value").alias("value_count"),
            F.count(strict_date("value")).alias("date_count"),
            F.count_if(is_integer("value")).alias("integer_count"),
            F.count_if(is_integer("value") | F.isnotnull(number("value"))).alias(
                "number_count"
            ),
        )
    )
    return type_counts.selectExpr(
        "*",
        f"""CASE WHEN value_count = 0 OR column_name RLIKE '{"|".join(STRING_COLUMN_MARKERS)}' THEN 'string'
            WHEN date_count = value_count THEN 'date'
            WHEN integer_count = value_count THEN 'bigint'
            WHEN number_count = value_count THEN 'double'
            ELSE 'string' END AS inferred_type""",
    )


def build_feed_schemas(profile: DataFrame) -> DataFrame:
    """Return one row per feed, with its ``schema`` as a Spark DDL string."""
    column_ddl_expr = "'`' || replace(column_name, '`', '``') || '` ' || inferred_type"
    return profile.groupBy("feed").agg(
        F.expr(
            f"array_join(sort_array(collect_list({column_ddl_expr})), ', ') AS schema"
        )
    )


def schema_drift(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Detect header drift in known feeds, returning one row per CSV file, column and drift type.

    ``drift`` is ``missing_required``, ``missing_optional``, ``extra`` or ``repeated``, or just
    ``unreadable`` for a file without a UTF-8 header. Column order and case are ignored.
    """
    required_expr = build_feed_names_expr(
        {feed: rule.required_columns for feed, rule in rules.items()}
    )
    optional_expr = build_feed_names_expr(
        {feed: rule.optional_columns for feed, rule in rules.items()}
    )
    headers = read_headers(files.filter(F.col("feed").isin(list(rules))))
    headers_with_rules = headers.selectExpr(
        "*", f"{required_expr} AS required", f"{optional_expr} AS optional"
    )
    drift_df = headers_with_rules.selectExpr(
        "file_path",
        "feed",
        """explode(map(
            'missing_required', array_except(required, names),
            'missing_optional', array_except(optional, names),
            'extra', array_except(names, concat(required, optional)),
            'repeated', array_distinct(filter(names, (n, i) -> array_position(names, n) <= i)),
            'unreadable', IF(names IS NULL, array(string(NULL)), NULL))) AS (drift, drifted)""",
    )
    return drift_df.selectExpr(
        "file_path", "explode(drifted) AS column_name", "drift", "feed"
    )
