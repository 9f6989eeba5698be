"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import queries as analytics_queries
from claimlake.feeds import DEFAULT_RULES, Rules, rules_from_table
from claimlake.incremental.layers import refresh_layers
from claimlake.learning import queries as learning_queries
from claimlake.plans import (
    bronze,
    evolution,
    gold,
    profiling,
    silver,
    validation,
    workflow,
)
from claimlake.plans import queries as batch_queries
from claimlake.runtime import build_session
from claimlake.sources import archives, catalog, landing
from claimlake.sources.tables import row_counts
from claimlake.streaming import queries as streaming_queries
from claimlake.streaming.files import ingest_landing

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 50
_RULES_SCHEMA = "feed string, min_rows int, required_columns array<string>, optional_columns array<string>"
_JSON_OPTIONS = {"multiLine": True, "mode": "FAILFAST"}


def get_named_queries() -> dict[str, Query]:
    """Every query that runs on a data folder, by name."""
    return {
        name: function
        for module in (
            batch_queries,
            analytics_queries,
            streaming_queries,
            learning_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if validation or a quality check stopped it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimlake").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except workflow.WorkflowStopped as stop:
        log.error("%s", stop)
        return 1
    if result is not None:
        _show(result)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a landing folder, build bronze, silver and gold, check them and report."""
    options = {
        name: getattr(args, name) for name in ("name", "strict", "as_of", "run_id")
    }
    options["rules"] = _load_rules(spark, args)
    for report in workflow.run_workflow(
        spark, args.landing, args.target, **options
    ).values():
        _show(report)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack the ZIP archives of a download folder, and show those that gave no files."""
    report = archives.extract_archives(spark, args.downloads, args.target)
    _show(report.groupBy("feed", "status").count())
    return report.filter("status != 'extracted'").select(
        "archive_path", "status", "error"
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy each feed's CSV files from a source folder to the landing folder."""
    routes = landing.deliver_files(
        spark, args.source, args.landing, _load_rules(spark, args)
    )
    return routes.filter("is_csv").groupBy("feed").count()


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the files of a landing folder, and store reports, verdicts and digests."""
    sample = validation.STANDARD_SAMPLE if args.head_sample else None
    outcome = validation.validate_landing(
        spark,
        args.landing,
        args.target,
        feed=args.feed,
        rules=_load_rules(spark, args),
        sample=sample,
    )
    _show(outcome.feed_status)
    workflow.require_validation_passed(outcome.feed_status)


def _schemas(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer and store the schema of each feed in a landing folder."""
    profile = profiling.infer_schemas(
        spark, args.landing, args.target, _load_rules(spark, args)
    )
    return profiling.build_feed_schemas(profile)


def _bronze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one feed's new landing files into its bronze table."""
    rules = _load_rules(spark, args)
    if args.feed not in rules:
        raise SystemExit(f"There are no rules for the feed {args.feed}")
    table = bronze.load_feed(
        spark, args.feed, args.landing, args.target, database=args.database, rules=rules
    )
    return row_counts({args.feed: table})


def _evolve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all feeds with every column that their files have, and show those without a rule."""
    rules = _load_rules(spark, args)
    report = evolution.load_evolving_feeds(
        spark, args.landing, args.target, rules, name=args.name
    )
    return report.filter("NOT in_rules")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream the records of arriving landing files into bronze tables."""
    options = {
        "database": args.database,
        "every": args.every,
        "rules": _load_rules(spark, args),
    }
    return row_counts(ingest_landing(spark, args.landing, args.target, **options))


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the silver tables from a bronze database."""
    run = silver.run_silver(
        spark,
        args.bronze_database,
        args.target,
        database=args.database,
        as_of=args.as_of,
    )
    return silver.compute_control_totals(spark, run.tables)


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the star schema from a silver database."""
    tables = gold.run_gold(
        spark, args.silver_database, args.target, database=args.database
    )
    return row_counts(tables)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Carry only the new loads of a bronze database through to silver and gold."""
    options = {"name": args.name, "as_of": args.as_of}
    return gold.compute_table_totals(
        refresh_layers(spark, args.bronze_database, args.target, **options)
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register partition folders that were written without telling the catalog."""
    return catalog.repair_tables(spark, args.database, args.tables).filter(
        "newly_registered"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a folder of NAME.parquet tables."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def _load_rules(spark: SparkSession, args: argparse.Namespace) -> Rules:
    if args.rules is None:
        return DEFAULT_RULES
    kind = "json" if args.rules.endswith(".json") else "parquet"
    return rules_from_table(
        spark.read.load(args.rules, kind, _RULES_SCHEMA, **_JSON_OPTIONS)
    )


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimlake")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        about = command.__doc__
        sub = commands.add_parser(
            command.__name__.lstrip("_"), help=about, description=about
        )
        sub.set_defaults(command=command)
        for name in positionals:
            sub.add_argument(name)
        if "landing" in positionals:
            sub.add_argument(
                "--rules", help=f"a .json list or Parquet table of: {_RULES_SCHEMA}"
            )
        return sub

    as_of = {
        "type": date.fromisoformat,
        "help": "the day on which age is measured; default today",
    }
    name = {"default": "claims", "help": "the start of the database names"}
    run = add(_run, "landing", "target")
    run.add_argument("--name", **name)
    run.add_argument(
        "--strict", action="store_true", help="stop unless every feed is valid"
    )
    run.add_argument("--as-of", **as_of)
    run.add_argument(
        "--run-id", help="resume this run, skipping the stages that it finished"
    )
    add(_extract, "downloads", "target")
    add(_deliver, "source", "landing")
    check = add(_validate, "landing", "target")
    check.add_argument("--feed", help="check only this feed")
    check.add_argument(
        "--head-sample",
        action="store_true",
        help="check only 10,000 rows of files above 50 MiB",
    )
    add(_schemas, "landing", "target")
    load = add(_bronze, "landing", "target")
    load.add_argument("--feed", required=True)
    load.add_argument("--database", default=bronze.DATABASE)
    add(_evolve, "landing", "target").add_argument("--name", **name)
    stream = add(_ingest, "landing", "target")
    stream.add_argument("--database", default=bronze.DATABASE)
    stream.add_argument(
        "--every", help="keep running, and look this often, such as '1 minute'"
    )
    clean = add(_silver, "bronze_database", "target")
    clean.add_argument("--database", default=silver.DATABASE)
    clean.add_argument("--as-of", **as_of)
    add(_gold, "silver_database", "target").add_argument(
        "--database", default=gold.DATABASE
    )
    refresh = add(_refresh, "bronze_database", "target")
    refresh.add_argument("--name", **name)
    refresh.add_argument("--as-of", **as_of)
    add(_repair, "database").add_argument("tables", nargs="+")
    query = add(_query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see below"
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the result to this new Parquet folder")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {run.__doc__}" for name, run in get_named_queries().items()
    )
    return parser
