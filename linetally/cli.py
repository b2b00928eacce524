"""Summarise, archive and analyse broadband usage feeds."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linetally.catalog import QUERIES
from linetally.functions.paths import is_csv, logical_path
from linetally.layout import DIRECTIONS
from linetally.plans.backfill import backfill
from linetally.plans.delivery import FAILED, read_ledger, read_output, run_deliveries
from linetally.plans.erasure import StoredHistory
from linetally.plans.file_jobs import summarise_files, summarise_folder
from linetally.plans.recovery import replay_quarantine
from linetally.plans.warehouse import load_deliveries, load_warehouse, read_published
from linetally.reports.file_checks import find_duplicate_files, validate_files
from linetally.reports.landing import dry_run
from linetally.session import build_session
from linetally.sources.landing import LandingFolder, daily_deliveries
from linetally.sources.tables import SCHEMAS, read_dated_records
from linetally.sources.usage_files import resolve_base_folder, read_lines
from linetally.storage.filesystem import Location
from linetally.storage.merge_table import MergeTable
from linetally.storage.scratch import materialise
from linetally.streaming.cap_alerts import update_cap_alerts
from linetally.streaming.dedup import pass_on_new_records
from linetally.streaming.file_ingest import ingest_new_files
from linetally.streaming.live_summary import update_daily_summary
from linetally.streaming.matching import update_matches
from linetally.streaming.replay import feed
from linetally.streaming.spells import update_spells

MAX_DISPLAY_ROWS = 100
EXIT_INVALID_INPUT = 3
EXIT_CLEANUP_REQUIRED = 4

STREAM_JOBS = {
    "daily-summary": update_daily_summary,
    "dedup": pass_on_new_records,
    "matches": update_matches,
    "spells": update_spells,
    "cap-alerts": update_cap_alerts,
}

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return args.run(build_session(), args) or 0


def _check(spark: SparkSession, args: Namespace) -> int:
    """Validate every line of the input files and report duplicate files."""
    lines_df = read_lines(spark, [args.input], resolve_base_folder(spark, args.input))
    validation_df = materialise(validate_files(lines_df))
    duplicates_df = find_duplicate_files(lines_df).orderBy("first_path", "file_path")
    _write_or_show(
        validation_df.orderBy("passes", "file_path"),
        args.report and f"{args.report}/files",
    )
    _write_or_show(duplicates_df, args.report and f"{args.report}/copies")
    failed_df = validation_df.filter(
        is_csv(logical_path(validation_df.file_path)) & ~validation_df.passes
    )
    return 0 if failed_df.isEmpty() else EXIT_INVALID_INPUT


def _summarise(spark: SparkSession, args: Namespace) -> int:
    """Write a text summary of each usage file. A file fails if any of its lines is invalid."""
    result = summarise_files(
        spark, args.input, args.output, args.direction, args.run_time
    )
    return 0 if result.failures.isEmpty() else EXIT_INVALID_INPUT


def _summarise_folder(spark: SparkSession, args: Namespace) -> None:
    """Build a combined summary of the usage files in a folder, rejecting invalid lines."""
    summarise_folder(spark, args.input, args.output, args.run_time)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Store and summarise the usage files that have landed since the last ingest."""
    ingest_new_files(spark, args.input, args.output, args.run_time)


def _deliver(spark: SparkSession, args: Namespace) -> int:
    """Summarise and archive complete deliveries, and quarantine invalid ones."""
    expected_deliveries = daily_deliveries(
        spark, args.site, args.day, args.last_day or args.day
    )
    landing = LandingFolder(args.landing, expected_deliveries)
    if args.dry_run:
        _write_or_show(
            dry_run(landing, read_ledger(spark, args.ledger)).orderBy("delivery"),
            args.report,
        )
        return 0
    report_df = run_deliveries(landing, args.ledger, args.output)
    _write_or_show(report_df.orderBy("delivery"), args.report)
    return (
        0
        if report_df.filter(report_df.outcome == FAILED).isEmpty()
        else EXIT_INVALID_INPUT
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Recover summaries from data quarantined by the deliver command."""
    replay_quarantine(
        read_output(spark, args.deliver_output, "quarantine"), args.output
    )


def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the text output of the summarise or deliver command into a typed table."""
    if Location(spark, f"{args.published}/text").exists():
        load_deliveries(spark, args.published, args.table)
    else:
        load_warehouse(read_published(spark, args.published), args.table)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a date range from the usage history and overwrite it in a summary table."""
    backfill(
        read_dated_records(spark, args.data_dir),
        args.table,
        args.first_day,
        args.last_day,
    )


def _store_history(spark: SparkSession, args: Namespace) -> None:
    """Idempotently add a Parquet file or folder of history rows to the stored history."""
    history_df = spark.read.schema(SCHEMAS["usage_history"]).parquet(args.input)
    StoredHistory(spark, args.table).add(str(Location(spark, args.input)), history_df)


def _erase(spark: SparkSession, args: Namespace) -> int:
    """Erase departed services from the stored history and list folders that still need removal."""
    lines_df = read_lines(
        spark, [args.landing], resolve_base_folder(spark, args.landing)
    )
    erasure = StoredHistory(spark, args.table).erase_departed(lines_df, args.cutoff)
    print(f"services erased: {erasure.services}, rows erased: {erasure.rows}")
    for folder in erasure.folders_to_remove:
        print(f"still to remove: {folder}")
    return EXIT_CLEANUP_REQUIRED if erasure.folders_to_remove else 0


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming job's output table from the history files in a folder."""
    feed(spark, args.inbox, "usage_history", STREAM_JOBS[args.job], args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against the feed tables in a folder."""
    query = QUERIES[args.name]
    options = {
        option.name: getattr(args, option.name) for option in _get_query_options(query)
    }
    _write_or_show(query(spark, args.data_dir, **options), args.output)


def _table(spark: SparkSession, args: Namespace) -> None:
    """Show or export a merge table, such as the warehouse."""
    table = MergeTable.for_reading(spark, args.table)
    if args.superseded:
        print("\n".join(table.superseded_folders()))
    else:
        _write_or_show(table.read(), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="linetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *path_args: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        return command_parser

    def add_file_job(name: str, handler: Command) -> ArgumentParser:
        command_parser = add_command(name, handler, "input", "output")
        command_parser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
        )
        return command_parser

    add_command("check", _check, "input").add_argument(
        "--report", help="a new folder for both reports"
    )
    add_file_job("summarise", _summarise).add_argument(
        "--direction", choices=DIRECTIONS
    )
    add_file_job("summarise-folder", _summarise_folder)
    add_file_job("ingest", _ingest)

    deliver_parser = add_command("deliver", _deliver, "landing", "ledger", "output")
    deliver_parser.add_argument(
        "--site", action="append", required=True, help="may be repeated"
    )
    deliver_parser.add_argument("--day", type=date.fromisoformat, required=True)
    deliver_parser.add_argument(
        "--last-day", type=date.fromisoformat, help="to catch up on several days"
    )
    deliver_parser.add_argument(
        "--report", help="a new Parquet table for the whole report"
    )
    deliver_parser.add_argument(
        "--dry-run", action="store_true", help="only show the gate's decisions"
    )

    add_command("recover", _recover, "deliver_output", "output")
    add_command("load-warehouse", _load_warehouse, "published", "table")
    backfill_parser = add_command("backfill", _backfill, "data_dir", "table")
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)

    add_command("store-history", _store_history, "input", "table")
    add_command("erase", _erase, "table", "landing").add_argument(
        "cutoff", type=datetime.fromisoformat
    )

    stream_parser = add_command("stream", _stream, "inbox", "output")
    stream_parser.add_argument("--job", choices=STREAM_JOBS, required=True)

    table_options = add_command("table", _table, "table").add_mutually_exclusive_group()
    table_options.add_argument("--output", help="a new Parquet table for all rows")
    table_options.add_argument(
        "--superseded", action="store_true", help="list the folders no longer used"
    )
    _add_query_parsers(add_command("query", _query))
    return parser


def _add_query_parsers(command_parser: ArgumentParser) -> None:
    subparsers = command_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query in sorted(QUERIES.items()):
        description = inspect.getdoc(query)
        parser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        parser.add_argument("data_dir")
        parser.add_argument("--output", help="a new Parquet table for the whole result")
        for option in _get_query_options(query):
            parse = getattr(option.annotation, "fromisoformat", option.annotation)
            flag = "--" + option.name.replace("_", "-")
            parser.add_argument(
                flag, type=parse, default=option.default, help="default: %(default)s"
            )


def _get_query_options(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
