"""Run the training assessment jobs from a shell or a scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from learngain.plans import ingest, reexports, reports, retention
from learngain.queries import all_queries
from learngain.schemas import SHEET_ROWS_SCHEMA
from learngain.session import build_session
from learngain.settings import DEFAULTS, Settings
from learngain.sinks.files import write_csv, write_table
from learngain.sources.drop_folder import read_drop_folder
from learngain.sources.site_settings import read_settings
from learngain.sources.tables import stream_parquet
from learngain.streaming import summaries
from learngain.streaming.ingest import watch_drop_folder

_WRITERS = {"parquet": write_table, "csv": write_csv}
_LIVE_SUMMARIES = {
    "attempts": summaries.live_attempt_summary,
    "score_changes": summaries.live_score_change,
    "ratings": summaries.live_likert_metrics,
    "weekly_accuracy": summaries.live_weekly_topic_accuracy,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with status 1 and a one-line message on missing or invalid input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(args)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _run_report(args: Namespace) -> None:
    """Write the seven dashboard reports and print their control totals."""
    spark, settings = _init_session_and_settings(args)
    if args.drop_folder:
        totals = reports.report_from_workbooks(
            read_drop_folder(spark, args.drop_folder), args.output, settings
        )
    elif args.file_table:
        totals = reports.report_from_workbooks(
            spark.read.parquet(args.file_table), args.output, settings
        )
    elif args.sheet_rows:
        totals = reports.report_from_sheet_rows(
            spark.read.parquet(args.sheet_rows), args.output, settings
        )
    elif args.csv_folder:
        responses = ingest.ingest_csv(spark, args.csv_folder, args.output, settings)
        totals = reports.write_reports(responses, args.output, settings)
    else:
        responses = ingest.WorkbookStore(spark, args.store, settings).responses()
        if responses.isEmpty():
            raise FileNotFoundError(f"The store {args.store} holds no responses.")
        totals = reports.write_reports(responses, args.output, settings)
    totals.show(truncate=False)


def _run_load(args: Namespace) -> None:
    """Incrementally load new workbooks from a drop folder into a store."""
    spark, settings = _init_session_and_settings(args)
    store = ingest.WorkbookStore(spark, args.store, settings)
    if args.every:
        watch_drop_folder(spark, args.drop_folder, store, args.every).awaitTermination()
    else:
        store.load_new(read_drop_folder(spark, args.drop_folder))
    store.ledger().groupBy("status").count().show()


def _run_inventory(args: Namespace) -> None:
    """Load a drop folder and record each file's status as ignored, rejected or loaded."""
    spark, settings = _init_session_and_settings(args)
    ingest.ingest_with_inventory(
        spark, args.drop_folder, args.output, settings
    ).groupBy("status").count().show()


def _run_merge(args: Namespace) -> None:
    """Merge re-exported sheets into a store and refresh its attempt summary."""
    spark, settings = _init_session_and_settings(args)
    store = reexports.SheetStore(spark, args.store, settings)
    if args.originals:
        store.start_with(spark.read.parquet(args.originals))
    store.merge(spark.read.parquet(args.deliveries))
    summary = reexports.attempt_summary_table(spark, f"{args.store}/attempt_summary")
    reexports.refresh_attempt_summary(store, summary).groupBy("change").count().show()


def _run_expire(args: Namespace) -> None:
    """Copy stored responses and attempts, redacting names and free text for people inactive since a cutoff."""
    redacted = retention.PersonalDataStore(build_session(), args.tables).expire_into(
        args.output, args.cutoff
    )
    redacted.responses().groupBy("expired").count().show()
    print(
        f"{args.tables} still holds the erased values. Delete it once its readers use {args.output}."
    )


def _run_live_summary(args: Namespace) -> None:
    """Update a stored summary with the sheet rows that have arrived since its last run."""
    spark, settings = _init_session_and_settings(args)
    sheet_rows = stream_parquet(spark, args.sheet_rows, SHEET_ROWS_SCHEMA)
    summary = _LIVE_SUMMARIES[args.summary](
        sheet_rows, f"{args.store}/{args.summary}", settings
    )
    summary.start(args.every).awaitTermination()
    summary.read().show(truncate=60)


def _run_query(args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = all_queries()[args.name](build_session(), args.data)
    if args.output:
        _WRITERS[args.format](result, f"{args.output}/{args.name}.{args.format}")
    else:
        result.show(truncate=60)


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    print(
        "\n".join(f"{name:32}{query.__doc__}" for name, query in all_queries().items())
    )


def _init_session_and_settings(args: Namespace) -> tuple[SparkSession, Settings]:
    settings = read_settings(args.settings) if args.settings else DEFAULTS
    return build_session(), settings


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="learngain", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    settings_parser = ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--settings", help="JSON file that overrides the default settings"
    )

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(parents),
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _run_report, settings_parser)
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--drop-folder", help="folder tree of workbooks")
    source.add_argument("--file-table", help="Parquet table of workbook files")
    source.add_argument("--sheet-rows", help="Parquet table of decoded sheet rows")
    source.add_argument("--csv-folder", help="folder of sheet rows as CSV")
    source.add_argument(
        "--store",
        help="response store that the load command filled under the same settings",
    )
    report.add_argument(
        "--output", required=True, help="folder for the reports; created if missing"
    )

    load = add_command("load", _run_load, settings_parser)
    load.add_argument("--drop-folder", required=True, help="folder tree of workbooks")
    load.add_argument(
        "--store",
        required=True,
        help="folder of the response store; created if missing",
    )
    load.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )

    inventory = add_command("inventory", _run_inventory, settings_parser)
    inventory.add_argument(
        "--drop-folder", required=True, help="folder tree of workbooks"
    )
    inventory.add_argument(
        "--output", required=True, help="folder for the responses and the inventory"
    )

    merge = add_command("merge", _run_merge, settings_parser)
    merge.add_argument(
        "--deliveries",
        required=True,
        help="Parquet table of sheet rows with a delivery_id",
    )
    merge.add_argument(
        "--store", required=True, help="folder of the sheet store; created if missing"
    )
    merge.add_argument(
        "--originals", help="Parquet table of sheet rows to start a new store with"
    )

    expire = add_command("expire", _run_expire)
    expire.add_argument(
        "--tables",
        required=True,
        help="folder that holds the tables responses and attempts",
    )
    expire.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="such as 2025-07-01; in UTC",
    )
    expire.add_argument(
        "--output", required=True, help="another folder, for the erased tables"
    )

    live = add_command("live", _run_live_summary, settings_parser)
    live.add_argument("summary", choices=_LIVE_SUMMARIES)
    live.add_argument(
        "--sheet-rows",
        required=True,
        help="folder in which Parquet files of sheet rows arrive",
    )
    live.add_argument(
        "--store",
        required=True,
        help="folder of the live summaries; created if missing",
    )
    live.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data",
        required=True,
        help="folder that holds sheet_rows.parquet and the other tables",
    )
    query.add_argument(
        "--output",
        help="folder to write the result into; without it the first rows are printed",
    )
    query.add_argument("--format", choices=_WRITERS, default="parquet")

    add_command("list", _list_queries)
    return parser
