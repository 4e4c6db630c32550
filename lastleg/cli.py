"""Rate couriers, maintain their rating history and report on the fleet."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators.calibration import calibrate
from lastleg.periods import ONE_DAY, Period
from lastleg.plans.backfill import run_backfill, run_catch_up
from lastleg.plans.calibration import calibrate_rules, select_calibration_window
from lastleg.plans.daily import run_daily
from lastleg.plans.erasure import select_closed_riders, run_erasure
from lastleg.plans.export import export_latest_ratings
from lastleg.plans.late_data import run_replay
from lastleg.plans.snapshot import (
    audit_snapshot,
    reload_day,
    sync_snapshot,
    take_snapshot,
)
from lastleg.plans.space import audit_space
from lastleg.plans.uploads import read_upload_files, run_upload
from lastleg.plans.validation import run_validation
from lastleg.queries import discover_named_queries
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.session import build_session
from lastleg.sources.catalog import CatalogHistory
from lastleg.sources.database import Database, DatabaseHistory
from lastleg.sources.files import validate_overwrite_path
from lastleg.sources.history import HistoryStore, ParquetHistory, check_unique_keys
from lastleg.sources.progress import ProgressLog
from lastleg.sources.tables import Tables
from lastleg.streaming.accounts import RiderDimensionStream
from lastleg.streaming.job import StreamJob
from lastleg.streaming.lateness import ClusterLatenessStream
from lastleg.streaming.metrics import AttendanceMetricsStream, OrderMetricsStream
from lastleg.streaming.ratings import RatingHistoryStream, RatingStateStream
from lastleg.streaming.sessions import RiderSessionsStream
from lastleg.streaming.ticket_match import TicketOrderMatchStream
from lastleg.streaming.uploads import UploadStream

_JDBC, _CATALOG = "jdbc:", "catalog:"
_PREVIEW_ROWS = 50

_STREAMS: dict[str, type[StreamJob]] = {
    "order-metrics": OrderMetricsStream,
    "attendance-metrics": AttendanceMetricsStream,
    "rating-state": RatingStateStream,
    "cluster-lateness": ClusterLatenessStream,
    "rider-dimension": RiderDimensionStream,
    "rider-sessions": RiderSessionsStream,
    "ticket-order-match": TicketOrderMatchStream,
}


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Rate every rider for one business date, then store, export and report the ratings."""
    tables = _load_tables(spark, args.source)
    business_date = _get_business_date(args)
    rules = (
        calibrate_rules(tables, business_date, args.rules)
        if args.calibrate
        else args.rules
    )
    run_daily(
        tables,
        _open_history(spark, args.history),
        business_date,
        args.output,
        rules,
        args.best_first,
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill ratings for a date range in a single run."""
    tables = _load_tables(spark, args.source)
    history = _open_history(spark, args.history)
    run_backfill(tables, history, _get_period(args), args.rules, args.past_accounts)


def _run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill the pending dates of a range in weekly batches. Safe to stop and resume."""
    tables = _load_tables(spark, args.source)
    history = _open_history(spark, args.history)
    progress = ProgressLog(spark, args.state)
    run_catch_up(
        tables,
        history,
        progress,
        _get_period(args),
        args.rules,
        max_steps=args.max_steps,
    )


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Restate the history for late-arriving events and list the ratings that changed."""
    tables = _load_tables(spark, args.source)
    history = _open_history(spark, args.history)
    _write_or_show(
        run_replay(tables, history, _get_period(args), args.since, args.rules),
        args.output,
    )


def _run_calibrate(spark: SparkSession, args: Namespace) -> None:
    """Derive the grocery order weight from recent history."""
    rules = (
        args.rules
        if args.days is None
        else replace(args.rules, calibration_days=args.days)
    )
    calibration_window = select_calibration_window(
        _load_tables(spark, args.source), _get_business_date(args), rules
    )
    _write_or_show(calibrate(calibration_window, rules), args.output)


def _run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the source tables as Parquet partitioned by day, or reload a single day with --date."""
    tables = _load_tables(spark, args.source)
    if args.date:
        reload_day(tables, args.output, args.date)
    else:
        take_snapshot(tables, args.output)
        audit_snapshot(spark, args.output).groupBy("table_name").sum().show()


def _run_sync(spark: SparkSession, args: Namespace) -> None:
    """Sync a snapshot with all new and late-arriving events, and refresh its riders and outlets."""
    sync_snapshot(_load_tables(spark, args.source), args.output, args.until)


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder of tables to a new location, excluding the given riders (by default, closed accounts)."""
    tables = Tables.from_parquet(spark, args.source)
    riders_df = (
        spark.read.parquet(args.riders)
        if args.riders
        else select_closed_riders(tables, args.rules)
    )
    run_erasure(spark, args.source, riders_df, args.output)


def _run_storage_report(spark: SparkSession, args: Namespace) -> None:
    """Count a Parquet history's live and superseded rows, and list the folders that can be expired."""
    table = ParquetHistory(spark, args.history).table
    _write_or_show(audit_space(table), args.output)
    print(*table.spent_folders(), sep="\n")


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the source tables' keys, referential integrity and timestamps, and quarantine invalid rows."""
    _write_or_show(
        run_validation(_load_tables(spark, args.source), args.quarantine, args.strict),
        args.output,
    )


def _run_import_history(spark: SparkSession, args: Namespace) -> None:
    """Upsert the source's rating_history table into a history store."""
    ratings_df = _load_tables(spark, args.source).rating_history
    check_unique_keys(ratings_df)
    _open_history(spark, args.history).upsert(ratings_df)


def _run_upload(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of numbered CSV files into the history."""
    lines_df = read_upload_files(spark, args.landing, args.id_pattern)
    run_upload(lines_df, _open_history(spark, args.history), args.quarantine)


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export each rider's latest stored rating as CSV."""
    export_latest_ratings(_open_history(spark, args.history).read(), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the history, or a date range of it, to a table. Catalog tables only accept new rows."""
    table = _open_managed_table(spark, args.table)
    write_fn = table.insert if isinstance(table, CatalogHistory) else table.upsert
    write_fn(_open_history(spark, args.history).read(_get_optional_period(args)))


def _run_create_table(spark: SparkSession, args: Namespace) -> None:
    """Create an empty history table in the database or the catalog."""
    _open_managed_table(spark, args.table).create()


def _run_drop_table(spark: SparkSession, args: Namespace) -> None:
    """Drop a history table and its data from the database or the catalog."""
    _open_managed_table(spark, args.table).drop()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that incrementally updates its result from files in a landing folder."""
    job = _STREAMS[args.job](_load_tables(spark, args.source), args.state, args.rules)
    job.watch(args.landing, args.interval).awaitTermination()
    _write_or_show(job.result(), args.output)


def _run_stream_ratings(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the history from orders, attendance and tickets in a landing folder."""
    history = _open_history(spark, args.history)
    job = RatingHistoryStream(
        _load_tables(spark, args.source),
        args.state,
        _get_period(args),
        args.rules,
        history,
    )
    job.watch(args.landing, args.interval).awaitTermination()


def _run_stream_uploads(spark: SparkSession, args: Namespace) -> None:
    """Load numbered CSV files into the history as they land in a folder."""
    job = UploadStream(
        spark, _open_history(spark, args.history), args.state, args.id_pattern
    )
    job.watch(args.landing, args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    query = discover_named_queries()[args.name]
    rules = None if args.rules is DEFAULT_RULES else args.rules
    options = {"day": args.date, "period": _get_optional_period(args), "rules": rules}
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if (
        unsupported_args := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} takes no {' and no '.join(sorted(unsupported_args))}"
        )
    _write_or_show(query(spark, args.source, **query_kwargs), args.output)


def _load_tables(spark: SparkSession, source: str) -> Tables:
    if source == _JDBC:
        return Database.from_settings(spark).tables()
    if source.startswith(_CATALOG):
        return Tables.from_catalog(spark, source.removeprefix(_CATALOG))
    return Tables.from_parquet(spark, source)


def _open_history(spark: SparkSession, location: str) -> HistoryStore:
    if location.startswith(_JDBC):
        return DatabaseHistory(
            Database.from_settings(spark), location.removeprefix(_JDBC)
        )
    return ParquetHistory(spark, location)


def _open_managed_table(
    spark: SparkSession, table: str
) -> DatabaseHistory | CatalogHistory:
    if table.startswith(_JDBC):
        return DatabaseHistory(Database.from_settings(spark), table.removeprefix(_JDBC))
    if table.startswith(_CATALOG):
        return CatalogHistory(spark, table.removeprefix(_CATALOG))
    raise SystemExit(f"--table must start with {_JDBC} or {_CATALOG}")


def _get_business_date(args: Namespace) -> date:
    return args.date or date.today() - ONE_DAY


def _get_period(args: Namespace) -> Period:
    if not (args.first and args.last and args.first <= args.last):
        raise SystemExit("give both --first and --last, in that order of dates")
    return Period(args.first, args.last)


def _get_optional_period(args: Namespace) -> Period | None:
    return _get_period(args) if args.first or args.last else None


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(
            validate_overwrite_path(df.sparkSession, output_path), mode="overwrite"
        )
    else:
        df.show(_PREVIEW_ROWS, truncate=False)


def _load_rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand declares its required and optional arguments."""
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "name": {
            "choices": list(discover_named_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": list(_STREAMS)},
        "source": {
            "help": f"a folder of <table>.parquet, {_CATALOG}DATABASE, or {_JDBC} for the configured database"
        },
        "history": {"help": f"the history's folder, or {_JDBC}TABLE"},
        "table": {"help": f"{_JDBC}TABLE or {_CATALOG}DATABASE.TABLE"},
        "output": {
            "help": "the folder to write to; where it is optional, rows are otherwise printed"
        },
        "state": {"help": "the folder in which the job keeps its progress"},
        "landing": {"help": "the folder that input files land in"},
        "quarantine": {"help": "the folder for rows that are set aside"},
        "riders": {"help": "a Parquet table whose rider_id lists the riders to erase"},
        "date": {
            **date_kwargs,
            "help": "the business date; daily and calibrate take yesterday by default",
        },
        "first": {**date_kwargs, "help": "the first date"},
        "last": {**date_kwargs, "help": "the last date, included"},
        "since": {
            "type": datetime.fromisoformat,
            "help": "events recorded from this local time on are late",
        },
        "until": {
            "type": datetime.fromisoformat,
            "help": "take the events recorded before this local time",
        },
        "id-pattern": {
            "help": "a regular expression whose first group holds the digits that order the files"
        },
        "past-accounts": {
            "action": "store_true",
            "help": "take statuses and home clusters from rider_changes",
        },
        "days": {"type": int, "help": "the length of the calibration window"},
        "max-steps": {"type": int, "help": "stop after this many weeks"},
        "interval": {
            "help": "run on at this interval, such as '5 minutes', instead of stopping when caught up"
        },
        "rules": {
            "type": _load_rules,
            "default": DEFAULT_RULES,
            "help": "a JSON file of rules to override",
        },
        "calibrate": {
            "action": "store_true",
            "help": "calibrate the grocery weight first",
        },
        "best-first": {
            "action": "store_true",
            "help": "put the best riders first in the report",
        },
        "strict": {"action": "store_true", "help": "fail on repeated keys"},
    }
    commands = {
        "daily": (
            _run_daily,
            "source history output",
            "date rules calibrate best-first",
        ),
        "backfill": (_run_backfill, "source history first last", "rules past-accounts"),
        "catch-up": (
            _run_catch_up,
            "source history state first last",
            "rules max-steps",
        ),
        "replay": (_run_replay, "source history first last since", "rules output"),
        "calibrate": (_run_calibrate, "source", "date days rules output"),
        "snapshot": (_run_snapshot, "source output", "date"),
        "sync": (_run_sync, "source output until", ""),
        "erase": (_run_erase, "source output", "riders rules"),
        "space": (_run_storage_report, "history", "output"),
        "validate": (_run_validate, "source quarantine", "strict output"),
        "import-history": (_run_import_history, "source history", ""),
        "upload": (_run_upload, "landing history quarantine", "id-pattern"),
        "export": (_run_export, "history output", ""),
        "publish": (_publish, "history table", "first last"),
        "create-table": (_run_create_table, "table", ""),
        "drop-table": (_run_drop_table, "table", ""),
        "stream": (_run_stream, "job source landing state", "interval rules output"),
        "stream-ratings": (
            _run_stream_ratings,
            "source landing state history first last",
            "interval rules",
        ),
        "stream-uploads": (
            _run_stream_uploads,
            "landing state history",
            "interval id-pattern",
        ),
        "query": (_run_query, "name source", "date first last rules output"),
    }

    parser = ArgumentParser(prog="lastleg", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required_args, optional_args) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_args.split():
            subparser.add_argument(f"--{option}", required=True, **options[option])
        for option in optional_args.split():
            subparser.add_argument(f"--{option}", **options[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lastleg").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
