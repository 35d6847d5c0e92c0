"""The command line: load logs into a store, keep it in shape, and ask it questions.

A command that fails, or an ``ingest`` that loads nothing, ends with exit code 1.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime, timedelta
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright import reports
from logwright.analytics import messages, metrics
from logwright.functions.repairs import repaired
from logwright.jobs import daily_run, exports, ingest, maintenance, refresh, rollback
from logwright.session import build_session, materialize
from logwright.sources.landing import stream_shipped_lines
from logwright.sources.parquet import BATCH_BYTES
from logwright.sources.store import Store
from logwright.sources.tables import (
    DAILY_ERROR_COUNTS,
    ENDPOINT_LATENCY,
    LOADED_FILES,
    MOVED_LINES,
    QUARANTINE,
    SERVICE_HEALTH,
    STAGING,
    SUMMARIES,
)
from logwright.sources.views import create_views
from logwright.streaming import alerts, bursts, status, summaries
from logwright.streaming.ingest import ingest_lines

log = logging.getLogger(__name__)

Command = Callable[[Store, argparse.Namespace], object]

_DERIVED_TABLES = {
    "latency-totals": refresh.refresh_latency_totals,
    "latency-sketches": refresh.refresh_latency_sketches,
    "message-fields": exports.extract_message_fields,
    "sample": exports.sample_logs,
}
_LINE_STREAMS = {"ingest": ingest_lines, "health": summaries.keep_service_health}
_STAGING_STREAMS = {
    "error-counts": summaries.keep_daily_error_counts,
    "latency": summaries.keep_endpoint_latency,
    "error-rate-alerts": alerts.keep_error_rate_alerts,
    "slow-request-alerts": alerts.flag_slow_requests,
    "bursts": bursts.keep_error_bursts,
    "status": status.keep_service_status,
}
_LIVE_TABLES = (
    summaries.LIVE_ERROR_COUNTS,
    summaries.LIVE_ENDPOINT_LATENCY,
    alerts.ERROR_RATE_ALERTS,
    alerts.SLOW_REQUEST_ALERTS,
    bursts.ERROR_BURSTS,
    status.SERVICE_STATUS,
)
_APPENDED_TABLES = (
    STAGING,
    QUARANTINE,
    LOADED_FILES,
    MOVED_LINES,
    summaries.LIVE_ENDPOINT_LATENCY,
    alerts.SLOW_REQUEST_ALERTS,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logwright").setLevel(logging.INFO)
    try:
        result = args.command(Store(build_session(args.master), args.store), args)
        if isinstance(result, DataFrame):
            _print_json_response(result, args)
        else:
            print(_to_json(result))
    except ingest.NothingLoadedError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the command failed")
        return 1
    return 0


def _init(store: Store, args: argparse.Namespace) -> list[str]:
    """Create the tables that are absent, optionally on top of existing Parquet data."""
    paths = {table: getattr(args, table.name) for table in (STAGING, *SUMMARIES)}
    daily_run.create_tables(
        store, {table: path for table, path in paths.items() if path}
    )
    return sorted(store.latest().folders)


def _ingest(store: Store, args: argparse.Namespace) -> ingest.LoadReport:
    """Load the new files under a path into staging."""
    options = {"identity": _file_identity(args), "reload": args.reload}
    if args.format == "array":
        report = ingest.ingest_array_files(
            store, args.path, whole_files=args.whole_files, **options
        )
    elif args.whole_files:
        raise ValueError("--whole-files applies to array files only")
    else:
        report = ingest.ingest_line_files(
            store, args.path, shipped=args.format == "shipped", **options
        )
    report.require_rows()
    return report


def _transform(
    store: Store, args: argparse.Namespace
) -> list[refresh.RefreshReport] | dict:
    """Refresh the three summaries from staging."""
    if args.new_health_only:
        return {
            "recomputed_count": refresh.refresh_health_incrementally(store)
            .filter("recomputed")
            .count()
        }
    return refresh.refresh_summaries(store)


def _derive(store: Store, args: argparse.Namespace) -> dict:
    """Bring a table that is derived from staging up to date with the rows loaded since."""
    return {args.table: _DERIVED_TABLES[args.table](store)}


def _run(store: Store, args: argparse.Namespace) -> daily_run.RunReport:
    """Load the new array files under a path, then refresh the summaries."""
    return daily_run.run(store, args.path, identity=_file_identity(args))


def _follow(store: Store, args: argparse.Namespace) -> dict:
    """Keep a table current from a landing folder of shipped lines, or from what is appended to staging."""
    every = timedelta(seconds=args.every) if args.every else None
    options = {"maxBytesPerTrigger": str(args.batch_bytes)}
    if args.stream in _STAGING_STREAMS:
        query = _STAGING_STREAMS[args.stream](
            store.stream(STAGING, **options), store, every
        )
    elif args.path:
        query = _LINE_STREAMS[args.stream](
            stream_shipped_lines(store.spark, args.path, **options), store, every
        )
    else:
        raise ValueError(f"{args.stream} needs the path of a landing folder")
    query.awaitTermination()
    return {"commit": store.latest().number}


def _errors(store: Store, args: argparse.Namespace) -> DataFrame:
    """Read daily error counts."""
    return metrics.error_metrics(
        store.read(DAILY_ERROR_COUNTS), args.service, args.start_date, args.end_date
    )


def _latency(store: Store, args: argparse.Namespace) -> DataFrame:
    """Read the mean response time per endpoint."""
    return metrics.latency_metrics(
        store.read(ENDPOINT_LATENCY), args.endpoint, args.min_requests
    )


def _health(store: Store, args: argparse.Namespace) -> DataFrame:
    """Read each service's health on one day, today by default."""
    return metrics.health_metrics(
        store.read(SERVICE_HEALTH), args.service, args.log_date
    )


def _search(store: Store, args: argparse.Namespace) -> DataFrame:
    """Find the log rows behind a metric."""
    logs = store.read(STAGING)
    return messages.search_logs(
        logs, args.start, args.end, args.service, args.level, args.endpoint, args.text
    )


def _report(store: Store, args: argparse.Namespace) -> DataFrame:
    """Compute a named report."""
    return reports.build_report(store, args.name)


def _sql(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query on the store's tables."""
    create_views(store, *_LIVE_TABLES)
    return store.spark.sql(args.query)


def _export(store: Store, args: argparse.Namespace) -> dict:
    """Write each service's error counts as a JSON document into a new folder."""
    exports.export_error_responses(
        store.read(DAILY_ERROR_COUNTS), args.folder, args.one_file_each
    )
    return {"output": args.folder}


def _dedupe(store: Store, args: argparse.Namespace) -> dict:
    """Remove repeated records from staging."""
    return {"removed_count": maintenance.dedupe_staging(store, args.days)}


def _repair(store: Store, args: argparse.Namespace) -> dict:
    """Load the quarantined entries whose only faults are the spelling of a timestamp or a unit."""
    return {
        "ingested_count": maintenance.reload_quarantine(
            store, partial(repaired, day_first=args.day_first)
        )
    }


def _rollback(store: Store, args: argparse.Namespace) -> dict:
    """Take the rows ingested from one time until another out of staging and the three summaries."""
    return {"removed_count": rollback.roll_back_load(store, args.start, args.end)}


def _archive(store: Store, args: argparse.Namespace) -> dict:
    """Move expired days from staging to the archive."""
    return {"moved_count": maintenance.archive_old_staging(store, args.retention_days)}


def _compact(store: Store, args: argparse.Namespace) -> dict:
    """Merge the small files of the tables that grow by appends, and list the folders that are no longer needed."""
    present = store.latest()
    merged = sum(
        maintenance.compact(store, table)
        for table in _APPENDED_TABLES
        if present.folders_of(table)
    )
    return {"merged_files": merged, "unused_folders": store.unused_folders()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logwright", description=__doc__)
    parser.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def job(command: Command) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    def question(
        command: Command, **filters: Callable[[str], object]
    ) -> argparse.ArgumentParser:
        added = job(command)
        for name, kind in filters.items():
            added.add_argument(f"--{name.replace('_', '-')}", type=kind)
        added.add_argument(
            "--limit",
            type=int,
            help="print only the first rows; the count still covers all",
        )
        added.add_argument(
            "--output", help="write all rows as Parquet to this new folder instead"
        )
        return added

    init = job(_init)
    for table in (STAGING, *SUMMARIES):
        init.add_argument(f"--{table.name.replace('_', '-')}", metavar="PARQUET")
    load = job(_ingest)
    load.add_argument("path")
    load.add_argument(
        "--format", choices=["array", "lines", "shipped"], default="array"
    )
    load.add_argument(
        "--whole-files",
        action="store_true",
        help="load each array file wholly or not at all",
    )
    load.add_argument(
        "--reload", action="store_true", help="load files again that were loaded before"
    )
    job(_transform).add_argument(
        "--new-health-only",
        action="store_true",
        help="just the service days with new rows",
    )
    job(_derive).add_argument("table", choices=_DERIVED_TABLES)
    run = job(_run)
    run.add_argument("path")
    for loading in (load, run):
        loading.add_argument(
            "--identity",
            metavar="REGEX",
            help="load only one file for each match in the paths",
        )
    follow = job(_follow)
    follow.add_argument("stream", choices=[*_LINE_STREAMS, *_STAGING_STREAMS])
    follow.add_argument("path", nargs="?")
    follow.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )
    follow.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="how much input a batch takes at most",
    )

    day = date.fromisoformat
    moment = datetime.fromisoformat
    question(_errors, service=str, start_date=day, end_date=day)
    question(_latency, endpoint=str, min_requests=int).set_defaults(min_requests=1)
    question(_health, service=str, log_date=day)
    question(
        _search,
        start=moment,
        end=moment,
        service=str,
        level=str,
        endpoint=str,
        text=str,
    )
    question(_report).add_argument("name", choices=reports.REPORTS)
    question(_sql).add_argument("query")

    export = job(_export)
    export.add_argument("folder")
    export.add_argument("--one-file-each", action="store_true")
    job(_dedupe).add_argument("--days", type=day, nargs="+")
    job(_repair).add_argument(
        "--day-first", action="store_true", help="read 04/01/2025 as the 4th of January"
    )
    undo = job(_rollback)
    undo.add_argument("start", type=moment)
    undo.add_argument("end", type=moment)
    job(_archive).add_argument("--retention-days", type=int, default=30)
    job(_compact)
    return parser


def _file_identity(args: argparse.Namespace) -> Column | None:
    return F.regexp_substr("file_path", F.lit(args.identity)) if args.identity else None


def _print_json_response(rows: DataFrame, args: argparse.Namespace) -> None:
    """Print ``{"data": [...], "count": n}``, holding one partition at a time. A failing query prints nothing."""
    if args.output:
        rows.write.parquet(args.output)
        print(_to_json({"output": args.output}))
        return
    rows = materialize(rows)
    print('{"data": [', end="")
    for number, row in enumerate(islice(rows.toLocalIterator(), args.limit)):
        print(
            ", " if number else "", _to_json(row.asDict(recursive=True)), sep="", end=""
        )
    print(f'], "count": {rows.count()}}}')


def _to_json(value: object) -> str:
    return json.dumps(
        value, default=lambda part: asdict(part) if is_dataclass(part) else str(part)
    )
