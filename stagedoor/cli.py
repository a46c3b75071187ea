"""CLI for running the full pipeline, individual stages, streams and jobs. Each command prints a JSON report."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from stagedoor.delivery.destinations import MAX_SENDERS, Destination, FolderDestination
from stagedoor.delivery.ledger import ProfileLedger
from stagedoor.delivery.routes import ROUTES, USER
from stagedoor.delivery.service import ServiceDestination
from stagedoor.models.catalog import OPTIONAL_MODELS, STANDARD_MODELS, Model
from stagedoor.models.sql_files import SqlFile, sql_models
from stagedoor.plans.deliver import DeliveryOptions, deliver
from stagedoor.plans.extract import extract
from stagedoor.plans.runs import Run
from stagedoor.plans.transform import PREVIEW_ROWS, transform
from stagedoor.registry import all_jobs
from stagedoor.session import start_session
from stagedoor.sinks.capped_files import TARGET_FILE_MIB
from stagedoor.sinks.exports import export_sized
from stagedoor.sources.answer_log import ResponseLog, FreshnessPolicy
from stagedoor.sources.fetching import Fetcher, RateLimitedTransport
from stagedoor.sources.hooks import FeedHooks
from stagedoor.sources.origins import (
    REQUIRED_LISTS,
    CapturedAnswers,
    LiveSources,
    LoggedSources,
    Origin,
    StoredFeeds,
)
from stagedoor.sources.selection import resolve_cutoff
from stagedoor.storage.commits import CommitFolder
from stagedoor.stores.indexed import IndexedTable
from stagedoor.streaming.catalog import STREAMS
from stagedoor.web import WebClient, WebService, WebTransport


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stagedoor").setLevel(logging.INFO)
    report = (
        _list_jobs()
        if args.command == "jobs"
        else args.handler(spark or start_session(), args)
    )
    print(json.dumps(report, indent=2, default=str))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stagedoor", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *option_adders) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    run_parser = add_command(
        "run", _run, _add_source_options, _add_model_options, _add_delivery_options
    )
    run_parser.add_argument(
        "run_dir", help="this run's own folder; name it again to restart the run"
    )
    run_parser.add_argument(
        "--backfill",
        action="store_true",
        help="take everything and replace all profiles",
    )
    run_parser.add_argument(
        "--annotations",
        metavar="PATH",
        help="Parquet timeline that replaces the annotations",
    )

    add_command("extract", _extract, _add_source_options).add_argument("landing_dir")

    transform_parser = add_command("transform", _transform, _add_model_options)
    transform_parser.add_argument("landing_dir")
    transform_parser.add_argument("models_dir")
    transform_parser.add_argument(
        "--only",
        default="",
        metavar="TEXT",
        help="build the models whose name contains this",
    )
    transform_parser.add_argument(
        "--keep-going",
        action="store_true",
        help="report models that fail, and build the others",
    )

    deliver_parser = add_command("deliver", _deliver, _add_delivery_options)
    deliver_parser.add_argument("models_dir")
    deliver_parser.add_argument("receipts_dir")
    deliver_parser.add_argument(
        "--refresh-profiles",
        action="store_true",
        help="delete the stored profiles that the models lack",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=list(STREAMS))
    stream_parser.add_argument("tables_dir", help="the stored feeds that stand still")
    stream_parser.add_argument(
        "inbox_dir", help="has a folder of Parquet files for each arriving table"
    )
    stream_parser.add_argument(
        "stream_dir", help="keeps the stream's table and progress between runs"
    )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "table_dir", help="an indexed table, or a plain folder of Parquet files"
    )
    compact_parser.add_argument(
        "--time", default="time", metavar="COLUMN", help="what the files are ordered by"
    )
    compact_parser.add_argument("--fan", default="distinct_id", metavar="COLUMN")
    compact_parser.add_argument("--target-mib", type=float, default=TARGET_FILE_MIB)
    compact_parser.add_argument(
        "--small-only",
        action="store_true",
        help="merge just the small files of an indexed table",
    )
    compact_parser.add_argument(
        "--keep-from",
        type=date.fromisoformat,
        metavar="DAY",
        help="drop the rows before this day",
    )

    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument("ledger_dir")
    destination_group = audit_parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument(
        "--folder", metavar="DIR", help="a folder destination"
    )
    destination_group.add_argument(
        "--export",
        metavar="PATH",
        help="Parquet table of a service's group_key, distinct_id and record",
    )
    kinds = [USER, *(route.group_key for route in ROUTES.values() if route.group_key)]
    audit_parser.add_argument(
        "--kinds", nargs="+", default=kinds, help="'user' and the group keys to compare"
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument("name", choices=sorted(all_jobs()), metavar="name")
    job_parser.add_argument("tables_dir")
    job_parser.add_argument(
        "--output",
        metavar="DIR",
        help="new folder for the result; without it a preview is printed",
    )
    job_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )

    add_command("jobs", _list_jobs)
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--from-tables", metavar="DIR", help="folder with one Parquet table per feed"
    )
    source_group.add_argument(
        "--from-responses", metavar="PATH", help="Parquet table of captured answers"
    )
    source_group.add_argument(
        "--from-web",
        metavar="FILE",
        help="JSON file with the sources' urls and headers",
    )
    parser.add_argument(
        "--since",
        metavar="DAY",
        help="take what follows this day or timestamp (default: a week ago)",
    )
    parser.add_argument(
        "--hooks", metavar="MODULE:NAME", help="a dictionary of FeedHooks by feed name"
    )
    parser.add_argument(
        "--answer-log",
        metavar="DIR",
        help="with --from-web, reuse the fresh answers of earlier runs",
    )
    parser.add_argument(
        "--max-age-hours",
        type=float,
        default=24,
        help="how long an answer in that log stays fresh",
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sql-models", metavar="DIR", help="also build each *.sql file in this folder"
    )
    parser.add_argument(
        "--optional-models", action="store_true", help="also build the venue profiles"
    )


def _add_delivery_options(parser: argparse.ArgumentParser) -> None:
    destination_group = parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument("--to-folder", metavar="DIR")
    destination_group.add_argument(
        "--to-web", metavar="FILE", help="JSON file with the service's urls and headers"
    )
    parser.add_argument("--events", action=argparse.BooleanOptionalAction, default=True)
    parser.add_argument(
        "--profiles", action=argparse.BooleanOptionalAction, default=True
    )
    parser.add_argument(
        "--senders", type=int, default=MAX_SENDERS, help="how many may send at once"
    )
    parser.add_argument(
        "--ledger",
        metavar="DIR",
        help="remember the profiles here, and send only their changes",
    )


def _run(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Run the extract, transform and deliver stages in order."""
    annotations = spark.read.parquet(given.annotations) if given.annotations else None
    origin = _origin(spark, given, f"{given.run_dir}/responses")
    run = Run(
        spark,
        origin,
        _build_destination(spark, given),
        given.run_dir,
        annotations,
        _select_models(given),
        _load_hooks(given),
    )
    options = _build_delivery_options(given)
    return (
        run.backfill(options)
        if given.backfill
        else run.incremental(given.since, options)
    ).as_document()


def _extract(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Extract the nine feeds to the landing folder as JSON Lines."""
    origin = _origin(spark, given, f"{given.landing_dir}/_responses")
    landed_feeds = extract(
        spark,
        origin,
        given.landing_dir,
        resolve_cutoff(given.since),
        _load_hooks(given),
    )
    return {name: feed._asdict() for name, feed in landed_feeds.items()}


def _transform(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Build the models from a landing folder."""
    failures = {}
    on_failure = failures.setdefault if given.keep_going else None
    result = transform(
        spark,
        given.landing_dir,
        given.models_dir,
        given.only,
        _select_models(given),
        on_failure,
    )
    models = {model.name: model.as_document() for model in result.models}
    return {
        "feeds": result.feed_schemas,
        "models": models,
        "failed": failures,
        "superseded": result.superseded,
    }


def _deliver(spark: SparkSession, given: argparse.Namespace) -> list[dict]:
    """Send built models to the destination."""
    options = replace(
        _build_delivery_options(given), refresh_profiles=given.refresh_profiles
    )
    deliveries = deliver(
        spark,
        given.models_dir,
        _build_destination(spark, given),
        given.receipts_dir,
        options,
    )
    return [delivery._asdict() for delivery in deliveries]


def _stream(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Update a stream's output table from the new files in its inbox folder."""
    table = STREAMS[given.name].follow(
        spark, given.tables_dir, given.inbox_dir, given.stream_dir
    )
    return {"rows": table.count()}


def _compact(spark: SparkSession, given: argparse.Namespace) -> dict:
    """Rewrite an event table as time-ordered, indexed files."""
    table = IndexedTable(
        spark, given.table_dir, given.time, given.fan, given.target_mib
    )
    if given.small_only and table.exists():
        table.pack()
    else:
        table.compact()
    if given.keep_from:
        table.expire(given.keep_from)
    totals = (
        table.listing()
        .selectExpr("count(*) AS files", "sum(rows) AS rows", "sum(bytes) AS bytes")
        .first()
    )
    return totals.asDict() | {"superseded": table.superseded()}


def _audit(spark: SparkSession, given: argparse.Namespace) -> list[dict]:
    """Reconcile a profile ledger with the profiles stored in the destination."""
    stored_profiles = (
        spark.read.parquet(given.export)
        if given.export
        else FolderDestination(spark, given.folder).profiles()
    )
    findings = ProfileLedger(spark, given.ledger_dir).audit(
        stored_profiles, given.kinds
    )
    return [
        row.asDict()
        for row in sorted(findings.groupBy("kind", "finding").count().collect())
    ]


def _job(spark: SparkSession, given: argparse.Namespace) -> list:
    """Run one job over a folder of tables."""
    result = all_jobs()[given.name](spark, given.tables_dir)
    if given.output:
        return export_sized(result, given.output, given.format)
    return [row.asDict() for row in result.take(PREVIEW_ROWS)]


def _list_jobs() -> dict[str, str]:
    """List the jobs."""
    return {name: inspect.getdoc(job) for name, job in all_jobs().items()}


def _origin(spark: SparkSession, given: argparse.Namespace, log_dir: str) -> Origin:
    if given.from_tables:
        return StoredFeeds.in_folder(spark, given.from_tables)
    if given.from_responses:
        return CapturedAnswers(spark.read.parquet(given.from_responses), REQUIRED_LISTS)
    transport = WebTransport(*_load_web_settings(given.from_web))
    if not given.answer_log:
        return LiveSources(Fetcher(transport, CommitFolder(spark, log_dir)))
    freshness = FreshnessPolicy(
        datetime.now(UTC).replace(tzinfo=None),
        resolve_cutoff(),
        timedelta(hours=given.max_age_hours),
    )
    return LoggedSources(
        ResponseLog(spark, given.answer_log), RateLimitedTransport(transport), freshness
    )


def _load_hooks(given: argparse.Namespace) -> dict[str, FeedHooks] | None:
    return pkgutil.resolve_name(given.hooks) if given.hooks else None


def _build_destination(spark: SparkSession, given: argparse.Namespace) -> Destination:
    if given.to_folder:
        return FolderDestination(spark, given.to_folder)
    return ServiceDestination(WebService(*_load_web_settings(given.to_web)))


def _build_delivery_options(given: argparse.Namespace) -> DeliveryOptions:
    return DeliveryOptions(
        given.events, given.profiles, max_senders=given.senders, ledger_dir=given.ledger
    )


def _select_models(given: argparse.Namespace) -> list[Model | SqlFile]:
    optional_models = OPTIONAL_MODELS if given.optional_models else ()
    return [
        *STANDARD_MODELS,
        *optional_models,
        *(sql_models(given.sql_models) if given.sql_models else ()),
    ]


def _load_web_settings(path: str) -> tuple[dict[str, str], WebClient]:
    """Load URLs and headers from JSON, expanding ``$NAME`` environment variables to keep secrets out of the file."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))

    def expand_env_vars(section: str) -> dict[str, str]:
        return {
            name: os.path.expandvars(value)
            for name, value in settings.get(section, {}).items()
        }

    return expand_env_vars("urls"), WebClient(expand_env_vars("headers"))
