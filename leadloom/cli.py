"""Command-line interface with subcommands for running the batch and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from leadloom import schemas
from leadloom.functions.cells import FlagReading
from leadloom.functions.csv_fields import MISSING_TOKENS
from leadloom.inference.backends import Backend, ClientBackend, ReplayBackend
from leadloom.inference.batch import triage_sheet_with_lineage, triage_with_model
from leadloom.inference.clients import AccessDeniedError, ChatClient
from leadloom.inference.review import gate_model_advice
from leadloom.intake.batch import triage_sheet
from leadloom.intake.profiles import get_latest_sweep
from leadloom.intake.rules import DEFAULT_RULES, TriageRules
from leadloom.plans.catalogue import PLANS
from leadloom.sales.dashboard import CrmExport, UnreadableDatesError, publish_dashboard
from leadloom.sales.ingest import (
    DIMENSIONS,
    DealUploads,
    load_deal_exports,
    load_dimensions,
)
from leadloom.session import build_session
from leadloom.sources.csv_files import MissingColumnsError
from leadloom.sources.outputs import current_folder, write_version
from leadloom.sources.sheet import SHEET_FORMATS, read_sheet
from leadloom.sources.tables import Tables
from leadloom.streaming import intake, monitoring, sales
from leadloom.streaming.job import DEFAULT_TRIGGER_INTERVAL

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "raw-intake": intake.RawIntake,
    "rule-triage": intake.RuleTriage,
    "sweep-triage": intake.SweepTriage,
    "version-triage": intake.VersionTriage,
    "model-triage": intake.ModelTriage,
    "model-version-triage": intake.ModelVersionTriage,
    "audit-trail": intake.AuditTrail,
    "current-leads": intake.CurrentLeads,
    "model-health": monitoring.ModelHealth,
    "review-deadlines": monitoring.ReviewDeadlines,
    "deals": sales.LiveDeals,
    "funnel": sales.LiveFunnel,
    "monthly-kpis": sales.LiveMonthlyKpis,
    "regional-kpis": sales.RegionalKpis,
}


class UsageError(Exception):
    """Raised for an invalid combination of command-line options."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("leadloom").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        FileNotFoundError,
        MissingColumnsError,
        UnreadableDatesError,
        UsageError,
    ) as exc:
        raise SystemExit(f"leadloom: {exc}") from None
    except PySparkException as spark_exc:
        # Executor exceptions reach the driver only as traceback text.
        access_denied_match = re.search(
            rf"{AccessDeniedError.__name__}: (.*)", str(spark_exc)
        )
        if not access_denied_match:
            raise
        raise SystemExit(f"leadloom: {access_denied_match[1]}") from None


def _dashboard(args: argparse.Namespace) -> None:
    """Publish the five sales metrics from the CRM's CSV exports."""
    export = CrmExport(
        deals=args.deals,
        missing_tokens=MISSING_TOKENS if args.na_as_null else (),
        date_pattern=args.date_pattern,
        multiline=not args.single_line,
    )
    spark = build_session()
    publish_dashboard(spark, args.input, args.output, export)
    print(current_folder(spark, f"{args.output}/metrics"))


def _triage(args: argparse.Namespace) -> None:
    """Run rule-based triage on an exported intake sheet."""
    spark = build_session()
    triage_sheet(spark, args.input, args.output, args.format, _rules(args))
    print(current_folder(spark, f"{args.output}/results"))


def _triage_cases(args: argparse.Namespace) -> None:
    """Run rule-based triage on an exported intake sheet, storing each result with its full input row and prompt."""
    spark = build_session()
    triage_sheet_with_lineage(spark, args.input, args.output, args.format, _rules(args))
    print(current_folder(spark, f"{args.output}/cases"))


def _triage_with_model(args: argparse.Namespace) -> None:
    """Run model-based triage on an exported intake sheet or the latest sweep in a Parquet table."""
    spark = build_session()
    if args.format == "sweeps":
        items = get_latest_sweep(spark.read.parquet(args.input, mergeSchema=True))
    else:
        items = read_sheet(spark, args.input, args.format)
    results = triage_with_model(
        items,
        args.output,
        _create_backend(spark, args),
        args.retries,
        FlagReading(args.flags),
    )
    counts = dict(results.groupBy("is_valid").count().collect())
    log.info(
        "%d leads got a valid result and %d were rejected",
        counts.get(True, 0),
        counts.get(False, 0),
    )
    print(current_folder(spark, f"{args.output}/results"))


def _release_advice(args: argparse.Namespace) -> None:
    """Generate model advice for unprocessed feed items, and release advice based on the lawyers' review decisions."""
    spark = build_session()
    tables = Tables(spark, args.input, whole_rows=True)
    feed = tables["intake_feed"]
    messages = tables["review_messages"]
    gate_model_advice(
        feed,
        messages,
        _create_backend(spark, args),
        args.output,
        args.retries,
        _rules(args),
    )
    print(current_folder(spark, f"{args.output}/results"))


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job over the files that land in a directory of tables."""
    spark = build_session()
    job_class = STREAM_JOBS[args.job]
    if args.close and not (args.drain and job_class is monitoring.ReviewDeadlines):
        raise UsageError("--close goes with review-deadlines --drain")
    tables = Tables(spark, args.input, args.files_per_batch, whole_rows=True)
    if issubclass(job_class, intake.ModelTriage):
        job = job_class(
            spark,
            args.output,
            _create_backend(spark, args),
            args.retries,
            FlagReading(args.flags),
        )
    elif "rules" in inspect.signature(job_class).parameters:
        job = job_class(spark, args.output, _rules(args))
    elif job_class is sales.RegionalKpis:
        job = job_class(spark, args.output, tables["sales_teams"])
    else:
        job = job_class(spark, args.output)
    if args.drain:
        job.drain(tables)
    else:
        job.start(tables, args.every).awaitTermination()
    if args.close:
        job.close()


def _load_uploads(args: argparse.Namespace) -> None:
    """Load a Parquet table of uploaded CSV lines into the typed deal table and its quarantine table."""
    spark = build_session()
    DealUploads(spark, args.output).load(
        spark.read.schema(schemas.DEAL_CSV_LINES).parquet(args.input)
    )


def _load_exports(args: argparse.Namespace) -> None:
    """Load a directory of deal exports with inferred date formats, and print a report for each date column."""
    _, report = load_deal_exports(build_session(), args.input, args.output)
    for row in report.orderBy("upload", "column_name").toLocalIterator():
        print(json.dumps(row.asDict()))


def _load_dimensions(args: argparse.Namespace) -> None:
    """Load manually maintained CSV dimension tables and print the inferred type of each column."""
    csv_paths = {name: f"{args.input}/{name}.csv" for name in args.tables}
    for row in load_dimensions(build_session(), csv_paths, args.output).collect():
        print(json.dumps(row.asDict()))


def _run(args: argparse.Namespace) -> None:
    """Run a built-in plan on a directory of tables and publish the result as Parquet."""
    run_plan = PLANS[args.plan].run
    date_kwargs = {
        name: value
        for name, value in (("as_of", args.as_of), ("cutoff", args.cutoff))
        if value
    }
    if not date_kwargs.keys() <= inspect.signature(run_plan).parameters.keys():
        raise UsageError(f"{args.plan} takes no such date")
    print(
        write_version(run_plan(build_session(), args.input, **date_kwargs), args.output)
    )


def _list(args: argparse.Namespace) -> None:
    """List the built-in plans."""
    for name, plan in PLANS.items():
        print(f"{name}: {plan.purpose}")


def _rules(args: argparse.Namespace) -> TriageRules:
    return replace(DEFAULT_RULES, flag_reading=FlagReading(args.flags))


def _create_backend(spark: SparkSession, args: argparse.Namespace) -> Backend:
    if args.replay:
        return ReplayBackend(
            spark.read.schema(schemas.MODEL_REPLIES).parquet(args.replay)
        )
    if args.url and args.model:
        client = ChatClient(args.url, args.model, args.key_variable)
        return ClientBackend(client, args.tasks, args.threads, args.calls_per_commit)
    raise UsageError("give either --replay, or --url and --model")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadloom", description="Sales KPIs and client-intake triage on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(run=_list)

    def add_command(
        name: str, handler: Callable, **positional_args: dict
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, arg_options in positional_args.items():
            subparser.add_argument(arg_name, **arg_options)
        subparser.add_argument("input", help="the folder or file to read")
        subparser.add_argument("output", help="the folder to write below")
        return subparser

    dashboard = add_command("dashboard", _dashboard)
    dashboard.add_argument(
        "--deals",
        default=CrmExport.deals,
        help="name of the deal export (default: %(default)s)",
    )
    dashboard.add_argument(
        "--date-pattern", help="a Spark date pattern, instead of finding the style"
    )
    dashboard.add_argument(
        "--na-as-null",
        action="store_true",
        help="read NA, null and the like as missing",
    )
    dashboard.add_argument(
        "--single-line",
        action="store_true",
        help="no field has a line break: skip that check",
    )

    triage = add_command("triage", _triage)
    cases = add_command("triage-cases", _triage_cases)
    for subparser in (triage, cases):
        subparser.add_argument("--format", choices=SHEET_FORMATS, default="csv")

    model_triage = add_command("triage-with-model", _triage_with_model)
    model_triage.add_argument(
        "--format", choices=[*SHEET_FORMATS, "sweeps"], default="csv"
    )
    _add_backend_options(model_triage)

    release = add_command("release-advice", _release_advice)
    _add_backend_options(release)

    stream = add_command("stream", _stream, job={"choices": STREAM_JOBS})
    trigger_group = stream.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="how often to look for files (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--drain",
        action="store_true",
        help="stop once the files that are there have been taken",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files that a batch takes from one table",
    )
    stream.add_argument(
        "--close",
        action="store_true",
        help="the streams have ended: judge the last deadlines too",
    )
    _add_backend_options(stream)

    flag_modes = [mode.value for mode in FlagReading]
    for subparser in (triage, cases, model_triage, release, stream):
        subparser.add_argument(
            "--flags",
            choices=flag_modes,
            default="lexical",
            help="how yes/no cells are read",
        )

    add_command("load-uploads", _load_uploads)
    add_command("load-exports", _load_exports)
    dimensions = add_command("load-dimensions", _load_dimensions)
    dimensions.add_argument(
        "--tables",
        nargs="+",
        default=DIMENSIONS,
        help="names of the CSV files, without .csv",
    )

    plan = add_command(
        "run",
        _run,
        plan={
            "choices": PLANS,
            "metavar": "plan",
            "help": "one of those that `list` shows",
        },
    )
    plan.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day of the export, for plans about open deals",
    )
    plan.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the first day that a model does not learn from",
    )
    return parser


def _add_backend_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("model backend")
    group.add_argument(
        "--replay",
        metavar="LOG",
        help="answer from this Parquet log of earlier replies",
    )
    group.add_argument("--url", help="a chat-completions endpoint")
    group.add_argument("--model", help="the model's name at that endpoint")
    group.add_argument(
        "--key-variable",
        help="the executors' environment variable that holds the API key",
    )
    group.add_argument("--tasks", type=int, help="how many tasks call the model")
    group.add_argument(
        "--threads",
        type=int,
        default=ClientBackend.threads,
        help="calls in flight per task",
    )
    group.add_argument(
        "--retries", type=int, default=1, help="how often an invalid reply is sent back"
    )
    group.add_argument(
        "--calls-per-commit",
        type=int,
        default=ClientBackend.calls_per_commit,
        help="how many calls a stop may cost",
    )
