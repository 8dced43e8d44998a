"""Command-line interface: ``python -m earnmark list | run | show | locate``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial
from typing import NoReturn, get_type_hints

from pyspark.sql import SparkSession

from earnmark.catalog import JOBS, Job, get_job_description
from earnmark.config import load_settings
from earnmark.maintenance.journal import month_close_journal
from earnmark.operators.checks import PayoutBlocked
from earnmark.plans.feeds import with_loaded_sources
from earnmark.plans.monthly import payout_release_gate
from earnmark.session import build_session
from earnmark.settings import MissingRates, Month, Settings
from earnmark.sources.constraints import RepeatedKeys
from earnmark.sources.files import exists, literal_glob
from earnmark.sources.publishing import publish, recover_interrupted_publish
from earnmark.sources.rates import ARCHIVED_RATES, CLOSED_RATES, RateTable
from earnmark.sources.snapshots import UnfinishedTopUp
from earnmark.sources.store import Store

EXIT_BLOCKED = 1

# Callback that exits the program with a usage message.
ErrorHandler = Callable[[str], NoReturn]

_TYPE_PARSERS = {
    int: int,
    float: float,
    str | None: str,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Collection[Month]: lambda months: [
        Month.parse(month) for month in months.split(",")
    ],
}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_job_parameters(
    job: Job, assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse each value according to the type hint of the matching job parameter."""
    type_hints = get_type_hints(job)
    if unknown := [
        name for name, _ in assignments if type_hints.get(name) not in _TYPE_PARSERS
    ]:
        raise ValueError(f"{job.__name__} has no parameter {', '.join(unknown)}")
    return {name: _TYPE_PARSERS[type_hints[name]](text) for name, text in assignments}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earnmark", description="Monthly sales payouts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and its purpose")

    run = subparsers.add_parser(
        "run", help="run a job and print the first rows of its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--source", required=True, help="folder of input tables, or a snapshot"
    )
    run.add_argument(
        "--output", help="folder for reports, caches and state, unless configured"
    )
    run.add_argument("--config", help="TOML file of settings")
    run.add_argument("--month", metavar="YYYY-MM")
    run.add_argument("--strict", action="store_true", help="stop if any check fails")
    run.add_argument(
        "--loaded", action="store_true", help="read <output>/loaded, not the feeds"
    )
    run.add_argument(
        "--save", action="store_true", help="store the result in <output>/results"
    )
    repeatable = {"type": _assignment, "action": "append", "default": []}
    run.add_argument(
        "--rate", metavar="CODE=DOLLARS", help="give once per currency", **repeatable
    )
    run.add_argument(
        "--param", metavar="NAME=VALUE", help="a parameter of the job", **repeatable
    )

    show = subparsers.add_parser(
        "show", help="print the first rows of a stored Parquet table"
    )
    show.add_argument(
        "--key", nargs="+", default=(), help="needed if the table holds updates"
    )
    locate = subparsers.add_parser(
        "locate", help="print the folders in force of a table or export"
    )
    for command in (show, locate):
        command.add_argument(
            "table", help="such as <output>/reports/2026-02/standard_summary"
        )
    for command in (run, show):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def _settings(args: argparse.Namespace, spark: SparkSession | None) -> Settings:
    """Load settings, falling back to the stored exchange rates of a closed or archived month."""
    load = partial(
        load_settings,
        args.config,
        month=args.month,
        output=args.output,
        # Always run the release gate in strict mode, so schedulers see a blocked payout as a failure.
        strict=args.strict or JOBS[args.job] is payout_release_gate or None,
    )
    try:
        return load(rates=dict(args.rate) or None)
    except MissingRates as exc:
        if output := load(rates={}).output:
            for location in ((args.source, ARCHIVED_RATES), (output, CLOSED_RATES)):
                if (
                    rates := RateTable(spark or build_session(), *location)
                    .fixed()
                    .get(exc.month)
                ):
                    return load(rates=rates)
        raise


def _run(
    args: argparse.Namespace, on_error: ErrorHandler, spark: SparkSession | None
) -> None:
    job = JOBS[args.job]
    try:
        parameters, settings = _parse_job_parameters(job, args.param), _settings(
            args, spark
        )
    except (ValueError, TypeError, ArithmeticError, OSError) as exc:
        on_error(str(exc))
    if not settings.output:
        on_error("a run needs an output folder, from --output or the settings file")
    if job is month_close_journal and "until" not in parameters:
        on_error(
            "a close cannot be undone, so say how far to go with --param until=YYYY-MM-DD"
        )

    spark = spark or build_session()
    if args.loaded:
        settings = with_loaded_sources(settings, spark, args.source)
    result = job(spark, args.source, settings, **parameters)
    if args.save:
        store = Store(spark, settings.output)
        result = publish(result, store, "results", settings.month, args.job)
    result.show(args.rows, truncate=False)


def _inspect_table(
    args: argparse.Namespace, on_error: ErrorHandler, spark: SparkSession | None
) -> None:
    spark = spark or build_session()
    recover_interrupted_publish(spark, args.table)
    table = Store(spark, args.table).table(key=getattr(args, "key", ()))
    is_published = exists(spark, f"{table.path}/_SUCCESS")
    if not is_published and not table.exists():
        on_error(f"nothing is stored at {args.table}")
    if args.command == "locate":
        print(table.path if is_published else "\n".join(table.current_folders()))
    else:
        df = (
            spark.read.parquet(literal_glob(table.path))
            if is_published
            else table.read()
        )
        df.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command == "list":
            print(
                "\n".join(
                    f"{name:32}{get_job_description(job)}" for name, job in JOBS.items()
                )
            )
        elif args.command == "run":
            _run(args, parser.error, spark)
        else:
            _inspect_table(args, parser.error, spark)
    except (PayoutBlocked, RepeatedKeys, UnfinishedTopUp) as exc:
        print(f"earnmark: no report was written: {exc}", file=sys.stderr)
        return EXIT_BLOCKED
    return 0
