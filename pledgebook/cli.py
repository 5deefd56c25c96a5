"""Command-line interface: one subcommand per query or routine, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from pledgebook import routines
from pledgebook.config import Policy, Settings
from pledgebook.errors import ConfigError, PledgebookError
from pledgebook.operators.registry import SearchCriteria
from pledgebook.plans.runs import log
from pledgebook.queries import Query, get_all_queries, get_public_functions
from pledgebook.session import build_session
from pledgebook.sources.files import HadoopFileSystem
from pledgebook.sources.scratch import scratch_scope


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if no time zone is given."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def search(text: str) -> SearchCriteria:
    """Parse registry search criteria from a JSON object."""
    return SearchCriteria(**json.loads(text, parse_float=Decimal))


# argparse options for job-specific parameters, keyed by type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int, "metavar": "N"},
    "date": {"type": date.fromisoformat, "metavar": "DATE"},
    "Sequence[int]": {"type": int, "nargs": "*", "metavar": "N"},
    "Sequence[Search]": {"type": search, "nargs": "+", "metavar": "JSON"},
}


def _get_job_parameters(job: Query) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session, data directory and settings."""
    return list(inspect.signature(job).parameters.values())[3:]


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--data",
        required=True,
        metavar="DIR",
        help="folder of <table>.parquet; only read",
    )
    add(
        "--warehouse",
        metavar="DIR",
        help="where jobs keep their tables; default: not kept",
    )
    add(
        "--landing",
        metavar="DIR",
        help="folder with agent/, inbox/, probe/ and config/",
    )
    add(
        "--run-time",
        type=utc_time,
        metavar="TIME",
        help="ISO date or time; default: now",
    )
    add("--policy", metavar="FILE", help="JSON file that overrides thresholds")
    add("--every", metavar="INTERVAL", help="keep a stream running, such as '1 minute'")
    add(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="most files in a stream's micro-batch",
    )
    add(
        "--output",
        metavar="DIR",
        help="write the whole result to this new Parquet folder",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print without --output",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pledgebook", description="Jobs for a book of vehicle loans."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    common_parser = _build_common_parser()
    for name, job in {**get_public_functions(routines), **get_all_queries()}.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_ARGPARSE_KWARGS_BY_TYPE[
                    parameter.annotation.removesuffix(" | None")
                ],
            )
    return parser


def _run_job(args: argparse.Namespace) -> None:
    settings = Settings(
        run_time=args.run_time or datetime.now(timezone.utc),
        policy=Policy.from_file(args.policy) if args.policy else Policy(),
        warehouse_dir=args.warehouse,
        landing_dir=args.landing,
        stream_interval=args.every,
        files_per_batch=args.files_per_batch,
    )
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    spark = SparkSession.getActiveSession() or build_session()
    if args.output and HadoopFileSystem(spark).exists(args.output):
        raise ConfigError(f"the output folder {args.output} exists already")
    with scratch_scope(spark):
        result = args.job(spark, args.data, settings, **job_kwargs)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on a :class:`PledgebookError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_job(args)
    except PledgebookError as exc:
        log.error("%s", exc, exc_info=exc.__cause__)
        return 1
    return 0
