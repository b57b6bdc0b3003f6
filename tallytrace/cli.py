"""Command-line interface."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallytrace.jobs import catalog as jobs
from tallytrace.jobs import daily, data_folder, folder_catalog
from tallytrace.plans import catalog as reports
from tallytrace.plans.pairs import FIRST_TURN_DAY, SECOND_TURN_RULE, FastVoteRule
from tallytrace.session import build_session
from tallytrace.sinks.tables import write_table
from tallytrace.storage import clearing_scratch
from tallytrace.streaming import catalog as streams
from tallytrace.streaming.job import StreamJob
from tallytrace.vocabulary import JOB_NAMES, STATES

# Maps each parameter that a report, job or stream may accept to the CLI flags that set it.
_PARAMETER_FLAGS = {
    "rule": {
        "--since": dict(
            type=date.fromisoformat,
            default=SECOND_TURN_RULE.since,
            help="first day that counts (%(default)s)",
        ),
        "--max-gap-sec": dict(
            type=int,
            default=SECOND_TURN_RULE.max_gap_sec,
            help="longest fast gap (%(default)s)",
        ),
        "--min-count": dict(
            type=int,
            default=SECOND_TURN_RULE.min_count,
            help="pairs that make a finding (%(default)s)",
        ),
    },
    "first_turn_since": {
        "--first-turn-since": dict(
            type=date.fromisoformat,
            default=FIRST_TURN_DAY,
            help="for turn 1 (%(default)s)",
        ),
    },
    "run_id": {
        "--run-id": dict(
            type=int,
            help="by default a stopped run resumes, or else the next one begins",
        )
    },
    "seven_zip": {
        "--seven-zip": dict(
            action="store_true", help="also read machine archives in 7z"
        )
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallytrace").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)


def _daily(options: Namespace) -> None:
    """Run the log job or the registry job on the downloads for one turn and date."""
    try:
        request = daily.Request(
            options.job, options.run_id, options.turn_date, options.states
        )
    except ValueError as error:
        raise SystemExit(f"error: {error}") from error
    summary = daily.run(
        _create_session(options),
        request,
        options.input,
        options.output,
        **_get_function_kwargs(daily.run, options),
    )
    print(json.dumps(summary._asdict()))


@clearing_scratch()
def _load(options: Namespace) -> None:
    """Load new downloads into the tables of a data folder."""
    load_fn = (
        data_folder.load_logs if options.job == "logs" else data_folder.load_registry
    )
    load_fn(
        daily.read_downloads(_create_session(options), options.input, options.job),
        options.data,
        options.run_id,
    )


@clearing_scratch()
def _report(options: Namespace) -> None:
    """Run a report on a data folder and show or write the result."""
    report_df = options.function(
        _create_session(options),
        options.data,
        **_get_function_kwargs(options.function, options),
    )
    if options.output is None:
        report_df.show(truncate=60)
    else:
        write_result = write_table(
            report_df, options.output, file_format=options.format, compact=False
        )
        print(f"wrote {write_result.rows} rows to {options.output}")


def _job(options: Namespace) -> None:
    """Run a batch job on a data folder."""
    _call_catalog_function(options).show(truncate=60)


def _folder(options: Namespace) -> None:
    """Run a batch job on a folder of unpacked logs, machine archives or extracts."""
    _call_catalog_function(options).show(truncate=60)


def _stream(options: Namespace) -> None:
    """Run a streaming job that updates its output with newly landed data in a data folder."""
    job = _call_catalog_function(options)
    if options.every is None:
        job.catch_up().show(truncate=60)
    else:
        job.start(options.every).awaitTermination()


def _call_catalog_function(options: Namespace) -> DataFrame | StreamJob:
    return options.function(
        _create_session(options),
        options.data,
        options.output,
        **_get_function_kwargs(options.function, options),
    )


def _add_parameter_flags(parser: ArgumentParser, function: Callable) -> None:
    for parameter in inspect.signature(function).parameters:
        for flag, settings in _PARAMETER_FLAGS.get(parameter, {}).items():
            parser.add_argument(flag, **settings)


def _get_function_kwargs(function: Callable, options: Namespace) -> dict[str, object]:
    """Build the function's keyword arguments from the flags added by ``_add_parameter_flags``."""

    def resolve_value(parameter: str) -> object:
        if parameter == "rule":
            return FastVoteRule(options.since, options.max_gap_sec, options.min_count)
        return getattr(options, parameter)

    return {
        parameter: resolve_value(parameter)
        for parameter in inspect.signature(function).parameters
        if parameter in _PARAMETER_FLAGS
    }


def _create_session(options: Namespace) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallytrace", description="Jobs and reports over voting-machine logs."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    daily_parser = add_command("daily", _daily)
    load_parser = add_command("load", _load)
    for command_parser in (daily_parser, load_parser):
        command_parser.add_argument("job", choices=JOB_NAMES)
        command_parser.add_argument(
            "--input",
            required=True,
            help="folder of zip files, or with the archive tables",
        )
    load_parser.add_argument("--data", required=True, help="data folder to add to")
    _add_parameter_flags(load_parser, data_folder.load_logs)
    daily_parser.add_argument(
        "--run-id", type=int, required=True, help="repeat a number to resume that run"
    )
    daily_parser.add_argument("--output", required=True)
    daily_parser.add_argument("--turn-date", required=True, metavar="TURN_DDMMYYYYHHMM")
    daily_parser.add_argument(
        "--states", nargs="+", default=STATES, metavar="STATE", help="default: all"
    )
    _add_parameter_flags(daily_parser, daily.run)

    for report_parser in _entries(add_command("report", _report), reports):
        report_parser.add_argument(
            "--output",
            help="new folder to write to; without it the first rows are shown",
        )
        report_parser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    for job_parser in _entries(add_command("job", _job), jobs):
        job_parser.add_argument("--output", required=True)
    for job_parser in _entries(
        add_command("folder", _folder), folder_catalog, source="--input"
    ):
        job_parser.add_argument("--output", required=True)
    for stream_parser in _entries(add_command("stream", _stream), streams):
        stream_parser.add_argument("--output", required=True)
        stream_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, for example with '1 minute'",
        )
    return parser


def _entries(
    parent: ArgumentParser, catalog: ModuleType, source: str = "--data"
) -> Iterator[ArgumentParser]:
    """Add and yield a subparser for each catalog function, using its docstring as the help text."""
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    for name, function in get_catalog_functions(catalog).items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument(
            source,
            dest="data",
            required=True,
            metavar="FOLDER",
            help="folder to read from",
        )
        _add_parameter_flags(subparser, function)
        subparser.set_defaults(function=function)
        yield subparser


def get_catalog_functions(catalog: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a catalog module, in definition order."""
    return {
        name: function
        for name, function in vars(catalog).items()
        if inspect.isfunction(function)
        and function.__module__ == catalog.__name__
        and not name.startswith("_")
    }
