"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from txrisk import catalog
from txrisk.session import build_session
from txrisk.sources.folders import temporary_work
from txrisk.sources.tables import overwrite_table

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_PATH_SUFFIXES = ("_path", "_dir", "save_to")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Transaction risk jobs on Spark."
    )
    dispatch(
        parser,
        argv,
        catalog.path_jobs() | catalog.standard_jobs(),
        catalog.stream_jobs(),
    )


def dispatch(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    batch_jobs: Mapping[str, Callable],
    stream_jobs: Mapping[str, Callable],
) -> None:
    """Register a subcommand for each job, parse the arguments and run the selected job."""
    _add_commands(parser, batch_jobs, stream_jobs)
    options = vars(parser.parse_args(argv))
    paths = [
        value.rstrip("/")
        for key, value in options.items()
        if key.endswith(_PATH_SUFFIXES) and value
    ]
    if len(set(paths)) < len(paths):
        parser.error(
            "two options name the same path, so one table would overwrite another"
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    options.pop("runner")(SparkSession.getActiveSession() or build_session(), **options)


def _run_batch(
    spark: SparkSession, job: Callable, save_to: str | None, **arguments
) -> None:
    with temporary_work(spark):
        result = job(spark, **arguments)
        (overwrite_table(result, save_to) if save_to else result).show(truncate=40)


def _run_stream(
    spark: SparkSession,
    job: Callable,
    once: bool,
    every: str,
    max_batch_bytes: int,
    heartbeat: datetime | None,
    close: bool,
    **arguments,
) -> None:
    stream_job = job(spark, **arguments)
    if heartbeat:
        stream_job.heartbeat(heartbeat)
    if close:
        stream_job.close()
    if once or close:
        stream_job.catch_up(max_batch_bytes=max_batch_bytes)
    elif not heartbeat:
        stream_job.start(
            max_batch_bytes=max_batch_bytes, processingTime=every
        ).awaitTermination()


def _add_commands(
    parser: argparse.ArgumentParser,
    batch_jobs: Mapping[str, Callable],
    stream_jobs: Mapping[str, Callable],
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in batch_jobs.items():
        command = _add_command(subparsers, name, job, _run_batch)
        command.add_argument("--save-to", help="also write the result here, as Parquet")
    for name, job in stream_jobs.items():
        name_suffix = re.sub("(?=[A-Z])", "_", name).lower()
        command = _add_command(subparsers, f"live{name_suffix}", job, _run_stream)
        command.add_argument("--once", action="store_true", help="catch up, then stop")
        command.add_argument(
            "--every", default="1 minute", help="the time between batches"
        )
        command.add_argument(
            "--max-batch-bytes", type=int, default=0, help="split up a backlog"
        )
        command.add_argument(
            "--close", action="store_true", help="end the feeds and catch up"
        )
        command.add_argument(
            "--heartbeat",
            type=datetime.fromisoformat,
            help="declare the feeds complete up to this UTC time; runs the job only with --once",
        )


def _add_command(
    subparsers, name: str, job: Callable, runner: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        name.replace("_", "-"), help=summary, description=description
    )
    command.set_defaults(job=job, runner=runner)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        convert = _CONVERTERS.get(parameter.annotation, parameter.annotation)
        if parameter.annotation is bool:
            command.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            command.add_argument(option, type=convert, required=True)
        else:
            default = parameter.default
            command.add_argument(
                option, type=convert, default=default, help=f"default: {default}"
            )
    return command
