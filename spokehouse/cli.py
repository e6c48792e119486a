"""Command-line interface with one subcommand per job, plus warehouse maintenance commands."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, is_dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.jobs import Job, all_jobs, summary
from spokehouse.plans.build import register_temp_views
from spokehouse.session import create_session
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.feed import CATCH_UP, TriggerConfig
from spokehouse.streaming.operations import BIKE_CHANGES_TABLE, create_live_bikes_view

_PARSERS = {date: date.fromisoformat, int: int, float: float}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and source directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, now: datetime
) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.name == "target":
        parser.add_argument(flag, help="folder of the warehouse")
    elif param.annotation is TriggerConfig:
        parser.add_argument(
            "--files-per-batch", type=int, default=CATCH_UP.files_per_batch
        )
        parser.add_argument(
            "--interval", help="such as '5 minutes', to run until stopped"
        )
    elif param.annotation is datetime:
        parser.add_argument(
            flag, type=datetime.fromisoformat, default=now, help="default: now"
        )
    elif param.annotation == Sequence[str]:
        parser.add_argument(
            flag, nargs="*", default=param.default, help="default: %(default)s"
        )
    elif is_dataclass(param.annotation):
        for field in inspect.signature(param.annotation).parameters.values():
            _add_option(parser, field, now)
    elif param.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parse = _PARSERS.get(param.annotation, str)
        parser.add_argument(
            flag, type=parse, default=param.default, help="default: %(default)s"
        )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=40)


def _value(param: inspect.Parameter, arguments: argparse.Namespace) -> object:
    if is_dataclass(param.annotation):
        return param.annotation(
            *(getattr(arguments, name) for name in asdict(param.default))
        )
    return getattr(arguments, param.name)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = arguments.job
    kwargs = {
        param.name: _value(param, arguments) for param in _get_job_parameters(job)
    }
    _write_or_show(job(spark, arguments.source, **kwargs), arguments)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.target)
    register_temp_views(warehouse, datetime.now(UTC))
    if warehouse.table(BIKE_CHANGES_TABLE).exists():
        create_live_bikes_view(warehouse.table(BIKE_CHANGES_TABLE).read())
    _write_or_show(spark.sql(arguments.query), arguments)


def _list_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.target)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.target)
    for name in warehouse.table_names():
        warehouse.table(name).compact(arguments.max_folders)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs, or for all warehouse commands by default.

    Each job's options are derived from its function signature.
    """
    parser = argparse.ArgumentParser(prog="spokehouse")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    now = datetime.now(UTC)
    for name, job in (jobs or all_jobs()).items():
        help_text = summary(job).replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=help_text, description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        for param in _get_job_parameters(job):
            _add_option(job_parser, param, now)
        _add_output_options(job_parser)
        job_parser.set_defaults(action=_run_job, job=job)
    if jobs:
        return parser

    sql = subparsers.add_parser(
        "sql", help="Query the tables and views of a warehouse by name."
    )
    sql.add_argument("query")
    sql.add_argument("--target", required=True, help="folder of the warehouse")
    _add_output_options(sql)
    sql.set_defaults(action=_run_sql)

    unused = subparsers.add_parser(
        "unused", help="List the data folders that no table needs now."
    )
    unused.add_argument("--target", required=True, help="folder of the warehouse")
    unused.set_defaults(action=_list_unused_folders)

    compact = subparsers.add_parser(
        "compact", help="Join the pieces that appends have left."
    )
    compact.add_argument("--target", required=True, help="folder of the warehouse")
    compact.add_argument(
        "--max-folders", type=int, default=10, help="pieces a partition may keep"
    )
    compact.set_defaults(action=_compact)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected command."""
    arguments = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.action(create_session(arguments.master), arguments)
