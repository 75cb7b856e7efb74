"""Command-line interface: ``duebook <job> --source <folder> --output <folder>``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import JOBS
from duebook.plans.weekly.snapshot import extract_views
from duebook.session import build_session
from duebook.settings import Settings
from duebook.sinks.attempts import DatePartitionedOutput, replace_table
from duebook.sinks.folders import Folder
from duebook.sinks.tables import StaleTablesError
from duebook.sources.jdbc import Database
from duebook.sources.schemas import SourceError
from duebook.sources.views import Views
from duebook.streaming.feeds import Feed

MAX_DISPLAY_ROWS = 20

# Parameters shared across jobs. Every other job parameter is exposed as its own CLI option.
_SHARED_PARAMETERS = {"spark", "source", "database", "settings", "output", "feed"}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        overrides = {
            field.name: options[field.name]
            for field in fields(Settings)
            if field.name in options
        }
        now = datetime.now().replace(microsecond=0)
        settings = Settings(**{"as_of": now, **overrides})
        if "follow_weeks" not in overrides:
            options.setdefault("until", max(now, settings.as_of))
        spark = build_session()
        result_df = _run_job(spark, JOBS[options["job"]], settings, options)
        if options["output"]:
            sink = DatePartitionedOutput(
                Folder.at(spark, options["output"]) / "results" / options["job"],
                "run_date",
            )
            result_df = replace_table(sink.on(settings.run_date).folder, result_df)
    except (SourceError, StaleTablesError, ValueError) as error:
        print(f"duebook: {error}", file=sys.stderr)
        return 1
    result_df.show(MAX_DISPLAY_ROWS)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Receivables and staffing jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    source_group = parser.add_mutually_exclusive_group(required=True)
    if "source" in parameters:
        source_group.add_argument(
            "--source", metavar="FOLDER", help="a folder that holds <view>.parquet"
        )
        source_group.add_argument(
            "--catalog",
            metavar="NAMESPACE",
            help="a catalog namespace that holds the views",
        )
    source_group.add_argument(
        "--database",
        metavar="FILE",
        type=_database,
        help="a JSON file with a JDBC url and options",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where to store results; without it, they are only shown",
    )
    if "feed" in parameters:
        parser.add_argument(
            "--feed",
            metavar="FOLDER",
            help="where rows arrive; without it, the view is replayed",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="the most files of the feed in a batch",
        )
        parser.add_argument(
            "--interval",
            help='keep following the feed, looking this often, such as "5 minutes"',
        )
    for name, parameter in parameters.items():
        if name not in _SHARED_PARAMETERS:
            required = parameter.default is parameter.empty
            parser.add_argument(
                _format_flag(name),
                required=required,
                **_get_argument_kwargs(parameter.annotation),
            )
    settings_group = parser.add_argument_group(
        "settings", "--as-of and --until default to now. See duebook.Settings."
    )
    for field in fields(Settings):
        settings_group.add_argument(
            _format_flag(field.name), **_get_argument_kwargs(field.type)
        )


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_argument_kwargs(annotation: type) -> dict:
    """Return argparse kwargs for type ``T``, ``T | None`` or ``tuple[T, ...]``. Omitted options keep their defaults."""
    item_type = (get_args(annotation) or (annotation,))[0]
    return {
        "type": _PARSERS.get(item_type, item_type),
        "nargs": "*" if get_origin(annotation) is tuple else None,
        "metavar": item_type.__name__.upper(),
        "default": argparse.SUPPRESS,
    }


def _database(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords out of process lists and shell history."""
    try:
        return Database(**json.loads(Path(path).read_text("utf-8")))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    settings: Settings,
    options: dict,
) -> DataFrame:
    parameters = inspect.signature(job).parameters
    job_kwargs = {**options, "spark": spark, "settings": settings}
    if options.get("catalog"):
        job_kwargs["source"] = Views.from_catalog(spark, options["catalog"])
    elif options["database"] and "source" in parameters:
        job_kwargs["source"] = extract_views(
            spark, options["database"], settings, options["output"]
        )
    if options.get("feed"):
        job_kwargs["feed"] = Feed(
            options["feed"], options["files_per_batch"], options["interval"]
        )
    return job(**{name: job_kwargs[name] for name in parameters if name in job_kwargs})
