"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from backshop.monitoring.alerts import AlertRule
from backshop.plans.session import build_session
from backshop.registry import AREAS, Job, find_jobs
from backshop.sources.outputs import Output
from backshop.streaming.runner import TriggerConfig

_OPTION_HELP = {
    "output_dir": "folder for the job's tables (default: a scratch folder under spark.checkpoint.dir)",
    "checkpoint_dir": "folder for the stream's position (default: _checkpoint in the output folder)",
    "rules": "JSON file with a list of alert rules",
}


def main(argv: Sequence[str] | None = None, areas: tuple[str, ...] = AREAS) -> None:
    """Run a job and either show its result or write it to a new Parquet directory."""
    options = vars(build_parser(areas).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    export_dir = options.pop("export_dir", None)
    if export_dir and not options["output_dir"]:
        raise SystemExit("--export-dir needs an --output-dir")
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("files_per_batch")
        )
    result = job(build_session(), **options)
    if export_dir:
        Output(result.sparkSession, options["output_dir"]).export(export_dir)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=60)


def build_parser(areas: tuple[str, ...] = AREAS) -> argparse.ArgumentParser:
    """Build the argument parser for the jobs in `areas`, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="backshop", description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(areas=areas).items():
        docstring = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: instant,
        Sequence[AlertRule]: rules_file,
    }
    subparser.set_defaults(job=job)
    subparser.add_argument("input_dir", help="folder with the input tables")
    subparser.add_argument(
        "--result-dir",
        help="new folder for the rows that the job returns (default: show some)",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.annotation is TriggerConfig:
            subparser.add_argument(
                "--interval",
                help="keep running, with a batch this often, as in '30 seconds'",
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="cut a backlog into batches of this many files",
            )
            subparser.add_argument(
                "--export-dir",
                help="new folder to write the output folder's tables to, whole",
            )
        elif parameter.annotation is bool:
            subparser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
        elif parameter.annotation != DataFrame | None:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converters.get(parameter.annotation, str),
                default=parameter.default,
                help=_OPTION_HELP.get(name, "default: %(default)s"),
            )


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def rules_file(path: str) -> list[AlertRule]:
    """Load alert rules from a JSON file containing a list of objects with `AlertRule` fields."""
    try:
        return [
            AlertRule(**rule)
            for rule in json.loads(Path(path).read_text(encoding="utf-8"))
        ]
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
