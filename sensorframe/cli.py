"""Command-line interface: ``python -m sensorframe JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from sensorframe.plans.registry import Job, discover_jobs
from sensorframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, master, output_path = (
        options.pop(name) for name in ("job", "master", "save_to")
    )
    result_df = job(build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one argument per job parameter."""
    parser = argparse.ArgumentParser(
        prog="sensorframe", description="Run a sensor data job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--save-to", help="a new Parquet folder for the result")
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        nargs = "+" if get_origin(parameter.annotation) is Sequence else None
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type, nargs=nargs)
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is False:
            parser.add_argument(option, action="store_true")
            continue
        parser.add_argument(
            option,
            type=_parse_timestamp if arg_type is datetime else arg_type,
            nargs=nargs,
            default=(
                "now" if isinstance(parameter.default, datetime) else parameter.default
            ),
            help="default: %(default)s",
        )


def _parse_timestamp(text: str) -> datetime:
    """Parse ``now`` or an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
