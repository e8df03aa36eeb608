"""Command-line interface: `tallyhouse JOB DATA_DIR [options]`. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin

from tallyhouse.jobs import JOBS
from tallyhouse.labels import JobLabels, labelled
from tallyhouse.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job and either show its result or write it as Parquet."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    cores = options.pop("cores")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    spark = build_session(cores)
    with labelled(spark, JobLabels.of_operation(name)):
        result = jobs[name](spark, **options)
        if output:
            result.write.mode("errorifexists").parquet(output)
        else:
            result.show(truncate=60)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Keep warehouse tables and account for their cost.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores; leave out under spark-submit",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return `add_argument` kwargs for a parameter typed as a scalar, optional scalar or sequence of scalars."""
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    annotation = parameter.annotation
    if annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    [scalar_type] = [
        type_arg
        for type_arg in get_args(annotation) or [annotation]
        if type_arg is not NoneType
    ]
    kwargs["type"] = _PARSERS.get(scalar_type, scalar_type)
    return kwargs | {"nargs": "+"} if get_origin(annotation) is Sequence else kwargs
