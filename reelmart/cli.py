"""Run a job on a directory of source tables."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from reelmart import access, desk, models, quality, reports, streaming, warehouse
from reelmart.errors import ReelmartError
from reelmart.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (warehouse, desk, reports, quality, access, streaming, models)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_dir, num_rows = (
        options.pop(name) for name in ("job", "master", "output", "show")
    )
    try:
        result = jobs[job_name](build_session(master), **options)
    except ReelmartError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=40)
    return 0


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit, or local"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(annotation) is Sequence:
        return {**kwargs, "nargs": "*"}
    return {
        **kwargs,
        "type": int if int in (annotation, *get_args(annotation)) else str,
    }
