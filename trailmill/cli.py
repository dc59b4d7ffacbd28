"""Command-line interface that exposes each function in `trailmill.jobs` as a subcommand with matching arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trailmill.jobs import (
    geography,
    learning,
    live,
    loading,
    movement,
    questions,
    social,
    upkeep,
)
from trailmill.session import start_session

JOB_MODULES = (loading, questions, upkeep, movement, geography, social, live, learning)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trailmill", description="Load, audit and analyse GPS trajectories."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            arg_type = (
                parameter.annotation if parameter.annotation in (int, float) else str
            )
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="how many rows to print instead",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, output_path, n_rows = (args.pop(name) for name in ("job", "save", "show"))
    result_df = job(start_session(f"trailmill {job.__name__}"), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)
