"""CLI entry point. Run `python -m touchline JOB DATA_DIR [options]`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from touchline.queries import (
    backtests,
    crawl,
    files,
    flows,
    market,
    names,
    players,
    prices,
    scouting,
    statistics,
    streams,
)
from touchline.session import build_session
from touchline.sources.tables import Inputs

JOB_MODULES = (
    crawl,
    files,
    statistics,
    names,
    market,
    players,
    prices,
    scouting,
    backtests,
    flows,
    streams,
)


def discover_jobs(areas: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in areas
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(areas: Sequence[ModuleType] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each of the job's optional parameters."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(areas).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its start",
        )
        subparser.add_argument(
            "--input",
            metavar="TABLE=PATH",
            action="append",
            default=[],
            help="take a table from an earlier job",
        )
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                **_argparse_options(hints[parameter.name]),
            )
    return parser


def _argparse_options(hint: type) -> dict:
    """Return the `add_argument` options for a type hint such as `float`, `str | None` or `list[int] | None`."""
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(hint) in (list, Sequence):
        return {"type": typing.get_args(hint)[0], "nargs": "+"}
    return (
        _argparse_options(typing.get_args(hint)[0])
        if typing.get_args(hint)
        else {"type": hint}
    )


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = JOB_MODULES
) -> None:
    arguments = vars(build_parser(areas).parse_args(argv))
    job = discover_jobs(areas)[arguments.pop("job")]
    output_path = arguments.pop("save")
    if input_paths := dict(spec.split("=", 1) for spec in arguments.pop("input")):
        arguments["data_dir"] = Inputs(arguments["data_dir"], **input_paths)
    result = job(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
