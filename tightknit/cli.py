"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tightknit import jobs
from tightknit.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in ``module`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def get_all_jobs() -> Jobs:
    """Return all jobs in ``tightknit.jobs``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name != "inputs":
            jobs_by_name |= discover_jobs(
                importlib.import_module(f"{jobs.__name__}.{module_info.name}")
            )
    return dict(sorted(jobs_by_name.items()))


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tightknit", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or get_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table, not the screen",
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the job named in ``argv``. ``offered`` holds the available jobs and defaults to all graph jobs."""
    args = vars(build_parser(offered).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    result_df = job(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=(typing.get_args(param_type) or [param_type])[0],
            nargs="+" if typing.get_origin(param_type) is tuple else None,
            default=parameter.default,
            help="default: %(default)s",
        )
