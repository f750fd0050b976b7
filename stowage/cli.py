"""Run a built-in job from the command line."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from stowage import plans
from stowage.session import build_session
from stowage.sources.parquet import LARGE_VALUE_OPTIONS


def discover_jobs(package: ModuleType = plans) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``package`` with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(package.__path__):
        module = importlib.import_module(f"{package.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                has_job_params
                and signature.return_annotation is DataFrame
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def build_parser(package: ModuleType = plans) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="stowage", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(package).items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--output",
            help="write the whole result to this new folder instead of showing its start",
        )
        command.add_argument(
            "--master", help="the Spark master, unless the Spark installation names it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            param_type = parameter.annotation
            option_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if param_type is bool
                else {"type": param_type}
            )
            command.add_argument(
                option, default=parameter.default, help="(%(default)s)", **option_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None, package: ModuleType = plans) -> None:
    options = vars(build_parser(package).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    master = options.pop("master")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = job(build_session(master, spark_conf), **options)
    if output:
        result.write.options(**LARGE_VALUE_OPTIONS).parquet(output)
    else:
        result.show()
