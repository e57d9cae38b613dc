"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from riskloom import plans
from riskloom.clock import utc_now
from riskloom.config import load_settings
from riskloom.session import build_session
from riskloom.sources.schemas import PERSONAL

MAX_DISPLAY_ROWS = 20


def discover_jobs(packages: Sequence[str] = ()) -> dict[str, Callable]:
    """Return the public functions in each package's ``jobs`` module, keyed by name.

    Defaults to the ``riskloom.plans`` subpackages and ``riskloom.streaming``.
    """
    plan_packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__, "riskloom.plans.")
    ]
    packages = packages or (*plan_packages, "riskloom.streaming")
    modules = [import_module(f"{package}.jobs") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(packages: Sequence[str] = ()) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("riskloom", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(packages).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
        if job.__annotations__["return"] is not StreamingQuery:
            subparser.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
        subparser.set_defaults(job=job, output=None)
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = ()) -> None:
    arguments = vars(build_parser(packages).parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    result = job(build_session(f"riskloom {job.__name__}"), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output:
        result.write.parquet(output)
    else:
        pii_columns = [
            field.name for field in result.schema if PERSONAL in field.metadata
        ]
        result.drop(*pii_columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    annotation = parameter.annotation
    default = parameter.default
    if parameter.name == "as_of":
        return {
            "type": _utc_time,
            "default": utc_now(),
            "help": "an ISO 8601 time (default: now)",
        }
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": default}

    # For ``Sequence[X]`` and ``X | None``, parse values as the inner type X.
    value_type = (*get_args(annotation), annotation)[0]
    options = {"type": date.fromisoformat if value_type is date else value_type}
    if dataclasses.is_dataclass(value_type):
        help_text = (
            f"a TOML file with fields of {value_type.__module__}.{value_type.__name__}"
        )
        options = {"type": partial(_settings_file, value_type), "help": help_text}
    if get_origin(annotation) is Sequence:
        options["nargs"] = "+"
    # Without an explicit warehouse directory, tables would be inaccessible after the command exits.
    if default is parameter.empty or parameter.name == "warehouse_dir":
        return options | {"required": True}
    return {"default": default, "help": "default: %(default)s"} | options


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _settings_file(settings_class: type, path: str) -> object:
    try:
        return load_settings(settings_class, path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
