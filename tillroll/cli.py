"""Command line: run one job, then print its result or write it as Parquet."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll import plans


def _get_required_params(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]


def discover_jobs(module: types.ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions that require exactly ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if _get_required_params(function) == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in `tillroll.plans`, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "tillroll.plans.")
    )
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def _coerce_value(value, hint):
    """Coerce a JSON value to the type declared by a job parameter."""
    candidate_types = (
        typing.get_args(hint) if isinstance(hint, types.UnionType) else (hint,)
    )
    for candidate in candidate_types:
        if candidate in (date, datetime) and isinstance(value, str):
            return candidate.fromisoformat(value)
        if dataclasses.is_dataclass(candidate) and isinstance(value, dict):
            hints = typing.get_type_hints(candidate)
            return candidate(
                **{
                    name: _coerce_value(item, hints.get(name))
                    for name, item in value.items()
                }
            )
        if typing.get_origin(candidate) is Sequence and isinstance(value, list):
            return [
                _coerce_value(item, typing.get_args(candidate)[0]) for item in value
            ]
    return str(value) if str in candidate_types and value is not None else value


def parse_job_options(job: Callable, raw_options: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into kwargs for ``job``. Values are read as JSON, falling back to plain text."""
    hints = typing.get_type_hints(job)
    valid_names = list(inspect.signature(job).parameters)[2:]
    options = {}
    for raw_option in raw_options:
        name, _, raw_value = raw_option.partition("=")
        if name not in valid_names:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; its options are {valid_names}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        options[name] = _coerce_value(value, hints[name])
    return options


def main(
    argv: Sequence[str] | None = None,
    available: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    available = available or get_all_jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(available.items()):
        doc = inspect.getdoc(job)
        options = list(inspect.signature(job).parameters)[2:]
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "options",
            nargs="*",
            metavar="name=value",
            help=", ".join(options) or "none",
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to print when there is no output folder",
        )
    args = parser.parse_args(argv)
    try:
        options = parse_job_options(available[args.job], args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    result_df = available[args.job](spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
