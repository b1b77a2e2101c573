"""Command-line interface for running a job by name."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from protonflow import plans
from protonflow.config import Analysis
from protonflow.session import build_session
from protonflow.sources.files import FORMAT_OPTIONS, save

Job = Callable[..., DataFrame]

_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "does not exist",
    "PATH_ALREADY_EXISTS": "exists already; results are only written to new folders",
}


def find_jobs() -> dict[str, Job]:
    """Return the public functions in ``protonflow.plans`` that take ``spark``, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, value in vars(importlib.import_module(module.name)).items():
            is_local_func = (
                inspect.isfunction(value) and value.__module__ == module.name
            )
            if (
                is_local_func
                and name[0] != "_"
                and "spark" in inspect.signature(value).parameters
            ):
                jobs[name] = value
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, kwargs = jobs[args.job], dict(args.option)
    try:
        if args.settings:
            kwargs["analysis"] = Analysis.from_dict(
                json.loads(args.settings.read_text())
            )
        if args.output:
            kwargs["output"] = args.output
        inspect.signature(job).bind(None, args.input, **kwargs)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")

    try:
        result = job(build_session(args.master), args.input, **kwargs)
        if args.save:
            result = save(result, args.save, args.format)
    except ValueError as error:
        parser.exit(1, f"{args.job}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        path = next(iter(error.getMessageParameters().values()))
        parser.exit(
            1, f"{args.job}: {path} {_PATH_ERROR_MESSAGES[error.getCondition()]}\n"
        )
    result.show(args.show, truncate=False)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="protonflow",
        description="Run one job and show the first rows of its result.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "input", help="the data folder, or the files for a job that takes its own"
    )
    parser.add_argument(
        "--settings", type=Path, help="a JSON file with analysis settings"
    )
    parser.add_argument("--output", help="the folder for what the job itself stores")
    parser.add_argument(
        "--option",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another keyword of the job, such as seed=7",
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    parser.add_argument(
        "--format", choices=FORMAT_OPTIONS, default="parquet", help="for --save"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
