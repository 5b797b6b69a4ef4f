"""Command-line interface with one subcommand per job, exposing job parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence

from tallyhouse.catalog import Job, get_all_jobs
from tallyhouse.operators.integrity import IntegrityError
from tallyhouse.session import build_session
from tallyhouse.sources.stored import BatchConflictError
from tallyhouse.sources.tables import SchemaMismatchError
from tallyhouse.views import run_sql

_OPTION_TYPES = {"int": int, "float": float}


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, and save, explain or show its result."""
    options = vars(
        _build_parser(jobs or {**get_all_jobs(), "sql": run_sql}).parse_args(arguments)
    )
    job, save_to, explain = (
        options.pop(name) for name in ("job", "save_to", "explain")
    )
    try:
        result = job(build_session(), **options)
    except (
        BatchConflictError,
        FileNotFoundError,
        IntegrityError,
        SchemaMismatchError,
    ) as error:
        raise SystemExit(f"tallyhouse: {error}") from error
    if explain:
        result.explain("formatted")
    elif save_to:
        result.write.parquet(save_to)
    else:
        result.show()


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=main.__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "--save-to", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="print the result's plan"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
            continue
        if parameter.annotation == "bool":
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": _OPTION_TYPES.get(parameter.annotation, str)}
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = None if parameter.default is None else "default: %(default)s"
        subparser.add_argument(
            flag, default=parameter.default, help=help_text, **kwargs
        )
