"""Registry of runnable jobs by name, and their equivalent SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "claims.jobs",
    "admissions.jobs",
    "ratings.jobs",
    "social.jobs",
    "quality.jobs",
    "streaming.jobs",
    "recipes.tables",
    "recipes.filters",
    "recipes.joins",
    "recipes.aggregates",
    "recipes.windows",
    "recipes.expressions",
    "recipes.changes",
)


def get_all_jobs() -> dict[str, Job]:
    """Return all ``(spark, data_dir)`` job functions by name, e.g. ``claims.reserve_review``."""
    return {
        f"{module_path.partition('.')[0]}.{name}": job
        for module_path in _JOB_MODULES
        for name, job in get_module_jobs(
            import_module(f"tallyhouse.{module_path}")
        ).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module."""
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB SQL for a job's default result, or None for models, estimates and imports.

    The query is stored next to the job as ``sql/<function name>.sql`` and references the input
    tables by name.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
