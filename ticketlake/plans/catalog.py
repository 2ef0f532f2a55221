"""Discovery of jobs and the DuckDB reference queries that define their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from ticketlake import plans

_VIEWS_DIR = "views"


def list_subjects() -> list[str]:
    """List the subject packages that group the jobs."""
    return [
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    ]


def get_subject_jobs(subject: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a subject's jobs, keyed by name."""
    module = importlib.import_module(f"{plans.__name__}.{subject}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for subject in list_subjects()
        for name, job in get_subject_jobs(subject).items()
    }


def get_expected_sql(job_name: str) -> str | None:
    """Return a job's reference SQL as one statement over the input tables, or None if it has none.

    Nondeterministic columns, such as wall-clock timestamps, are omitted.
    """
    for subject in list_subjects():
        if sql := _load_sql_statements(subject).get(job_name):
            return with_views(sql)
    return None


def with_views(sql: str) -> str:
    """Prepend a CTE for each view in ``views/`` that the statement references."""
    ctes = [
        f"{name} AS (\n{with_views(view_sql)})"
        for name, view_sql in _load_sql_statements(_VIEWS_DIR).items()
        if re.search(rf"\b{name}\b", sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql


def _load_sql_statements(directory: str) -> dict[str, str]:
    files = sorted(
        (resources.files(plans) / directory).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
