"""Discovery of jobs and their reference SQL queries."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame

JOB_MODULES = (
    "arpent.plans.crops",
    "arpent.plans.cover",
    "arpent.plans.zones",
    "arpent.plans.dictionary",
    "arpent.plans.outlines",
    "arpent.plans.spatial",
    "arpent.plans.published",
    "arpent.plans.exports",
    "arpent.plans.ingest",
    "arpent.plans.models",
    "arpent.streaming",
)


def jobs(topics: Sequence[str] = JOB_MODULES) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function defined in a topic's `jobs` module."""
    modules = [import_module(f"{topic}.jobs") for topic in topics]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the equivalent DuckDB query stored in the job's package, or None if there is none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def get_sql_by_job() -> dict[str, str]:
    """Return the reference SQL by job name, omitting jobs that have none."""
    return {name: sql for name, job in jobs().items() if (sql := get_job_sql(job))}
