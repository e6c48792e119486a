"""Job discovery and registry.

A job is a function ``run_<name>(spark, source_dir, ...)`` that returns a DataFrame. Jobs are
defined alongside the transforms they call and are discovered by that signature.
"""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "models",
    "ingest",
    "incremental",
    "streaming",
    "quality",
    "reports",
    "estimates",
    "network",
    "learning",
)

Job = Callable[..., DataFrame]


def _is_job(candidate: object) -> bool:
    return (
        inspect.isfunction(candidate)
        and candidate.__name__.startswith("run_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "source_dir"]
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    jobs = inspect.getmembers(module, _is_job)
    return {
        n.removeprefix("run_"): job
        for n, job in jobs
        if job.__module__ == module.__name__
    }


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for name in JOB_PACKAGES:
        package = import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module.name))
    return jobs


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
