"""Registry that maps CLI command names to job functions."""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from macroloom.plans import (
    audits,
    currency,
    dashboard,
    etl,
    extracts,
    incremental,
    loading,
    models,
    patterns,
    recovery,
    retrieval,
    series,
    sketches,
    wages,
)
from macroloom.streaming import feeds, revisions

_JOB_ARGUMENTS = ["spark", "data_dir"]
_MODULES = (
    *(extracts, etl, incremental, recovery, loading, audits, dashboard, retrieval),
    *(currency, series, wages, sketches, patterns, models, feeds, revisions),
)


def _discover_jobs(module: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in ``module`` that take ``(spark, data_dir)``."""
    for name, member in vars(module).items():
        is_local = inspect.isfunction(member) and member.__module__ == module.__name__
        if (
            is_local
            and name[0] != "_"
            and inspect.getfullargspec(member).args == _JOB_ARGUMENTS
        ):
            yield member


def build_job_registry(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {job.__name__: job for module in modules for job in _discover_jobs(module)}


JOBS = build_job_registry(*_MODULES)
