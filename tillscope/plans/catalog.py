"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillscope.plans import (
    analyses,
    checks,
    loads,
    predictions,
    reports,
    stand_ins,
    streams,
)

Job = Callable[..., DataFrame]


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions in `modules` that require exactly `spark` and `data_dir`."""
    members = (item for module in modules for item in vars(module).items())
    return {name: member for name, member in members if _is_job(name, member)}


JOBS = discover_jobs(checks, loads, analyses, reports, streams, predictions, stand_ins)
