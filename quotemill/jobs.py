"""Job registry used by the CLI and by schedulers."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill import plans, streaming

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job[Function: Job](function: Function) -> Function:
    """Register a ``(spark, source)`` function as a job. Its keyword-only parameters become CLI options."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
