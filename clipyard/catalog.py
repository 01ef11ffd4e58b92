"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from clipyard import learning, plans, streaming
from clipyard.sources import landing

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all video-channel jobs, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming, learning)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return discover_jobs(landing, *modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, sorted by name.

    A job is a public function that requires only a session and a folder, and returns a DataFrame.
    """
    jobs_by_name = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }
    return dict(sorted(jobs_by_name.items()))


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    if function.__name__.startswith("_") or signature.return_annotation != "DataFrame":
        return False
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return len(required) == 2 and required[0] == "spark"
