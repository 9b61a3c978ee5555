"""Discover jobs: library functions whose first two parameters are ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("ingest", "plans", "quality", "analysis", "streaming", "ml")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return job functions keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"matchlake.{name}") for name in _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if is_module_function and [*inspect.signature(member).parameters][
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = member
    return jobs
