"""Job definitions, organized into one package per domain.

A job is a function ``job(spark, data_dir)`` that returns a DataFrame. Jobs that write output also accept ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. A ``<job>.sql`` file next to a job is a reference
implementation in plain DuckDB SQL, not written for scale. The tests compare the two results.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs (the public functions of the ``*jobs`` modules), keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        if module_info.name.endswith("jobs"):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_check_queries() -> dict[str, str]:
    """Return the reference SQL query for each job that has one, keyed by job name."""
    packages = (
        entry for entry in resources.files(__name__).iterdir() if entry.is_dir()
    )
    files = sorted(
        (
            file
            for package in packages
            for file in package.iterdir()
            if file.name.endswith(".sql")
        ),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
