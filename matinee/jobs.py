"""Batch job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from matinee import plans


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions in `matinee.plans` whose first two parameters are `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = func
    return jobs
