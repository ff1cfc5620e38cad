"""Job discovery. A job is any public function in ``plans`` or ``streaming`` that takes ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from flowsieve import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= jobs_in(importlib.import_module(module_info.name))
    return jobs


def jobs_in(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``module``, keyed by name."""
    funcs = {
        name: obj
        for name, obj in vars(module).items()
        if inspect.isfunction(obj) and not name.startswith("_")
    }
    return {
        name: job
        for name, job in funcs.items()
        if job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
