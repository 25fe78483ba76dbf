"""Discovery of the jobs and queries that can be run by name on a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from lendwheel import jobs, plans, streaming

type Runnable = Callable[..., DataFrame]


def discover_runnables() -> dict[str, Runnable]:
    """Return the public job, plan and streaming functions that take ``spark`` and ``data_dir``."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (jobs, plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: runnable
        for module in modules
        for name, runnable in get_module_runnables(module).items()
    }


def get_module_runnables(module: ModuleType) -> dict[str, Runnable]:
    """Return the runnable functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_runnable(function)
    }


def _is_runnable(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
