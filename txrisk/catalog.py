"""Convention-based discovery of the runnable jobs in ``plans`` and ``streaming``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txrisk import plans, streaming
from txrisk.streaming.jobs import StreamJob


def standard_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs that read the standard tables from a data directory."""
    return {
        name: function
        for name, function in _public_members(inspect.isfunction).items()
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def path_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs that take explicit input and output paths."""
    functions = _public_members(inspect.isfunction)
    return {
        name: function
        for name, function in functions.items()
        if name.startswith("run_")
    }


def stream_jobs() -> dict[str, type[StreamJob]]:
    """Return the concrete streaming job classes."""
    return {
        name: job_type
        for name, job_type in _public_members(inspect.isclass).items()
        if issubclass(job_type, StreamJob) and not inspect.isabstract(job_type)
    }


def _public_members(predicate: Callable[[object], bool]) -> dict:
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if predicate(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
