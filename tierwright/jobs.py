"""Discover the built-in jobs: the public functions of each module in `JOB_MODULES`."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "tierwright.plans.jobs",
    "tierwright.audits.jobs",
    "tierwright.reports.jobs",
    "tierwright.incremental.jobs",
    "tierwright.streaming.jobs",
    "tierwright.identity.jobs",
    "tierwright.models.jobs",
    "tierwright.probes.storage",
    "tierwright.probes.rows",
    "tierwright.probes.joins",
    "tierwright.probes.rules",
    "tierwright.probes.values",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Each takes `(spark, data_dir)` and returns a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and name[0] != "_"
    }
