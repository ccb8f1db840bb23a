"""All jobs by name, each a function of (spark, tables folder) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans import batch, forecasting, incremental, live, named, planning, reports, runs

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (batch, reports, live, incremental, runs, named, forecasting, planning)


def jobs() -> dict[str, Job]:
    """Every public job of the plan modules, by function name."""
    found: dict[str, Job] = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
