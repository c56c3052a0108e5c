"""Job registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    analytics,
    features,
    governance,
    history,
    ingestion,
    models,
    quality,
    refresh,
    runs,
    storage,
    streams,
    warehouse,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    refresh,
    streams,
    ingestion,
    storage,
    history,
    quality,
    analytics,
    warehouse,
    governance,
    features,
    runs,
    models,
)


def all_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
