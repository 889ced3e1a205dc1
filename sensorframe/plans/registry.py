"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sensorframe.plans import (
    accuracy,
    anomalies,
    comparisons,
    daily,
    devices,
    effluent,
    forecasts,
    messages,
    profiles,
    readings,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    daily,
    devices,
    messages,
    readings,
    forecasts,
    streams,
    profiles,
    comparisons,
    accuracy,
    anomalies,
    effluent,
)


def discover_jobs() -> dict[str, Job]:
    """Find the public functions defined in the job modules with a DataFrame return annotation."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }
