"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starflow.jobs import (
    cleansing,
    deliveries,
    learning,
    loading,
    modelling,
    quality,
    reports,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        deliveries,
        cleansing,
        modelling,
        loading,
        quality,
        reports,
        learning,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
