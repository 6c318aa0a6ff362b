"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmlink.queries import (
    builds,
    clusters,
    ingest,
    loads,
    matching,
    profiling,
    quality,
    reports,
    standardize,
    stewardship,
    streams,
    tuning,
)

QUERY_MODULES = (
    standardize,
    matching,
    ingest,
    builds,
    loads,
    streams,
    reports,
    quality,
    stewardship,
    profiling,
    clusters,
    tuning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
