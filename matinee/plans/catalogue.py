"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.plans import (
    audits,
    behaviour,
    daily,
    estimates,
    ingestion,
    learning,
    rollups,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            rollups,
            daily,
            serving,
            streams,
            behaviour,
            audits,
            estimates,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
