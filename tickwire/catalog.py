"""Registry of queries by name. Each takes a Spark session and a directory of `<table>.parquet` inputs."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickwire.analytics import queries as analytics
from tickwire.models import queries as models
from tickwire.operators import queries as operators
from tickwire.plans import queries as plans
from tickwire.sinks import queries as sinks
from tickwire.streaming import queries as streaming


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(streaming, plans, operators, sinks, analytics, models)
