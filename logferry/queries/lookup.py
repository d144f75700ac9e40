"""Look up the predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from logferry.queries import (
    learning,
    links,
    messages,
    monitoring,
    replication,
    stages,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            replication,
            messages,
            stages,
            monitoring,
            links,
            learning,
            streams,
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
