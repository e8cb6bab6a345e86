"""Discover the predefined queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardmill.queries import (
    agents,
    articles,
    claims,
    epidemic,
    pairs,
    sensors,
    sentiment,
    vibration,
)

QUERY_MODULES = (
    sensors,
    vibration,
    claims,
    epidemic,
    articles,
    sentiment,
    pairs,
    agents,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
