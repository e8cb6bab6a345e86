"""Shared decorator for batch jobs."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

from wardmill.sources.workspace import work_scope


def job(function: Callable) -> Callable:
    """Run the decorated job in its own ``work_scope`` so intermediate files are cleaned up when it returns."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with work_scope(spark):
            return function(spark, *args, **kwargs)

    return wrapper
