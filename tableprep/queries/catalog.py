"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableprep.queries import (
    analytics,
    cleaning,
    estimates,
    profiling,
    publishing,
    replays,
    xml_dumps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        profiling,
        cleaning,
        xml_dumps,
        publishing,
        estimates,
        analytics,
        replays,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
