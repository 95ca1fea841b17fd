"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import (
    cleaning,
    learning,
    loading,
    publishing,
    ranking,
    searching,
    structure,
    text,
    traffic,
    updates,
)

_MODULES = (
    loading,
    cleaning,
    ranking,
    structure,
    text,
    traffic,
    publishing,
    searching,
    updates,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
