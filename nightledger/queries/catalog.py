"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightledger.queries import (
    analyses,
    files,
    layers,
    models,
    profiles,
    quality,
    retargeted,
    runs,
    streams,
)

# Every public function defined in these modules is registered as a query.
MODULES = (
    layers,
    files,
    quality,
    profiles,
    analyses,
    models,
    runs,
    streams,
    retargeted,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
