"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vaultloom.queries import (
    audits,
    csv_files,
    estimates,
    identities,
    learned,
    loads,
    marts,
    other_entities,
    runs,
    staging,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    runs,
    staging,
    loads,
    csv_files,
    upkeep,
    other_entities,
    audits,
    marts,
    streams,
    identities,
    estimates,
    learned,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
