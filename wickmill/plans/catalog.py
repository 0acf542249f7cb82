"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickmill.plans import (
    features,
    imports,
    indicators,
    models,
    performance,
    prices,
    records,
    streams,
    trading,
)

_QUERY_MODULES = (
    indicators,
    features,
    prices,
    imports,
    records,
    models,
    trading,
    performance,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
