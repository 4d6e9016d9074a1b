"""Registry of all named queries, for tools that look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowsieve.plans import (
    classification,
    graph_features,
    intake,
    investigation,
    model_inputs,
    monitors,
    networks,
    streams,
)

_QUERY_MODULES = (
    intake,
    networks,
    investigation,
    graph_features,
    model_inputs,
    classification,
    monitors,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
