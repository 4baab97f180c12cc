"""Catalog of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nightaudit.plans import (
    audit,
    estimates,
    feed,
    figures,
    history,
    loading,
    performance,
    reporting,
    streams,
)

_TOPIC_MODULES = (
    figures,
    reporting,
    performance,
    history,
    audit,
    feed,
    loading,
    streams,
    estimates,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the topic modules' public functions. Each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
