"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygate.queries import (
    databases,
    fields,
    files,
    ingestion,
    ledger,
    loading,
    models,
    profiling,
    reconciliation,
    streams,
    synthesis,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    loading,
    databases,
    files,
    validation,
    fields,
    synthesis,
    reconciliation,
    ledger,
    profiling,
    models,
    streams,
)


def catalogue() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
