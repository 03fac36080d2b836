"""Registry of all predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faretide.plans import (
    business,
    classifiers,
    effects,
    forecasts,
    ingest,
    labels,
    profiles,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (ingest, profiles, business, forecasts, effects, labels, classifiers, streams)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
