"""Catalog for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimwing.queries import (
    evaluation,
    exploration,
    features,
    models,
    records,
    streams,
    valuation,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (records, exploration, features, models, evaluation, valuation, streams)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
