"""Discover the end-to-end queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelspark.plans import (
    catalog,
    dashboards,
    events,
    favorites,
    knowledge,
    operations,
    recommendations,
    search,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public plan functions whose first two parameters are `spark` and `archive_dir`, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            search,
            favorites,
            events,
            dashboards,
            recommendations,
            knowledge,
            operations,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "archive_dir"]
    }
