"""Helpers that evaluate an expensive expression only once per row.

Spark inlines a column's definition wherever the column is used, including in filters and array lambdas.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` for use in a `select`, so downstream filters and projections reuse it instead of recomputing it."""
    return explode(array(value))
