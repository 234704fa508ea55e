"""Helpers for reusing an expensive expression while evaluating it only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable to avoid re-evaluation."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters do not recompute.

    Predicate pushdown inlines a projected expression into the filter. Spark cannot inline
    generator output, so a single-row ``explode`` acts as an optimization barrier.
    """
    return F.explode(F.array(value))
