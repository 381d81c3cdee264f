"""Query entry points: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Pass a ``Models`` instance instead of the directory to use other settings or a persisted warehouse. Queries that
write use a temporary store scoped to the application; use :mod:`dealscope.jobs` for persistent output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealscope.queries import learning, reports, streams, warehouse

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all query entry points, keyed by name."""
    return {
        name: function
        for module in (warehouse, learning, reports, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
