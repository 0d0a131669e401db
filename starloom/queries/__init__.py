"""Predefined queries that run the library's jobs and reports against a data directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write tables use a new location under the shared checkpoint directory. Where a result can be expressed in SQL,
the ``<NAME>_SQL`` constant below the function holds the DuckDB equivalent, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    loads,
    maintenance,
    models,
    quality,
    reports,
    stations,
    steps,
    tables,
)


@dataclass(frozen=True)
class Query:
    """A predefined query and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in (
            loads,
            tables,
            quality,
            maintenance,
            stations,
            reports,
            models,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
