"""Registry of built-in queries by name. Each takes a SparkSession and a directory of the standard tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning import queries as learning
from orderloom.modeling import queries as modeling
from orderloom.plans import queries as plans
from orderloom.quality import queries as quality
from orderloom.reports import normalized_queries
from orderloom.reports import queries as reports
from orderloom.sources import queries as sources
from orderloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        sources,
        modeling,
        quality,
        reports,
        normalized_queries,
        plans,
        streaming,
        learning,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
