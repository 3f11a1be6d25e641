"""Reference SQL for the queries, in DuckDB's dialect. The tests compare each query's result against it."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_query_sql(query: Callable, without_ids: bool = False) -> str | None:
    """Load a query's reference SQL from the ``sql`` folder next to its module, or None if it has no SQL equivalent.

    Fact ids may be assigned in any order, so queries that return fact lines only have a ``without_ids`` variant.
    """
    name = f"{query.__name__}_without_ids" if without_ids else query.__name__
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
