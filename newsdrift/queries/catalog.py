"""Registry of named queries, with reference SQL for those that produce exact results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from newsdrift.queries import (
    analysis,
    feeds,
    models,
    monitoring,
    prices,
    returns,
    sentiment,
    store,
    streams,
    tagging,
)

_MODULES = (
    store,
    feeds,
    tagging,
    prices,
    returns,
    sentiment,
    analysis,
    models,
    monitoring,
    streams,
)
_SQL_FOLDER = resources.files("newsdrift.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the `sql` directory contains a file for `name`."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the reference DuckDB SQL that the tests validate a query against.

    The SQL expects views named after the tables. Dependencies listed in a file's `-- uses:` line are included as CTEs.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for dependency in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
        ctes |= _steps(dependency)
    return ctes | {name: sql}
