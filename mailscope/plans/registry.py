"""Job registry and the SQL queries that define each job's result."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from mailscope.plans.detection import jobs as detection
from mailscope.plans.inbox import jobs as inbox
from mailscope.plans.learning import jobs as learning
from mailscope.plans.links import jobs as links
from mailscope.plans.signals import jobs as signals
from mailscope.plans.tables import jobs as tables
from mailscope.plans.traffic import jobs as traffic

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Collect the job modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (inbox, tables, detection, links, signals, traffic, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the job has a SQL file that defines its result."""
    return name in _SQL_FILES


def build_result_sql(name: str) -> str:
    """Build the DuckDB query in ``<name>.sql``, with its dependencies inlined as CTEs.

    A ``-- uses: first, second AS other`` directive exposes those files' results as tables.
    """
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(query)
    if uses_match is None:
        return query
    dependencies = (dep.split(" AS ") for dep in uses_match[1].split(", "))
    ctes = ",\n".join(
        f"{dep[-1]} AS (\n{build_result_sql(dep[0])})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
