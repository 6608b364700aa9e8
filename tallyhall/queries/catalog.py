"""Registry of queries by name, used by the CLI and by tools that run every query."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhall.queries import (
    audits,
    balances,
    estimates,
    events,
    incremental,
    ingestion,
    layers,
    learning,
    ledger,
    network,
    reconciliation,
    reports,
    streams,
)

MODULES = (
    events,
    ingestion,
    layers,
    incremental,
    streams,
    audits,
    reconciliation,
    ledger,
    balances,
    reports,
    network,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no exact SQL equivalent."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
