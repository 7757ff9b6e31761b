"""Helpers for quoting column names in SQL expressions.

Each step in building a `Column` is a JVM call. Operators that run per column, table and load
therefore use SQL expression strings, which need only one call.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(column_names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, column_names))
