"""Helpers for column aliases, identifier quoting and sort order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return a column for each SQL expression, aliased to its keyword name."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def order_columns(order_by: Sequence[str]) -> list[Column]:
    """Build sort keys from column names. A leading ``-`` means descending; nulls sort last."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in order_by
    ]


def order_clause(order_by: Sequence[str]) -> str:
    """Build the ``ORDER BY`` clause equivalent to :func:`order_columns`."""
    sort_keys = (
        f"{name[1:]} DESC" if name.startswith("-") else f"{name} ASC"
        for name in order_by
    )
    return "ORDER BY " + ", ".join(f"{key} NULLS LAST" for key in sort_keys)
