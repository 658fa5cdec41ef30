"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | float) -> str:
    """Format a value as an SQL literal. Floats become doubles rather than decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{value!r}')" if isinstance(value, float) else str(value)


def literal_list(values: Iterable[str | int | float]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an SQL generator that explodes each input row into the given rows of named expressions."""
    return "inline(array(" + ", ".join(map(record, rows)) + "))"


def nulls_last(value: str) -> str:
    """Build NULLS LAST sort keys for use inside a struct, where nulls would otherwise sort first."""
    return f"({value}) IS NULL, {value}"


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select` and `agg`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the original input columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
