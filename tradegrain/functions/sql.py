"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are resolved against the input DataFrame."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format a value as a SQL double literal. Without the `D` suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an IN predicate for a string column."""
    return f"{column} IN ({', '.join(map(text, values))})"


def named_struct(**fields: str) -> str:
    """Build a struct with the given named fields."""
    return f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in fields.items())})"


def struct_of(fields: Iterable[str]) -> str:
    """Build a struct from the given columns or expressions."""
    return f"struct({', '.join(fields)})"


def array_of(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build an `inline` expression that explodes each input row into one row per struct."""
    return f"inline({array_of(structs)})"
