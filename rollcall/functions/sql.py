"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def sums(columns: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return exprs(*(f"sum({column}) AS {column}" for column in columns))


def quote(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct(*fields: str) -> str:
    """Build a struct expression. Structs compare field by field, so field order determines sort order."""
    return f"struct({', '.join(fields)})"


def string_array(values: Iterable[str]) -> str:
    """Build an array literal of strings."""
    return f"array({', '.join(map(quote, values))})"


def numbers(values: Iterable[float], element_type: str = "INT") -> str:
    """Build a numeric array literal, cast so that it is typed even when empty."""
    return f"CAST(array({', '.join(map(str, values))}) AS ARRAY<{element_type}>)"


def labels_where(conditions: dict[str, str]) -> str:
    """Build an array of the labels whose condition is true, preserving input order."""
    label_exprs = (
        f"IF({condition}, {quote(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(label_exprs)}))"
