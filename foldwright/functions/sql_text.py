"""Helpers for building safely escaped SQL fragments.

Projections with hundreds of columns are passed to Spark as SQL strings. This takes a single JVM call, whereas
Column objects take several per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format a SQL literal that round-trips exactly, hex-encoding strings that might need escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if value.replace("_", "").isalnum()
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return f"DOUBLE('{float(value)!r}')"
    return f"({value})"


def array_of(expressions: Iterable[str], element_type: str = "double") -> str:
    """Build a SQL array, casting each expression to ``element_type``."""
    elements = ", ".join(
        f"CAST({expression} AS {element_type})" for expression in expressions
    )
    return (
        f"array({elements})" if elements else f"CAST(array() AS array<{element_type}>)"
    )


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format named expressions as aliased arguments for ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def transform_memoized(array: str, element: str, body: str) -> str:
    """Build ``transform(array, element -> body)``, evaluating ``body`` once per distinct element.

    Intended for short arrays without nulls.
    """

    def bind_variable(name: str, value: str, expression: str) -> str:
        return f"transform(array({value}), {name} -> {expression})[0]"

    lookup_sql = (
        "transform(_all, _one -> _results[array_position(_distinct, _one) - 1])"
    )
    memoized_sql = bind_variable(
        "_results", f"transform(_distinct, {element} -> {body})", lookup_sql
    )
    return bind_variable(
        "_all", array, bind_variable("_distinct", "array_distinct(_all)", memoized_sql)
    )
