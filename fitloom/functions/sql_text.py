"""SQL string builders for wide projections.

A projection with hundreds of columns is planned about ten times faster from SQL strings than from
``Column`` objects, because every ``Column`` operation is a separate call into the JVM.
"""

import math
from collections.abc import Iterable

FLOATING_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, backticks and other special characters."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite_or(
    expression: str, fallback: str = "NULL", data_type: str = "double"
) -> str:
    """Build SQL that replaces null, NaN and infinite values of ``expression`` with ``fallback``."""
    if data_type in FLOATING_TYPES:
        return f"if(abs({expression}) < double('inf'), {expression}, {fallback})"
    return expression if fallback == "NULL" else f"coalesce({expression}, {fallback})"


def array_of(expressions: Iterable[str], element_type: str = "double") -> str:
    """Build a SQL array expression with every element cast to ``element_type``."""
    elements = ", ".join(
        f"CAST({expression} AS {element_type})" for expression in expressions
    )
    return f"CAST(array({elements}) AS array<{element_type}>)"


def with_split_codegen(expression: str) -> str:
    """Wrap ``expression`` in a no-op that makes Spark split the enclosing projection's generated code.

    Whole-stage code generation puts a projection into one method. The JVM does not JIT-compile methods over
    8,000 bytes, so they run several times slower. A higher-order function disables whole-stage code generation
    for the projection.
    """
    return f"transform(array({expression}), value -> value)[0]"
