"""Safe SQL text for identifiers and literals.

Rule expressions are written as SQL text and handed to Spark in one call
each (``F.expr``), instead of being assembled from many small column
objects; wide suites then plan in milliseconds.
"""

from __future__ import annotations

import math


def ident(name: str) -> str:
    """Backtick-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str | None) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if math.isnan(value) or math.isinf(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"CAST('{value!r}' AS DOUBLE)"


def integer(value: int | None, sql_type: str = "INT") -> str:
    if value is None:
        return f"CAST(NULL AS {sql_type})"
    return f"CAST({int(value)} AS {sql_type})"


def boolean(value: bool | None) -> str:
    if value is None:
        return "CAST(NULL AS BOOLEAN)"
    return "TRUE" if value else "FALSE"


def string_list(values) -> str:
    return ", ".join(string(v) for v in values)
