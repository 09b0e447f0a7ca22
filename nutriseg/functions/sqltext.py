"""Building SQL expression text for large generated expressions.

Distances to k centres over d features unroll into hundreds of arithmetic
nodes. Built as one SQL string and parsed once with ``F.expr``, they cost a
single call into the JVM instead of one per node.
"""

from __future__ import annotations

import math


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def num(x: float) -> str:
    """An exact double literal (``repr`` round-trips every finite double)."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({x!r}D)"
