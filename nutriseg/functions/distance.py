"""Squared Euclidean distances to a small set of centres.

Centres are a handful of k x d numbers, so they enter the plan as literals:
the distance of a row to every centre is plain unrolled arithmetic that Spark
compiles into the scan's generated code, with no join and no Python. Values
are SQL expressions (column names or any double expression).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sqltext import num


def squared_distance(values: Sequence[str], centre: Sequence[float]) -> str:
    """SQL for the sum over i of (values[i] - centre[i])^2, in feature order."""
    terms = []
    for v, c in zip(values, centre, strict=True):
        diff = f"(({v}) - {num(c)})"
        terms.append(f"{diff} * {diff}")
    return "(" + " + ".join(terms) + ")"


def _candidates(values: Sequence[str], centres: Sequence[Sequence[float]]) -> list[str]:
    return [
        f"named_struct('distance', {squared_distance(values, c)}, 'cluster', {j})"
        for j, c in enumerate(centres)
    ]


def nearest(values: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """``struct<distance double, cluster int>`` of the nearest centre.

    Structs compare field by field, so the least ``(distance, cluster)`` pair
    is the nearest centre with ties going to the lowest cluster index.
    """
    cands = _candidates(values, centres)
    return F.expr(cands[0] if len(cands) == 1 else f"least({', '.join(cands)})")


def ranked(values: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """All ``(distance, cluster)`` pairs sorted ascending: nearest first."""
    return F.expr(f"array_sort(array({', '.join(_candidates(values, centres))}))")


def with_nearest(
    df: DataFrame,
    values: Sequence[str],
    centres: Sequence[Sequence[float]],
    out: str = "_nearest",
    ranked_out: str | None = None,
    tag: str = "",
) -> DataFrame:
    """Append the nearest centre as struct column ``out`` (and all, sorted, as ``ranked_out``).

    Each centre's distance is first its own column, so Spark generates and
    splits the code per centre instead of one expression over all of them.
    """
    names = [f"_dist{tag}_{j}" for j in range(len(centres))]
    with_d = df.selectExpr(
        "*", *[f"{squared_distance(values, c)} AS {n}" for c, n in zip(centres, names, strict=True)]
    )
    cands = [f"named_struct('distance', {n}, 'cluster', {j})" for j, n in enumerate(names)]
    exprs = [f"{cands[0] if len(cands) == 1 else 'least(' + ', '.join(cands) + ')'} AS {out}"]
    if ranked_out is not None:
        exprs.append(f"array_sort(array({', '.join(cands)})) AS {ranked_out}")
    return with_d.selectExpr("*", *exprs).drop(*names)
