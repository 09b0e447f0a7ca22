"""Expressions over the feature columns of a product row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import Roles
from .sqltext import ident, num


def is_complete(roles: Roles) -> Column:
    """True when every role column is non-null and no feature is NaN.

    Written as plain ``IS NOT NULL`` predicates, so Spark pushes the null
    checks into the Parquet scan. Empty strings and infinities count as present.
    """
    cond = None
    for c in [*roles.ids, *roles.categories, *roles.features]:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    for c in roles.features:
        cond = cond & ~F.isnan(F.col(c))
    return cond


def as_double(features: Sequence[str]) -> list[Column]:
    """The feature columns widened exactly to double."""
    return [F.col(c).cast("double") for c in features]


def as_double_sql(features: Sequence[str]) -> list[str]:
    """SQL for the feature columns widened exactly to double."""
    return [f"CAST({ident(c)} AS DOUBLE)" for c in features]


def feature_array(features: Sequence[str]) -> Column:
    """The features as one ``array<double>`` in role order."""
    return F.array(*as_double(features))


def scaled(values: Sequence[str], stds: Sequence[float]) -> list[str]:
    """SQL for ``x / std`` per feature, not centred; 0 where ``std`` is 0."""
    return [
        "(0.0D)" if s == 0 else f"(({x}) / {num(s)})" for x, s in zip(values, stds, strict=True)
    ]


def all_finite(values: Sequence[str]) -> Column:
    """True when no value is NaN or infinite."""
    inf = num(float("inf"))
    return F.expr(" AND ".join(f"(NOT isnan({v}) AND abs({v}) != {inf})" for v in values))
