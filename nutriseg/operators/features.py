"""From a wide product table to scaled feature arrays.

The steps, in the order the feature mart applies them: keep the role columns,
cast features to 32-bit floats, drop incomplete rows, cap the row count on a
total order, assemble the features into an array, fit the scaler (per-feature
sample standard deviation) and scale by it without centring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.features import as_double, as_double_sql, feature_array, is_complete, scaled
from ..functions.numbers import to_float
from ..schema import Roles


# Partitions of a capped mart, whatever its cap.
CAPPED_PARTITIONS = 8


def select_roles(df: DataFrame, roles: Roles) -> DataFrame:
    """Keep identifier, feature and category columns, in that order."""
    return df.select(*roles.columns)


def cast_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast each feature to ``float`` under its own name.

    Numeric columns are cast; text is parsed by the strict number rule, so
    text that is not a number becomes null instead of failing the job.
    """
    types = dict(df.dtypes)
    wanted = set(features)
    return df.select(
        *[
            to_float(c, types[c]).alias(c) if c in wanted else F.col(c)
            for c in df.columns
        ]
    )


def drop_incomplete(df: DataFrame, roles: Roles) -> DataFrame:
    """Drop rows with a null role column or a NaN feature."""
    return df.where(is_complete(roles))


def complete_rows(df: DataFrame, roles: Roles) -> DataFrame:
    """Role columns of the complete rows, features as ``float``."""
    return drop_incomplete(cast_features(select_roles(df, roles), roles.features), roles)


def training_order(key: str) -> list[Column]:
    """Total order used to cap training rows: MD5 of the key, then the key.

    Plain key order would take a biased slice (codes share prefixes by
    origin); the hash spreads the cap evenly while staying reproducible.
    """
    return [F.md5(F.col(key).cast("binary")), F.col(key)]


def limit_rows(df: DataFrame, size: int | None, order_by: Sequence[Column]) -> DataFrame:
    """At most ``size`` rows, the first by ``order_by``; ``None`` keeps all.

    Planned as a top-k (each partition keeps its best ``size`` rows, one task
    merges them), so this is meant for caps of training-sample size.
    """
    if size is None:
        return df
    return df.orderBy(*order_by).limit(int(size))


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Append the features as ``array<double>`` in role order."""
    return df.withColumn(out, feature_array(features))


def feature_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scaler fit: ``(pos, feature, n, mean, std, min, max)`` per feature.

    ``std`` is the sample standard deviation (divisor n - 1), 0 for a single
    row and null for none. One aggregation pass over all features.
    """
    aggs = []
    for i, x in enumerate(as_double(features)):
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(f).alias("feature"),
                F.col(f"n{i}").alias("n"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"n{i}") == 1, F.lit(0.0))
                .otherwise(F.col(f"s{i}"))
                .alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.inline(rows))


@dataclass(frozen=True)
class Scaler:
    """Fitted scaler state: feature order with count, mean and std."""

    features: tuple[str, ...]
    n: tuple[int, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def columns(self, values: Sequence[str] | None = None) -> list[str]:
        """SQL for the scaled feature values, ``x / std`` (0 where ``std`` is 0)."""
        vals = values if values is not None else as_double_sql(self.features)
        return scaled(vals, self.stds)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Compute :func:`feature_stats` and bring its 15 rows to the driver.

    Fails naming the feature when a standard deviation is not finite (an
    infinite value in the rows), and when there are no rows at all.
    """
    rows = sorted(feature_stats(df, features).collect(), key=lambda r: r.pos)
    if not rows or rows[0].n == 0:
        raise ValueError("no complete rows to fit the scaler on")
    for r in rows:
        if r.std is None or not math.isfinite(r.std):
            raise ValueError(f"standard deviation of feature {r.feature!r} is not finite")
    return Scaler(
        features=tuple(features),
        n=tuple(int(r.n) for r in rows),
        means=tuple(float(r.mean) for r in rows),
        stds=tuple(float(r.std) for r in rows),
    )


def scale_features(df: DataFrame, scaler: Scaler, out: str = "scaled_features") -> DataFrame:
    """Append ``x / std`` per feature as ``array<double>``; no centring."""
    return df.withColumn(out, F.expr(f"array({', '.join(scaler.columns())})"))


def feature_mart(
    df: DataFrame,
    roles: Roles,
    size: int | None = 10000,
    order_by: Sequence[Column] | None = None,
) -> tuple[DataFrame, Scaler]:
    """The model-ready table and its scaler state.

    Role columns of the complete rows, capped at ``size`` by ``order_by``
    (default: MD5 of the key, then the key), with ``features`` and
    ``scaled_features`` arrays appended. The capped rows are read once: they
    are cached for the scaler fit, the returned mart is cached from them,
    and the intermediate cache is released. The caller owns the returned
    mart's cache (``mart.unpersist()`` when done).
    """
    order = list(order_by) if order_by is not None else training_order(roles.key)
    rows = limit_rows(complete_rows(df, roles), size, order)
    if size is not None:
        # A limit leaves its rows in one partition. They are dealt by key and sorted, so
        # that partitions and row order, on which a seeded fit depends, stay the same.
        rows = rows.repartition(CAPPED_PARTITIONS, roles.key).sortWithinPartitions(*order)
    rows = assemble_features(rows, roles.features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = fit_scaler(rows, roles.features)
        mart = scale_features(rows, scaler).persist(StorageLevel.MEMORY_AND_DISK)
        mart.count()
    finally:
        rows.unpersist()
    return mart, scaler


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by``, for display."""
    return df.orderBy(*order_by).limit(n)
