"""Estimating missing numbers from the known ones of the same row.

Each column is brought to normal scores by its own quantiles, so that skewed
columns and wild outliers do no harm. On that scale the columns are taken as jointly
normal: their correlations are learnt from incomplete rows by expectation maximisation, and a gap
gets its conditional median given what the row has. Rows stay where they are;
only sums over columns reach the driver, once a round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import ident

#: Steps between the quantiles that describe a column.
_STEPS = 200


class Imputer(NamedTuple):
    """Quantiles of each column, one row each, and the correlations of their normal scores."""

    columns: list[str]
    quantiles: np.ndarray
    correlations: np.ndarray


_LEVELS = np.arange(_STEPS + 1) / _STEPS
_SCORES = np.array([NormalDist().inv_cdf(min(max(p, 0.5 / _STEPS), 1 - 0.5 / _STEPS)) for p in _LEVELS])


def known(column: str) -> str:
    """SQL for a column's value as a double, null unless it is a finite number."""
    value = f"CAST({ident(column)} AS DOUBLE)"
    return f"CASE WHEN abs({value}) < CAST('Infinity' AS DOUBLE) THEN {value} END"


def _scores(batch: pa.RecordBatch, model: Imputer) -> tuple[np.ndarray, np.ndarray]:
    """Normal scores of a batch, 0 where unknown, and which are known."""
    values = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in model.columns], axis=1)
    there = ~np.isnan(values)
    scores = np.zeros(values.shape)
    for k, quantiles in enumerate(model.quantiles):
        x = values[there[:, k], k]
        # A value that many rows share spans several quantiles and gets the middle of them.
        low, high = np.searchsorted(quantiles, x, "left"), np.searchsorted(quantiles, x, "right")
        between = np.interp(x, quantiles, _SCORES)
        scores[there[:, k], k] = np.where(high > low + 1, (_SCORES[low] + _SCORES[np.maximum(high - 1, 0)]) / 2, between)
    return scores, there


def _conditional(scores: np.ndarray, there: np.ndarray, correlations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected scores of whole rows given the known ones, and the weights that give them."""
    both = there[:, :, None] & there[:, None, :]
    inner = np.where(both, correlations, np.eye(len(correlations)))
    # Row i of the weights says how column i follows from the known columns.
    weights = np.linalg.solve(inner, np.where(there[:, :, None], correlations, 0.0)).transpose(0, 2, 1)
    return np.einsum("nij,nj->ni", weights, scores), weights


def fit_imputer(df: DataFrame, columns: Sequence[str], rounds: int = 12) -> Imputer:
    """Learn from all rows of ``df``, which is read once for the quantiles and once a round; persist it if costly.

    Columns without any known value are left out. A single known value is a column's only quantile.
    """
    values = df.selectExpr(*(f"{known(c)} AS {ident(c)}" for c in columns))
    levels = F.array(*(F.lit(float(p)) for p in _LEVELS))
    found = values.agg(*(F.percentile_approx(ident(c), levels, 20_000).alias(c) for c in columns)).first()
    columns = [c for c in columns if found and found[c] is not None]
    size = len(columns)
    model = Imputer(columns, np.array([found[c] for c in columns]).reshape(size, len(_LEVELS)), np.eye(size))
    if not size:
        return model
    values = values.select(*map(ident, columns))

    for _ in range(rounds):

        def moments(batches: Iterator[pa.RecordBatch], model: Imputer = model) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros((size, size)), 0
            for batch in batches:
                for low in range(0, len(batch), 1024):
                    scores, there = _scores(batch.slice(low, 1024), model)
                    some = there.any(axis=1)
                    scores, there = scores[some], there[some]
                    whole, weights = _conditional(scores, there, model.correlations)
                    n += len(whole)
                    total += whole.T @ whole + len(whole) * model.correlations - np.einsum("nij,jk->ik", weights, model.correlations)
            sums = np.append(total.ravel(), n)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "part"])

        sums = values.mapInArrow(moments, "at long, part double").groupBy("at").agg(F.sum("part").alias("part")).toPandas()
        sums = sums.sort_values("at")["part"].to_numpy()
        spread = sums[:-1].reshape(size, size) / max(sums[-1], 1) + 1e-3 * np.eye(size)
        scale = np.sqrt(np.diag(spread))
        model = model._replace(correlations=spread / scale / scale[:, None])
    return model


def estimate_missing(df: DataFrame, key: str, model: Imputer) -> DataFrame:
    """One row for each gap: the key, ``feature`` and its estimated ``value``.

    A value that is null, NaN or infinite is a gap. Rows without any known value get no estimates.
    """
    kind = df.schema[key].dataType.simpleString()
    values = df.selectExpr(f"{ident(key)} AS key", *(f"{known(c)} AS {ident(c)}" for c in model.columns))
    if not model.columns:
        return values.selectExpr(f"key AS {ident(key)}", "'' AS feature", "0.0D AS value").where("false")
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                scores, there = _scores(part, model)
                whole, _ = _conditional(scores, there, model.correlations)
                row, column = np.nonzero(~there & there.any(axis=1, keepdims=True))
                estimates = np.zeros(len(row))
                for k, quantiles in enumerate(model.quantiles):
                    estimates[column == k] = np.interp(whole[row, column][column == k], _SCORES, quantiles)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(row)), pa.array(model.columns).take(pa.array(column)), pa.array(estimates)],
                    [key, "feature", "value"],
                )

    return values.mapInArrow(run, f"{ident(key)} {kind}, feature string, value double")
