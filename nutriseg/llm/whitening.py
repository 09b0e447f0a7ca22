"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Whitened embeddings have no correlation between their components and a variance
of 1 in each. The components are the right singular vectors of the matrix ``X``
of centred embeddings. Starting from a random direction ``v``, the method takes
turns between ``u = Xv`` and ``Xᵀu``, each made orthogonal to all of its kind before
it. In these two bases ``X`` is a small matrix with two diagonals, whose singular
value decomposition gives components and deviations.

The long vectors ``u`` are never stored. Each is ``Xw`` for a short vector ``w``, so a
task forms its own rows of ``u`` and returns its share of ``Xᵀu``: both products
take one pass over the data, and only as many numbers as an embedding has reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm.columns import unused_name
from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

#: Deviations below this share of the greatest are rounding errors of none.
_LEAST_DEVIATION = 1e-9
_SCALE, _SHIFT = 64, 1_000_000


class Whitening(NamedTuple):
    """Fitted components, one row each, by falling deviation.

    ``n`` embeddings with the exact sums ``sums`` were used. ``explained`` is each
    component's share of the whole variance. ``identity_error`` is the largest entry by which the
    covariance of the whitened embeddings differs from the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean. The mean's whole part goes first, so that large integers lose no digits."""
        whole = np.round(self.sums / max(self.n, 1)).astype(self.sums.dtype)
        return (rows - whole).astype(np.float64) - (self.sums - self.n * whole) / max(self.n, 1)


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _summed(blocks: DataFrame, task, size: int) -> np.ndarray:
    """Sum over all tasks of the ``size`` numbers that ``task`` gives for its blocks of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in batch.column("block"):
                total += task(np.frombuffer(block.as_buffer(), np.float64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "part"])

    sums = blocks.mapInArrow(run, "at long, part double").groupBy("at").agg(F.sum("part").alias("part")).toArrow()
    total = np.zeros(size)
    total[sums["at"].to_numpy()] = sums["part"].to_numpy()
    return total


def _bidiagonalise(blocks: DataFrame, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Bidiagonal matrix of the centred rows, and the short basis vectors as rows.

    Each basis is made orthogonal twice in every step. Where a direction has nothing left to
    give, the next one starts anew at random, so all ``size`` directions are found, those
    without any deviation too.
    """
    sent = blocks.sparkSession.sparkContext.broadcast
    rng = np.random.default_rng(13)
    least = _LEAST_DEVIATION * 1e-3 * scale
    basis, makers, backs = np.zeros((size, size)), np.zeros((size, size)), np.zeros((size, size))
    diagonals = np.zeros((size, size))
    v = rng.normal(size=size)
    for k in range(size):
        for _ in range(2):
            v = v - basis[:k].T @ (basis[:k] @ v)
        basis[k] = v = v / np.linalg.norm(v)
        # u = Xw is orthogonal to the earlier u = X makers[i] once w has lost its share of each.
        w = v
        for _ in range(2):
            w = w - makers[:k].T @ (backs[:k] @ w)
        w_sent = sent(w)

        def products(block: np.ndarray) -> np.ndarray:
            rows = block.reshape(-1, size)
            u = rows @ w_sent.value
            return np.append(rows.T @ u, u @ u)

        *back, square = _summed(blocks, products, size + 1)
        w_sent.destroy()
        length = np.sqrt(square)
        v = np.zeros(size)
        if length > least:
            makers[k], backs[k] = w / length, np.array(back) / length
            diagonals[k, k] = length
            v = backs[k] - length * basis[k]
            for _ in range(2):
                v = v - basis[: k + 1].T @ (basis[: k + 1] @ v)
        if k + 1 < size:
            if np.linalg.norm(v) > least:
                diagonals[k, k + 1] = np.linalg.norm(v)
            else:
                v = rng.normal(size=size)
    return diagonals, basis


def usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` is not null or empty and holds finite numbers only."""
    # A sum with NaN or an infinity times 0 is NaN; null entries have to be looked for.
    finite = f"NOT exists({vector}, c -> c IS NULL OR isnan(c * 0.0D))"
    return df.where(f"size({vector}) > 0").where(finite)


def fit(vectors: DataFrame, vector: str, components: int | None = None) -> Whitening:
    """Learn components from all rows of an array column of longs or doubles, up to ``components``.

    The rows must be :func:`usable` and of one length. With fewer than two different rows
    there is no component; neither is there one for a direction in which the rows do not differ. The
    rows are stored once, centred and in blocks; each of as many passes as an embedding has
    numbers reads them again. A component may point either way.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vector).alias("x"))
    kind = np.float64 if vectors.schema[vector].dataType.elementType.simpleString() in ("double", "float") else np.int64
    size = rows.select(F.size("x").alias("size")).first()
    if size is None:
        return Whitening(0, np.zeros(0, kind), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    size = size["size"]
    n, *sums = rows.agg(F.count("*"), *(F.sum(F.col("x")[k]) for k in range(size))).first()
    model = Whitening(n, np.array(sums, kind), np.zeros((0, size)), np.zeros(0), np.zeros(0), 0.0)

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                block = model.centred(_rows(batch.column("x"), size))
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()])], ["block"])

    blocks = materialize(spark, rows.mapInArrow(blocks_of, "block binary"), "centred-embeddings")
    squares = float(_summed(blocks, lambda block: np.array([block @ block]), 1)[0])
    if squares == 0:
        return model
    diagonals, basis = _bidiagonalise(blocks, size, np.sqrt(squares))
    _, deviations, turn = np.linalg.svd(diagonals)
    found = int((deviations > _LEAST_DEVIATION * deviations[0]).sum())
    found = found if components is None else min(found, components)
    model = model._replace(
        components=(turn @ basis)[:found],
        deviations=deviations[:found] / np.sqrt(n),
        explained=deviations[:found] ** 2 / squares,
    )
    project = model.components.T / model.deviations

    def moments(block: np.ndarray) -> np.ndarray:
        white = block.reshape(-1, size) @ project
        return np.append(white.T @ white, white.sum(axis=0))

    covariance = _summed(blocks, moments, found * (found + 1)) / n
    mean = covariance[found * found :]
    covariance = covariance[: found * found].reshape(found, found) - np.outer(mean, mean)
    return model._replace(identity_error=float(np.abs(covariance - np.eye(found)).max()))


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, the :func:`usable` embedding's value on each component in units of its deviation."""
    new = unused_name(df, "whitened")
    project = df.sparkSession.sparkContext.broadcast((model, model.components.T / model.deviations))
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, onto = project.value
        for batch in batches:
            white = model.centred(_rows(batch.column(vector), len(model.sums))) @ onto
            values = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*names, new])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    return df.mapInArrow(run, f"{schema}, `{new}` array<double>")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings onto up to 32 components, after rounding their entries to 64ths."""
    rounded = f"transform(embedding, c -> cast(floor({_SCALE} * cast(c AS double)) AS bigint) + {_SHIFT})"
    rows = usable(read_table(spark, folder, "embeddings"), "embedding").select("vec_id", F.expr(rounded).alias("x"))
    model = fit(rows, "x", 32)
    sums = ", ".join(map(str, model.sums.tolist()))
    squared = f"aggregate(zip_with(x, array({sums}), (c, s) -> {model.n}L * c - s), 0L, (total, d) -> total + d * d)"
    parts = "array(" + ", ".join(f"{share!r}D" for share in model.explained.tolist()) + ")"
    return (
        whiten(rows, "x", model)
        .select("vec_id", F.expr(squared).alias("deviation"), "whitened")  # once an embedding, not once a component
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
            F.expr(parts)[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        )
    )
