"""Exact nearest neighbours without comparing all rows with each other.

Rows are dealt to the nearest of some pivots, and each pivot's cell is cut into
rings by distance from the pivot, so that a block (one ring) is of bounded size. A
row is first compared with its own block. The distance to the last neighbour found there
limits how far away a nearer one can be, and the triangle inequality tells
which other blocks reach into that distance. Only those are visited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Rows of a block, about.
BLOCK_ROWS = 4096
#: Pivots, at most. They are sent to all tasks.
MOST_PIVOTS = 2048
# So that rounding never hides a block.
_MARGIN = 1 + 1e-6


class Cells(NamedTuple):
    """Pivots, and for each cell the first block's number and the outer radii of its rings."""

    pivots: np.ndarray
    first: np.ndarray
    radii: np.ndarray

    def block(self, cell: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Number of the ring that holds a distance from the cell's pivot, or of the outermost."""
        span = self.radii.max() * 2 + 1
        keys = np.repeat(np.arange(len(self.pivots)), np.diff(self.first)) * span + self.radii
        found = np.searchsorted(keys, cell * span + np.clip(reach, 0, span / 2), "left")
        return np.minimum(found, self.first[cell + 1] - 1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row of ``a`` to each of ``b``, summed in column order."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y) ** 2
    return total


def _points(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch.column("x")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _nearest(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """The ``k`` members nearest to each query: ``id``, ``other`` and ``distance``, nearest first."""
    ids, others = queries["id"].combine_chunks(), members["id"].combine_chunks()
    if not len(ids) or not len(others):
        return pa.table({"id": ids[:0], "other": others[:0], "distance": pa.array([], pa.float64())})
    x, y = _points(queries), _points(members)
    place = {key: at for at, key in enumerate(others.to_pylist())}
    own = np.array([place.get(key, -1) for key in ids.to_pylist()])
    rows, found, distances = [], [], []
    for low in range(0, len(x), 128):
        apart = squared_distances(x[low : low + 128], y)
        here = np.flatnonzero(own[low : low + 128] >= 0)
        apart[here, own[low + here]] = np.inf
        few = min(k, len(y))
        at = np.argpartition(apart, few - 1, axis=1)[:, :few]
        apart = np.take_along_axis(apart, at, axis=1)
        order = np.argsort(apart, axis=1, kind="stable")
        at, apart = np.take_along_axis(at, order, axis=1), np.take_along_axis(apart, order, axis=1)
        real = np.isfinite(apart)
        rows.append(np.repeat(np.arange(low, low + len(apart)), real.sum(axis=1)))
        found.append(at[real])
        distances.append(apart[real])
    take = [pa.array(np.concatenate(part)) for part in (rows, found, distances)]
    return pa.table({"id": ids.take(take[0]), "other": others.take(take[1]), "distance": take[2]})


def _choose_cells(rows: DataFrame, n: int, block_rows: int) -> tuple[Cells, DataFrame]:
    """Pivots by hash order, and the rows with ``cell`` and ``reach``, the distance from its pivot."""
    count = min(MOST_PIVOTS, max(1, 4 * n // block_rows))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(count).select("x").toArrow()
    pivots = _points(chosen)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = squared_distances(_points(batch), pivots)
            cell = apart.argmin(axis=1)
            reach = np.sqrt(apart[np.arange(len(cell)), cell])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(reach)], [*batch.schema.names, "cell", "reach"])

    placed = rows.mapInArrow(place, f"id {rows.schema['id'].dataType.simpleString()}, x array<double>, asks boolean, cell long, reach double")
    placed = materialize(rows.sparkSession, placed, "placed-rows")
    most = placed.groupBy("cell").count().agg(F.max("count")).first()[0]
    rings = math.ceil(most / block_rows)
    steps = [(j + 1) / rings for j in range(rings)]
    # One number for each block of rows or so comes to the driver.
    cuts = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("reach").alias("most"), F.percentile_approx("reach", steps).alias("at"))
    radii: list[list[float]] = [[0.0]] * len(pivots)
    for cell in cuts.collect():
        own = math.ceil(cell.n / block_rows)
        radii[cell.cell] = sorted({*(cell.at[round((j + 1) * rings / own) - 1] for j in range(own - 1)), cell.most})
    first = np.concatenate([[0], np.cumsum([len(r) for r in radii])])
    return Cells(pivots, first, np.concatenate(radii)), placed


def _visits(batch: pa.RecordBatch, cells: Cells, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of each block, other than a row's own, that may hold a nearer neighbour."""
    apart = np.sqrt(squared_distances(_points(batch), cells.pivots))
    cell = batch.column("cell").to_numpy()
    limit = np.sqrt(batch.column("last").fill_null(np.inf).to_numpy(zero_copy_only=False))
    if len(cells.pivots) > k:  # pivots are rows too; one of these may be the row itself
        limit = np.minimum(limit, np.partition(apart, k, axis=1)[:, k])
    limit = limit * _MARGIN + 1e-9
    outer = cells.radii[cells.first[1:] - 1]
    between = np.sqrt(squared_distances(cells.pivots, cells.pivots))[cell]
    own = apart[np.arange(len(cell)), cell][:, None]
    # A row of another cell is nearer to that pivot, so it is beyond the plane half way.
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = np.where(between > 0, (apart**2 - own**2) / (2 * between), 0.0)
    row, to = np.nonzero((apart - outer <= limit[:, None]) & (beyond <= limit[:, None]))
    low = cells.block(to, apart[row, to] - limit[row])
    high = cells.block(to, apart[row, to] + limit[row])
    count = high - low + 1
    row, low = np.repeat(row, count), np.repeat(low - np.cumsum(count) + count, count)
    block = low + np.arange(len(row))
    other = block != batch.column("block").to_numpy()[row]
    return row[other], block[other]


def nearest_neighbours(df: DataFrame, key: str, values: str, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows nearest to each row by squared Euclidean distance.

    ``key`` tells rows apart and ``values`` is an array of finite doubles of one length. Returns
    ``id``, ``rank`` (from 1, nearest first), ``other`` and ``distance``, up to the number of other rows. Of equally
    near rows any may be given. Rows of equal values are neighbours at distance 0.

    Where more than ``k`` rows have equal values, ``k + 1`` of them stand for all, in searches
    too, so copies cost nothing however many there are. The blocks that far outliers visit are many,
    but a block's visitors are dealt into groups of bounded size.
    """
    spark = df.sparkSession
    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("id"), F.col(values).alias("x"))
    copy = F.row_number().over(Window.partitionBy("x").orderBy("id"))
    stand_ins = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    stand_ins = materialize(spark, stand_ins, "stand-ins")
    full = stand_ins.groupBy("x").agg(F.array_sort(F.collect_list("id")).alias("ids")).where(F.size("ids") > k)
    full = materialize(spark, full, "repeated-values")
    equal = rows.join(full, "x").select(
        "id", F.posexplode(F.slice(F.array_except("ids", F.array("id")), 1, k)).alias("at", "other")
    )
    equal = equal.select("id", (F.col("at") + 1).alias("rank"), "other", F.lit(0.0).alias("distance"))
    asking = stand_ins.join(full.select("x", F.lit(False).alias("asks")), "x", "left").select(
        "id", "x", F.coalesce("asks", F.lit(True)).alias("asks")
    )
    asking = materialize(spark, asking, "searched-rows")
    n = asking.count()
    if not n:
        return equal
    cells, placed = _choose_cells(asking, n, block_rows)
    sent = spark.sparkContext.broadcast(cells)

    def with_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = sent.value.block(batch.column("cell").to_numpy(), batch.column("reach").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block)], [*batch.schema.names, "block"])

    columns = f"id {kind}, x array<double>, asks boolean, cell long, reach double, block long"
    members = materialize(spark, placed.mapInArrow(with_block, columns), "row-blocks")
    pairs = f"id {kind}, other {kind}, distance double"

    def within(table: pa.Table) -> pa.Table:
        return _nearest(table.filter(table["asks"]), table, k)

    near = materialize(spark, members.groupBy("block").applyInArrow(within, pairs), "block-neighbours")
    last = near.groupBy("id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("last"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 512):
                part = batch.slice(low, 512)
                row, block = _visits(part, sent.value, k)
                taken = part.select(["id", "x"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(block)], ["id", "x", "block"])

    visits = materialize(
        spark,
        members.where("asks").join(last, "id", "left").mapInArrow(visit, f"id {kind}, x array<double>, block long"),
        "block-visits",
    )
    groups = visits.groupBy("block").agg(F.ceil(F.count("*") / (4 * block_rows)).cast("int").alias("groups"))
    visiting = visits.join(groups, "block").select(
        "id", "x", "block", F.pmod(F.xxhash64("id"), "groups").cast("int").alias("part"), F.lit(True).alias("asks")
    )
    visited = members.join(groups, "block").select(
        "id", "x", "block", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), F.lit(False).alias("asks")
    )

    def between(table: pa.Table) -> pa.Table:
        asks = table["asks"].combine_chunks()
        return _nearest(table.filter(asks), table.filter(pa.compute.invert(asks)), k)

    found = near.union(visiting.union(visited).groupBy("block", "part").applyInArrow(between, pairs))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return found.select("id", rank.alias("rank"), "other", "distance").where(F.col("rank") <= k).union(equal)
