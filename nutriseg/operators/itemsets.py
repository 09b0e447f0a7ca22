"""Sets of items that often occur together.

Rows are kept as bits, one for each frequent item. The number of rows that hold a
set is then the number of bits left when its items' bits are combined, and
the numbers of separate blocks of rows add up. So each size of set takes one pass over a
small table, in time in proportion to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Items of rows that a task gathers before it turns them into bits, about.
BLOCK_ITEMS = 1 << 19
#: Bits that one block holds at most, unless 64 rows take more.
BLOCK_BITS = 1 << 24


def _bit_blocks(batches: Iterator[pa.RecordBatch], n_items: int) -> Iterator[pa.RecordBatch]:
    """Turn ``row`` and ``item`` numbers, a row's items one after the other, into blocks of bits by item and row."""
    width = max(64, BLOCK_BITS // n_items // 64 * 64)

    def blocks(row: np.ndarray, item: np.ndarray) -> Iterator[pa.RecordBatch]:
        number = np.cumsum(np.diff(row, prepend=row[:1]) != 0)
        for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
            a, b = np.searchsorted(number, [first, first + width])
            bits = np.zeros((n_items, -(-(int(number[b - 1]) + 1 - first) // 64) * 64), bool)
            bits[item[a:b], number[a:b] - first] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())], ["bits"])

    rows, items, size = [], [], 0
    for batch in batches:
        rows.append(batch.column("row").to_numpy())
        items.append(batch.column("item").to_numpy())
        size += batch.num_rows
        if size >= BLOCK_ITEMS:
            row, item = np.concatenate(rows), np.concatenate(items)
            # The next batch may go on with the last row.
            whole = int(np.flatnonzero(row != row[-1])[-1]) + 1 if row[0] != row[-1] else 0
            yield from blocks(row[:whole], item[:whole])
            rows, items, size = [row[whole:]], [item[whole:]], len(row) - whole
    if rows:
        yield from blocks(np.concatenate(rows), np.concatenate(items))


def _larger_sets(blocks: DataFrame, n_items: int, sets: np.ndarray) -> DataFrame:
    """Count the rows that hold each set of one item more.

    ``sets`` are all frequent sets of one size, as ascending item numbers in order. Two that differ
    only in their last item make a larger one; no other can be frequent.
    """
    fresh = np.flatnonzero((sets[1:, :-1] != sets[:-1, :-1]).any(axis=1)) + 1
    bounds = np.concatenate([[0], fresh, [len(sets)]])
    stop = np.repeat(bounds[1:], np.diff(bounds))
    partners = stop - np.arange(len(sets)) - 1
    ends = np.cumsum(partners)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(ends[-1], np.int64)
        for batch in batches:
            for block in batch.column("bits"):
                bits = np.frombuffer(block.as_buffer(), np.uint8).reshape(n_items, -1).view(np.uint64)
                for k in np.flatnonzero(partners):
                    own = np.bitwise_and.reduce(bits[sets[k]], axis=0)
                    both = np.bitwise_count(bits[sets[k + 1 : stop[k], -1]] & own)
                    rows[ends[k] - partners[k] : ends[k]] += both.sum(axis=1, dtype=np.int64)
        for some in np.array_split(np.flatnonzero(rows), 1 + len(rows) // (1 << 16)):
            k = np.searchsorted(ends, some, "right")
            last = sets[k + 1 + some - (ends[k] - partners[k]), -1]
            items = np.column_stack([sets[k], last]).astype(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(items.ravel()), items.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, pa.array(rows[some])], ["items", "rows"])

    return blocks.mapInArrow(run, "items array<int>, rows long").groupBy("items").agg(F.sum("rows").alias("rows"))


def frequent_sets(baskets: DataFrame, items: str, least_rows: int = 20, least_percent: int = 2) -> DataFrame:
    """All sets of two or more items that at least so many rows, and so many in a hundred rows, hold.

    ``items`` is an array column; repeats in a row count once and nulls not at all. Rows with a null or
    empty array count as rows. Returns ``items`` in ascending order, ``rows`` that hold them all, and
    ``share`` of all rows.

    No task sees all rows. Every task gets the items that are frequent by themselves, at most
    ``100 / least_percent`` times the mean number of items in a row, and the frequent sets of one size
    at a time, as numbers. Only these sets reach the driver.
    """
    if not 0 < least_percent <= 100:
        raise ValueError("least_percent must be from 1 to 100")
    spark = baskets.sparkSession
    own = F.array_compact(F.array_distinct(F.coalesce(items, F.array().cast(baskets.schema[items].dataType))))
    baskets = baskets.select(own.alias("items"))
    n = baskets.count()
    least = max(least_rows, -(-n * least_percent // 100), 1)
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least)
    names = materialize(spark, counts.agg(F.array_sort(F.collect_list("item")).alias("names")), "frequent-items")
    n_items = names.select(F.size("names")).first()[0]
    found = []
    if n_items > 1:
        numbers = names.select(F.posexplode("names").alias("number", "name"))
        held = (
            baskets.withColumn("row", F.monotonically_increasing_id())
            .select("row", F.explode("items").alias("name"))
            .join(F.broadcast(numbers), "name")
            .select("row", F.col("number").alias("item"))
        )
        blocks = materialize(spark, held.mapInArrow(lambda b: _bit_blocks(b, n_items), "bits binary"), "item-bits")
        sets = np.arange(n_items)[:, None]
        while len(sets) > 1:
            larger = _larger_sets(blocks, n_items, sets).where(F.col("rows") >= least)
            found.append(materialize(spark, larger, "frequent-sets"))
            size = sets.shape[1] + 1
            sets = found[-1].select("items").toArrow()["items"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            sets = sets[np.lexsort(sets.T[::-1])]
    if not found:
        return baskets.where("false").select("items", F.lit(0).cast("long").alias("rows"), F.lit(0.0).alias("share"))
    return reduce(DataFrame.union, found).crossJoin(F.broadcast(names)).select(
        F.transform("items", lambda number: F.get("names", number)).alias("items"), "rows", (F.col("rows") / F.lit(n)).alias("share")
    )
