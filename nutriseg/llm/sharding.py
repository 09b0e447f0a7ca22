"""Sharding documents along a Hilbert curve through their metadata.

Each metadata column is cut at its quantiles into 16 steps. The steps of a
document are the coordinates of a cell, and a Hilbert curve visits all cells so
that neighbours on it differ little in every column. Documents sorted by their
place on the curve and cut into equal runs give shards that cover a narrow range
of each column, so a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

_BITS = 4
#: The table of all cells has 16 to this power rows, at most.
MOST_DIMENSIONS = 5


def curve_index(cell: tuple[int, ...], bits: int = _BITS) -> int:
    """Place of a cell on the Hilbert curve through a grid of ``2**bits`` steps a side."""
    x, top = list(cell), 1 << (bits - 1)
    # Undo the turns and mirrorings of the sub-cubes, from the largest to the smallest.
    step = top
    while step > 1:
        for k in range(len(x)):
            if x[k] & step:
                x[0] ^= step - 1
            else:
                swap = (x[0] ^ x[k]) & (step - 1)
                x[0] ^= swap
                x[k] ^= swap
        step >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip, step = 0, top
    while step > 1:
        if x[-1] & step:
            flip ^= step - 1
        step >>= 1
    index = 0
    for bit in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | ((value ^ flip) >> bit & 1)
    return index


def _in_order(df: DataFrame, order: list[Column], rows: Column) -> DataFrame:
    """Sort ``df`` and add where each row stands.

    ``run`` is its sorted partition and ``at`` its place there. ``earlier`` is the sum of ``rows`` over all partitions
    before, and ``total`` that over all.
    """
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("at"))
    ordered = materialize(df.sparkSession, ordered, "curve-order")
    runs = ordered.groupBy("run").agg(F.sum(rows).alias("own"), F.min("at").alias("first"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "run", "first", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("earlier"),
        F.sum("own").over(Window.partitionBy()).alias("total"),
    )
    return ordered.join(F.broadcast(runs), "run").withColumn("at", F.col("at") - F.col("first"))


def _text_cuts(df: DataFrame, name: str) -> list[str]:
    """The values, compared whole, at which a text column is cut into steps of about equally many rows."""
    counts = df.select(F.col(name).alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    upto = F.col("earlier") + F.sum("n").over(Window.partitionBy("run").orderBy("at"))
    totals = _in_order(counts, [F.col("value")], F.col("n")).withColumn("upto", upto)
    steps = 1 << _BITS
    at_cut = totals.where(f"{steps} * (upto - n) div total < least({steps} * upto div total, {steps - 1})")
    return [r.value for r in at_cut.select("value").collect()]


def _cell(df: DataFrame, dimensions: list[str]) -> Column:
    """Number of the grid's cell that holds a row. Nulls are in the first step of their column."""
    texts = [c for c in dimensions if isinstance(df.schema[c].dataType, T.StringType)]
    cuts = {c: _text_cuts(df, c) for c in texts}
    numbers = [c for c in dimensions if c not in cuts]
    if numbers:
        steps = [k / (1 << _BITS) for k in range(1, 1 << _BITS)]
        found = df.agg(*(F.percentile_approx(F.col(c).cast("double"), steps, 2000) for c in numbers)).first()
        cuts |= {c: own or [] for c, own in zip(numbers, found)}
    cell = F.lit(0)
    for name in dimensions:
        value = F.col(name) if name in texts else F.col(name).cast("double")
        cell = cell * (1 << _BITS)
        for cut in cuts[name]:
            cell = cell + F.coalesce(value > F.lit(cut), F.lit(False)).cast("int")
    return cell


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int, order: list[str]) -> DataFrame:
    """Deal all rows into shards 0 to ``shards - 1`` along the curve through one to five ``dimensions``.

    Adds ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard);
    columns of those names are replaced. The shards' row counts differ by one
    at most. ``order`` names the columns that order rows of one cell; together
    they should tell rows apart, for the result to be the same each time. Rows
    with nulls count as least in that column. An empty table stays empty.
    """
    if not 1 <= len(dimensions) <= MOST_DIMENSIONS:
        raise ValueError(f"give one to {MOST_DIMENSIONS} dimensions")
    df = df.drop("shard", "slot")
    cells = df.sparkSession.createDataFrame(
        [
            (sum(c << (_BITS * (len(xs) - 1 - k)) for k, c in enumerate(xs)), curve_index(xs))
            for xs in product(range(1 << _BITS), repeat=len(dimensions))
        ],
        "cell int, curve int",
    )
    # The columns travel as one, so their names cannot clash with those used here.
    placed = df.select(F.struct("*").alias("row"), _cell(df, dimensions).alias("cell")).join(F.broadcast(cells), "cell")
    ranked = _in_order(placed.select("row", "curve"), [F.col("curve"), *(F.col("row")[c] for c in order)], F.lit(1))
    return (
        ranked.withColumn("rank", F.col("earlier") + F.col("at"))
        .withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)"))
        .withColumn("slot", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}"))
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N`` under the new folder ``path``."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards by source, language and size."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return hilbert_shards(docs, ["source", "lang", "size"], 24, ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
