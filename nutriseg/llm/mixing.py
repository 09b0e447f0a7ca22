"""Mixing sources to target weights by systematic sampling.

Every source gets a target, its share of the mix by weight, and every document
of the source the same expected number of copies. The expected copies are summed
along the source, from a random start, and a document is taken once for each whole
number that the running sum passes at it. Documents stand in order of size, so long and short
ones are taken in proportion and the words taken miss the target by about one
long document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

#: Expected copies are counted in units of 2**-30, so that running sums are exact.
_UNIT = 1 << 30


def count_words(text: str) -> Column:
    """Words of a whole text, those between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``, one a source.

    The targets sum to ``share`` times all sizes, in proportion to the weights. None is above
    ``most`` times its source's size: what is over is dealt to the others by weight, again and
    again until all fit. A weight that is null or not above 0 gives the target 0.

    Targets grow with a common level until their source is used up. Were the sources used up
    one after the other, the level each would meet is known from running sums, and the
    highest of these is the right one. The window holds one row a source.
    """
    cap, weight = F.col("source_size") * F.lit(float(most)), F.greatest(F.coalesce("weight", F.lit(0)).cast("double"), F.lit(0.0))
    order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source_size")
    used_up = F.coalesce(F.sum(F.when(weight > 0, cap)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    return (
        sources.withColumn("_level", F.try_divide(total - used_up, left))
        .withColumn("_level", F.max("_level").over(Window.partitionBy()))
        .withColumn("target", F.least(cap, F.coalesce(weight * F.col("_level"), F.lit(0.0))))
        .drop("_level")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often a mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (long, at least 0), ``weights`` has ``source``,
    once each, and ``weight``; null is a source like any other. A source without a weight is not
    taken. Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (see
    :func:`source_targets`) and ``copies``, for every row of ``docs``. No document is taken more than ``most``
    times, rounded up. The same rows give the same mix for the same ``seed``; rows that are
    equal in all three columns are told apart only by their number of copies.

    Places within a source come from one sort of all documents: each sorted run counts its rows
    by source, and the runs before it are added up. So a source of any size is spread over many tasks.
    """
    spark = docs.sparkSession
    ordered = (
        docs.select("doc_id", "source", "size")
        .orderBy("source", "size", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .select("*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("at"))
    )
    ordered = materialize(spark, ordered, "source-order")
    runs = ordered.groupBy("source", "run").agg(
        F.count("*").alias("rows"), F.min("at").alias("first"), F.sum("size").alias("run_size")
    )
    sizes = runs.groupBy("source").agg(F.sum("run_size").alias("source_size"))
    same_source = F.col("s.source").eqNullSafe(F.col("w.source"))
    weighted = sizes.alias("s").join(weights.alias("w"), same_source, "left").select("s.*", "w.weight")
    rate = F.try_divide(F.col("target") * _UNIT, F.col("source_size"))
    targets = source_targets(weighted, share, most).select(
        "source", "source_size", "target", F.coalesce(F.round(rate), F.lit(0.0)).cast("long").alias("rate"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_UNIT)).alias("start"),
    )
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        runs.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "run", "before", "source_size", "target", "rate", "start")
    )
    # Only the part of the running sum after the point matters for what is passed next.
    passed = f"(pmod(pmod(at + before, {_UNIT}) * rate + start, {_UNIT}) + rate) div {_UNIT}"
    return (
        ordered.alias("d")
        .join(places.alias("p"), (F.col("d.run") == F.col("p.run")) & F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("doc_id", "d.source", "size", "source_size", "target", F.expr(passed).alias("copies"))
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as ``copies`` says, numbered by ``copy`` from 1."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).drop("copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 3, 1, 2, 3, 1, 2 and so on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    docs = materialize(spark, docs, "document-sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weights = docs.select("source").distinct().withColumn("weight", F.element_at(F.array(F.lit(2), F.lit(3), F.lit(1)), place + 1))
    return mix_sources(docs, weights, share=1.5).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
