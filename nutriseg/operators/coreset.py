"""A small weighted sample that stands for all rows in k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .clustering import kmeans_assign, kmeans_fit, value_columns

#: Centres of the rough clustering that tells which rows matter.
ROUGH_CENTRES = 16


def kmeans_coreset(df: DataFrame, key: str, values: str, size: int, seed: int = 0) -> DataFrame:
    """Draw at most ``size`` rows, each with the number of rows that it stands for.

    ``key`` tells rows apart and ``values`` is an array of finite doubles of one length. Returns ``key`` and ``weight``.
    Weighted sums over the sample, such as the cost of any centres, are near those over all rows. Up to ``size`` rows are
    all returned with weight 1, and the same rows always give the same sample.

    A row matters by its share in the cost of a rough clustering, and by its share in its cluster, so that neither outliers
    nor small clusters are lost. Each row's importance is divided by a random number from 0 to 1, and the greatest results
    win. The next one below them is the bar: a row of less importance got over it by luck, and stands for others
    in proportion. Each task sends its best ``size`` rows to the one that merges them.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    rows = materialize(df.sparkSession, df.select(F.col(key).alias("key"), F.col(values).alias("x")), "sampled-rows")
    first = rows.first()
    if first is None:
        return df.select(key, F.lit(1.0).alias("weight"))
    rough = kmeans_fit(rows, "x", k=ROUGH_CENTRES, max_iter=5, seed=seed)
    placed = kmeans_assign(rows, value_columns(rows, "x", len(first.x)), rough.centres).select("key", "prediction", "distance")
    placed = materialize(df.sparkSession, placed, "roughly-clustered")
    clusters = placed.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("cost"))
    found = clusters.collect()
    cost = sum(c.cost for c in found) or 1.0
    importance = F.col("distance") / F.lit(cost) + 1 / (F.col("n") * F.lit(len(found)))
    luck = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    best = (
        placed.join(F.broadcast(clusters.select("prediction", "n")), "prediction")
        .select("key", importance.alias("importance"), (importance / luck).alias("priority"))
        .orderBy(F.desc("priority"), "key")
        .limit(size + 1)
    )
    best = materialize(df.sparkSession, best, "best-rows")
    least = best.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("priority"), F.col("key"))).alias("row")).first()
    if least.n <= size:
        return best.select(F.col("key").alias(key), F.lit(1.0).alias("weight"))
    bar = least.row.priority
    return best.orderBy(F.desc("priority"), "key").limit(size).select(
        F.col("key").alias(key), F.greatest(F.lit(1.0), F.lit(bar) / F.col("importance")).alias("weight")
    )
