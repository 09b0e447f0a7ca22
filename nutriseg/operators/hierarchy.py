"""Nested clusters, from coarse to fine.

All rows are first put into many small clusters, each known by its size and mean. The
two clusters whose union adds least to the cost are joined, again and again. What is left at
each number of clusters is one cut of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .clustering import kmeans_fit
from .neighbours import squared_distances

#: Small clusters that the tree is built from. Their means are all that reaches the driver.
LEAVES = 256


def join_clusters(sizes: np.ndarray, means: np.ndarray, cuts: Sequence[int]) -> np.ndarray:
    """The label of each cluster in each cut, after joining those whose union costs least (Ward's rule).

    Labels count from 0 by the first cluster that has them. A cut into more clusters than there are leaves each alone.
    """
    sizes, means = sizes.astype(float), means.astype(float)
    member = np.arange(len(sizes))
    labels = np.zeros((len(sizes), len(cuts)), np.int32)
    apart = squared_distances(means, means) * (sizes[:, None] * sizes / (sizes[:, None] + sizes))
    np.fill_diagonal(apart, np.inf)
    for left in range(len(sizes), 0, -1):
        for at, cut in enumerate(cuts):
            if left == min(cut, len(sizes)):
                labels[:, at] = np.unique(member, return_inverse=True)[1]
        if left == 1:
            break
        a, b = sorted(np.unravel_index(apart.argmin(), apart.shape))
        means[a] = (sizes[a] * means[a] + sizes[b] * means[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        member[member == b] = a
        apart[b] = apart[:, b] = np.inf
        alive = np.unique(member)
        alive = alive[alive != a]
        between = squared_distances(means[alive], means[a : a + 1])[:, 0] * sizes[alive] * sizes[a] / (sizes[alive] + sizes[a])
        apart[a, alive] = apart[alive, a] = between
    return labels


def nested_clusters(df: DataFrame, key: str, values: str, cuts: Sequence[int], leaves: int = LEAVES, seed: int = 0) -> DataFrame:
    """Label each row in nested clusterings of ``cuts`` clusters, each from 0 up.

    ``values`` is an array of finite doubles of one length. Returns ``key`` and ``labels``, one for each cut. A cluster of a
    finer cut lies wholly within one of each coarser cut. There are fewer clusters than asked for only if there are fewer
    distinct rows. Rows of equal values are never parted.
    """
    spark = df.sparkSession
    rows = materialize(spark, df.select(F.col(key).alias("key"), F.col(values).alias("x")), "rows-to-nest")
    centres = [r.x for r in rows.select("x").distinct().limit(leaves + 1).collect()]
    if not centres:
        return df.select(key, F.array().cast("array<int>").alias("labels"))
    if len(centres) > leaves:
        centres = kmeans_fit(rows, "x", k=leaves, seed=seed).centres
    centres = np.array(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            leaf = squared_distances(x, centres).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    schema = f"key {df.schema[key].dataType.simpleString()}, x array<double>, leaf long"
    placed = materialize(spark, rows.mapInArrow(place, schema), "rows-by-leaf")
    means = [F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(centres.shape[1])]
    found = placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), *means).orderBy("leaf").collect()
    labels = join_clusters(np.array([r.n for r in found]), np.array([r[2:] for r in found]), cuts)
    tree = spark.createDataFrame([(r.leaf, own.tolist()) for r, own in zip(found, labels)], "leaf long, labels array<int>")
    return placed.join(F.broadcast(tree), "leaf").select(F.col("key").alias(key), "labels")
