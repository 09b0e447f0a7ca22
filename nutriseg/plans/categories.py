"""One k-means model per frequent product category, all fitted together.

Instead of a driver loop over categories, every category's Lloyd iteration
runs in the same Spark job: rows join their category's current centres (at
most k per category), pick the nearest, and one grouped average by
(category, cluster) moves all centres at once. Categories are scaled by
their own standard deviations. Starting centres are the k rows of smallest
seeded hash per category, chosen per (category, hash bucket) first so a
large category is not ranked in a single task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import FEATURES
from ..session import run_dir
from .inputs import finite_food

MIN_ROWS = 10
K = 3
MAX_ITER = 20
SEED = 21
BUCKETS = 64


def _nearest(values: str, centres: str):
    dists = F.transform(
        F.col(centres),
        lambda c: F.struct(
            F.aggregate(
                F.zip_with(F.col(values), c["c"], lambda a, b: (a - b) * (a - b)),
                F.lit(0.0),
                lambda acc, v: acc + v,
            ).alias("d"),
            c["cluster"].alias("cluster"),
        ),
    )
    return F.array_min(dists)


def _gathered(centres: DataFrame) -> DataFrame:
    """One row per category holding its (at most k) centres."""
    return centres.groupBy("categories_en").agg(
        F.array_sort(F.collect_list(F.struct("cluster", "c"))).alias("centres")
    )


def per_category_kmeans(
    spark: SparkSession,
    folder: str,
    k: int = K,
    min_rows: int = MIN_ROWS,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
) -> DataFrame:
    """Label each product of a frequent category with its category's k-means cluster.

    Returns ``(code, categories_en, prediction, distance)``; the centres of
    every category model are saved under the run's folder.
    """
    d = len(FEATURES)
    out = run_dir(spark, "per_category_kmeans")  # also sets the checkpoint folder
    # An infinite value costs its own row only, not the spread of the whole category.
    rows = finite_food(spark, folder)
    sizes = rows.groupBy("categories_en").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.stddev_samp(F.col(f).cast("double")).alias(f"_sd{i}") for i, f in enumerate(FEATURES)],
    ).where(F.col("_n") >= min_rows)
    scaled = rows.join(sizes, "categories_en").select(
        "code",
        "categories_en",
        F.array(
            *[
                F.when(F.coalesce(F.col(f"_sd{i}"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
                    F.col(f).cast("double") / F.col(f"_sd{i}")
                )
                for i, f in enumerate(FEATURES)
            ]
        ).alias("s"),
        F.xxhash64("code", F.lit(seed)).alias("_h"),
    ).where(
        F.forall("s", lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    ).persist(StorageLevel.MEMORY_AND_DISK)

    bucket = F.pmod(F.col("_h"), F.lit(BUCKETS))
    per_bucket = scaled.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("categories_en", "_b").orderBy("_h", "code"))
    ).where(F.col("_r") <= k)
    centres = per_bucket.withColumn(
        "_r", F.row_number().over(Window.partitionBy("categories_en").orderBy("_h", "code"))
    ).where(F.col("_r") <= k).select(
        "categories_en", (F.col("_r") - 1).cast("int").alias("cluster"), F.col("s").alias("c")
    ).checkpoint()

    def assign(current: DataFrame) -> DataFrame:
        return scaled.join(_gathered(current), "categories_en").withColumn("_best", _nearest("s", "centres"))

    for _ in range(max_iter):
        before = centres
        labelled = assign(centres)
        moved = labelled.groupBy("categories_en", F.col("_best.cluster").alias("cluster")).agg(
            F.array(*[F.avg(F.col("s")[i]) for i in range(d)]).alias("c")
        )
        kept = centres.join(moved.select("categories_en", "cluster"), ["categories_en", "cluster"], "left_anti")
        centres = moved.unionByName(kept).checkpoint()
        if centres.exceptAll(before).isEmpty():
            break

    centres.write.mode("errorifexists").parquet(f"{out}/centres")
    final = assign(spark.read.parquet(f"{out}/centres")).select(
        "code",
        "categories_en",
        F.col("_best.cluster").cast("int").alias("prediction"),
        F.col("_best.d").alias("distance"),
    )
    final.write.mode("errorifexists").parquet(f"{out}/labels")
    scaled.unpersist()
    return spark.read.parquet(f"{out}/labels")
