"""Jobs that apply saved clustering models to the product table.

A saved model is its scaler statistics and centres (a few hundred numbers).
Rows are scaled as ``x / std`` and labelled with the nearest centre in one
projection over the scan; reports then aggregate. Rows whose scaled values
are not finite are left out of the model's space.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.distance import with_nearest
from ..functions.sqltext import ident
from ..functions.features import all_finite
from ..operators.clustering import lloyd, silhouette_rows
from ..schema import FEATURES
from ..session import materialize
from ..sources.models import SavedModel, load_scaler, read_saved_model
from ..sources.tables import read_table
from .inputs import complete_food, model_values, ranked_centres, saved_models, scored, with_scaled

MODEL = 1


def _model(spark: SparkSession, folder: str, model_id: int = MODEL) -> SavedModel:
    models = saved_models(spark, folder)
    if model_id not in models:
        raise KeyError(f"no saved model {model_id}")
    return models[model_id]


def stored_model(
    spark: SparkSession, folder: str, model_id: int = MODEL, saved_in: str | None = None
) -> SavedModel:
    """A model saved by a training job under ``saved_in``, or one of the folder's model tables."""
    return read_saved_model(spark, saved_in)[model_id] if saved_in else _model(spark, folder, model_id)


def _all_models_long(
    rows: DataFrame, models: dict[int, SavedModel], keep: list[str], with_values: bool = False
) -> DataFrame:
    """One row per (row, model) with the model's label, from a single scan.

    With ``with_values`` each row also carries its scaled values as ``_v``.
    """
    df = rows
    parts = []
    for m in models.values():
        tag = str(m.model_id)
        vals = model_values(m)
        names = [f"_s{tag}_{i}" for i in range(len(vals))]
        df = df.selectExpr("*", *[f"{v} AS {n}" for v, n in zip(vals, names, strict=True)])
        df = df.withColumn(f"_ok{tag}", all_finite(names))
        df = with_nearest(df, names, m.centres, out=f"_n{tag}", tag=tag)
        if with_values:
            df = df.selectExpr("*", f"array({', '.join(names)}) AS _v{tag}")
        df = df.drop(*names)
        value = f", '_v', _v{tag}" if with_values else ""
        parts.append(
            f"named_struct('model_id', CAST({m.model_id} AS BIGINT), 'k', {m.k}, 'ok', _ok{tag}, "
            f"'prediction', CAST(_n{tag}.cluster AS INT), 'distance', _n{tag}.distance{value})"
        )
    return (
        df.selectExpr(*[ident(c) for c in keep], f"inline(array({', '.join(parts)}))")
        .where(F.col("ok"))
        .drop("ok")
    )


def _per_model(spark: SparkSession, models: dict[int, SavedModel], report: DataFrame) -> DataFrame:
    """One row per saved model with its ``k`` and, where it scored rows, its report."""
    listed = spark.createDataFrame([(m.model_id, m.k) for m in models.values()], "model_id bigint, k int")
    return listed.join(report, "model_id", "left")


def assign_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every complete product under each saved model."""
    models = saved_models(spark, folder)
    long = _all_models_long(complete_food(spark, folder), models, ["code"])
    return long.select("code", "model_id", "prediction", "distance")


def kmeans_cost_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares, rows and empty clusters per saved model."""
    models = saved_models(spark, folder)
    long = _all_models_long(complete_food(spark, folder), models, [])
    report = long.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("distance").alias("cost"),
        F.count_distinct("prediction").alias("used"),
    )
    return _per_model(spark, models, report).selectExpr(
        "model_id", "k", "coalesce(rows, 0) AS rows", "coalesce(cost, 0) AS cost",
        "CAST(k - coalesce(used, 0) AS INT) AS empty_clusters",
    )


def _silhouette_of_model(rows: DataFrame, m: SavedModel) -> tuple[DataFrame, DataFrame]:
    sc, cols = scored(rows, m)
    sc = sc.select("code", "prediction", *cols).persist(StorageLevel.MEMORY_AND_DISK)
    return silhouette_rows(sc, cols, "prediction"), sc


def silhouette_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of each saved model's labelling.

    Every model's scaled rows sit in one long table, so the three silhouette
    passes run once for all models rather than once per model.
    """
    models = saved_models(spark, folder)
    d = len(next(iter(models.values())).features)
    long = _all_models_long(complete_food(spark, folder), models, [], with_values=True)
    long = long.persist(StorageLevel.MEMORY_AND_DISK)
    per = silhouette_rows(long, [f"_v[{i}]" for i in range(d)], "prediction", group="model_id")
    result = per.groupBy(F.col("_g").alias("model_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cluster").cast("int").alias("clusters"),
        F.avg("s").alias("silhouette"),
    )
    result = _per_model(spark, models, result).selectExpr(
        "model_id", "coalesce(rows, 0) AS rows", "coalesce(clusters, 0) AS clusters", "silhouette"
    )
    result = materialize(spark, result, "silhouette_saved_model")
    long.unpersist()
    return result


def silhouette_per_cluster(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """Size and mean silhouette of each non-empty cluster of one saved model."""
    m = _model(spark, folder, model_id)
    per, cached = _silhouette_of_model(complete_food(spark, folder), m)
    result = (
        per.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("size"), F.avg("s").alias("silhouette"))
        .select(F.col("cluster").cast("int"), "size", "silhouette")
    )
    result = materialize(spark, result, "silhouette_per_cluster")
    cached.unpersist()
    return result


def silhouette_stored_labels(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """Silhouette of the labels stored in the product table, in a model's scaled space.

    Only the model's scaler is needed: the stored labels are the clusters.
    """
    m = load_scaler(read_table(spark, folder, "scaler_stats"), model_id)
    rows = complete_food(spark, folder, extra=["prediction"]).where(F.col("prediction").isNotNull())
    rows = rows.withColumnRenamed("prediction", "stored")
    sc, cols = with_scaled(rows, m)
    sc = sc.where(F.col("finite")).select("stored", *cols).persist(StorageLevel.MEMORY_AND_DISK)
    per = silhouette_rows(sc, cols, "stored")
    result = per.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cluster").cast("int").alias("clusters"),
        F.avg("s").alias("silhouette"),
    )
    result = materialize(spark, result, "silhouette_stored_labels")
    sc.unpersist()
    return result


def lloyd_from_saved_centres(
    spark: SparkSession, folder: str, model_id: int = MODEL, iterations: int = 10
) -> DataFrame:
    """Refine a saved model's centres with Lloyd iterations over all complete products."""
    m = _model(spark, folder, model_id)
    sc, cols = scored(complete_food(spark, folder), m)
    data = sc.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    step = lloyd(data, cols, m.centres, iterations)
    data.unpersist()
    return spark.createDataFrame(
        [
            (j, list(c), int(n), float(cost))
            for j, (c, n, cost) in enumerate(zip(step.centres, step.sizes, step.costs, strict=True))
        ],
        "cluster int, center array<double>, size bigint, cost double",
    )


def cluster_profiles(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """Size and mean, min and max raw nutrient values of each saved-model cluster."""
    m = _model(spark, folder, model_id)
    sc, _ = scored(complete_food(spark, folder), m)
    aggs = ["count(1) AS size"]
    for i, f in enumerate(FEATURES):
        x = f"CAST({ident(f)} AS DOUBLE)"
        aggs += [f"avg({x}) AS a{i}", f"min({x}) AS lo{i}", f"max({x}) AS hi{i}"]
    wide = sc.groupBy("prediction").agg(*[F.expr(a) for a in aggs])
    cells = ", ".join(f"'{f}', a{i}, lo{i}, hi{i}" for i, f in enumerate(FEATURES))
    return wide.selectExpr(
        "prediction AS cluster", "size", f"stack({len(FEATURES)}, {cells}) AS (feature, mean, min, max)"
    ).select("cluster", "feature", "size", "mean", "min", "max")


def cluster_category_mix(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """Category make-up of each saved-model cluster: rows and share per category."""
    m = _model(spark, folder, model_id)
    sc, _ = scored(complete_food(spark, folder), m)
    counts = sc.groupBy("prediction", "categories_en").agg(F.count(F.lit(1)).alias("n"))
    # One row per cluster: at most k rows, so the broadcast is bounded by the model.
    totals = counts.groupBy("prediction").agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(totals), "prediction").select(
        F.col("prediction").alias("cluster"),
        "categories_en",
        "n",
        (F.col("n") / F.col("total")).cast("double").alias("share"),
    )


def farthest_from_centre(
    spark: SparkSession, folder: str, model_id: int = MODEL, top: int = 100
) -> DataFrame:
    """The ``top`` complete products farthest from their saved-model centre."""
    m = _model(spark, folder, model_id)
    sc, _ = scored(complete_food(spark, folder), m)
    order = [F.col("distance").desc(), F.col("code").asc()]
    head = sc.select("code", "product_name", "prediction", "distance").orderBy(*order).limit(top)
    # The window runs over at most ``top`` rows.
    w = Window.orderBy(*order)
    return head.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "code",
        "product_name",
        "prediction",
        "distance",
    )


def centre_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Squared distance between each pair of centres of every saved model.

    Centres are model parameters (k per model), so the pairing is k^2 per
    model and independent of the data volume.
    """
    from ..sources.tables import read_table

    c = read_table(spark, folder, "cluster_centres").select("model_id", "cluster", "center").distinct()
    a = c.select("model_id", F.col("cluster").alias("a"), F.col("center").alias("ca"))
    b = c.select("model_id", F.col("cluster").alias("b"), F.col("center").alias("cb"))
    pairs = a.join(b, "model_id").where(F.col("a") < F.col("b"))
    sq = F.aggregate(
        F.zip_with("ca", "cb", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )
    return pairs.select("model_id", "a", "b", sq.alias("distance"))


def stored_vs_assigned_labels(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """Cross-tabulation of stored labels against a saved model's assignment."""
    m = _model(spark, folder, model_id)
    rows = complete_food(spark, folder, extra=["prediction"]).withColumnRenamed("prediction", "stored")
    sc, _ = scored(rows, m)
    return sc.groupBy("stored", F.col("prediction").alias("assigned")).agg(
        F.count(F.lit(1)).alias("n")
    )


def nearest_centre_margin(spark: SparkSession, folder: str, model_id: int = MODEL) -> DataFrame:
    """Nearest and second-nearest centre distances of every complete product."""
    m = _model(spark, folder, model_id)
    sc, cols = scored(complete_food(spark, folder), m)
    r = ranked_centres(cols, m)
    out = sc.select("code", r.alias("r")).select(
        "code",
        F.col("r")[0].alias("n1"),
        # A one-centre model has no second centre: null rather than an error.
        F.try_element_at("r", F.lit(2)).alias("n2"),
    )
    return out.select(
        "code",
        F.col("n1.cluster").cast("int").alias("prediction"),
        F.col("n2.cluster").cast("int").alias("second"),
        F.col("n1.distance").alias("d1"),
        F.col("n2.distance").alias("d2"),
        (F.col("n2.distance") - F.col("n1.distance")).alias("margin"),
    )
