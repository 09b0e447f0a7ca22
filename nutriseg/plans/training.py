"""Training jobs: fit k-means on the feature mart, label, score, save, write back.

The pipeline mirrors the product team's training run: build the capped,
scaled feature mart; fit k-means with MLlib; label each row with the nearest
fitted centre; log the silhouette; save centres with the scaler state; and
upsert the labels into the keyed product table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clustering import (
    Fit,
    kmeans_assign,
    kmeans_fit as fit_kmeans,
    silhouette,
    silhouette_rows,
    value_columns,
)
from ..operators.features import (
    Scaler,
    assemble_features,
    complete_rows,
    feature_mart,
    fit_scaler,
    preview,
    scale_features,
    training_order,
)
from ..schema import FEATURES, FOOD_ROLES, Roles
from ..session import materialize, run_dir
from ..sources.keyed import VersionedTable, upsert_predictions
from ..sources.models import SavedModel, model_tables, read_saved_model, save_model
from ..sources.tables import table_path
from .export_jobs import ingested_export
from .inputs import complete_food, finite, finite_food, food, scored
from .saved_models import stored_model

log = logging.getLogger(__name__)

K = 5
MAX_ITER = 20
SEED = 21
SIZE = 10000


def _mart(spark: SparkSession, folder: str, size: int | None) -> tuple[DataFrame, Scaler]:
    return feature_mart(
        complete_food(spark, folder), FOOD_ROLES, size=size, order_by=training_order("code")
    )


def _save(spark: SparkSession, path: str, scaler: Scaler, fit: Fit, model_id: int = 1) -> None:
    scaler_df, centres_df = model_tables(
        spark,
        model_id,
        scaler.features,
        list(zip(scaler.n, scaler.means, scaler.stds, strict=True)),
        fit.centres,
    )
    save_model(path, scaler_df, centres_df, fit.model)


def _label(df: DataFrame, fit: Fit) -> DataFrame:
    d = len(FEATURES)
    return kmeans_assign(df, value_columns(df, "scaled_features", d), fit.centres)


def kmeans_fit(
    spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED,
    size: int = SIZE, save_to: str | None = None,
) -> DataFrame:
    """Fit k-means on the capped, scaled training rows; return centres and sizes.

    The model (centres, feature order, scaler std) replaces any earlier one
    under ``save_to``, by default a place of its own in the run's folder.
    """
    mart, scaler = _mart(spark, folder, size)
    fit = fit_kmeans(mart, "scaled_features", k=k, max_iter=max_iter, seed=seed)
    _save(spark, save_to or f"{run_dir(spark, 'kmeans_fit')}/model", scaler, fit)
    sizes = {
        int(r.prediction): int(r["count"])
        for r in _label(mart, fit).groupBy("prediction").count().collect()
    }
    mart.unpersist()
    return spark.createDataFrame(
        [(j, list(c), sizes.get(j, 0)) for j, c in enumerate(fit.centres)],
        "cluster int, center array<double>, size bigint",
    )


def kmeans_fit_full_table(
    spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED
) -> DataFrame:
    """Fit on every complete product, scaled by whole-table statistics; label all.

    The centres, feature order and std are saved as a side output.
    """
    rows = assemble_features(complete_food(spark, folder), FEATURES)
    scaler = fit_scaler(rows, FEATURES)
    data = scale_features(rows, scaler).select("code", "scaled_features").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    fit = fit_kmeans(data, "scaled_features", k=k, max_iter=max_iter, seed=seed)
    path = f"{run_dir(spark, 'kmeans_fit_full_table')}/model"
    _save(spark, path, scaler, fit)
    labels = _label(data, fit).select("code", "prediction")
    out = f"{path}/labels"
    labels.write.mode("errorifexists").parquet(out)
    data.unpersist()
    return spark.read.parquet(out)


def kmeans_k_sweep(
    spark: SparkSession, folder: str, ks: range = range(2, 11), max_iter: int = MAX_ITER,
    seed: int = SEED, size: int | None = None,
) -> DataFrame:
    """Fit k-means for each k on the training rows; report cost and silhouette.

    The training rows are all complete products with finite features, or the first
    ``size`` of them in training order.

    One persisted mart serves every fit. The labellings of all k then sit in
    one long table, so the cost (within-cluster sum of squares of the exact
    nearest-centre labelling) and the squared-Euclidean silhouette of every k
    come from one shared set of passes.
    """
    mart, _ = feature_mart(finite_food(spark, folder), FOOD_ROLES, size=size, order_by=training_order("code"))
    d = len(FEATURES)
    vals = value_columns(mart, "scaled_features", d)
    fits = {k: fit_kmeans(mart, "scaled_features", k=k, max_iter=max_iter, seed=seed) for k in ks}
    parts = [
        kmeans_assign(mart.select("scaled_features"), vals, fit.centres).selectExpr(
            f"{k} AS k", "prediction", "distance", "scaled_features"
        )
        for k, fit in fits.items()
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.persist(StorageLevel.MEMORY_AND_DISK)
    sil = silhouette_rows(long, vals, "prediction", group="k")
    scores = {int(r["_g"]): r.s for r in sil.groupBy("_g").agg(F.avg("s").alias("s")).collect()}
    costs = {int(r.k): float(r.c) for r in long.groupBy("k").agg(F.sum("distance").alias("c")).collect()}
    long.unpersist()
    mart.unpersist()
    return spark.createDataFrame(
        [(k, len(f.centres), f.iterations, costs[k], scores.get(k)) for k, f in fits.items()],
        "k int, centres int, iterations int, cost double, silhouette double",
    )


def product_store(spark: SparkSession, folder: str, job: str) -> VersionedTable:
    """A keyed product table for this run, starting from the folder's ``food`` table.

    The folder's table is only read; labels are written beside it.
    """
    return VersionedTable(spark, f"{run_dir(spark, job)}/food", base=table_path(spark, folder, "food"))


@dataclass(frozen=True)
class TrainingResult:
    """Labels of the training rows, the fitted centres, and the silhouette."""

    labels: DataFrame
    centres: tuple[tuple[float, ...], ...]
    silhouette: float | None
    stored: DataFrame


def cluster_table(
    spark: SparkSession,
    table: DataFrame,
    store: VersionedTable,
    save_to: str,
    roles: Roles = FOOD_ROLES,
    size: int | None = SIZE,
    k: int = K,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
) -> TrainingResult:
    """The training job over any wide table given its column roles.

    Builds the feature mart (capped at ``size``), fits k-means, labels each
    mart row with its nearest fitted centre, logs the silhouette and a
    20-row preview, saves centres with the scaler state under ``save_to``
    (replacing an earlier model), and upserts ``(key, prediction)`` into the
    keyed ``store``.
    """
    key = roles.key
    mart, scaler = feature_mart(table, roles, size=size, order_by=training_order(key))
    fit = fit_kmeans(mart, "scaled_features", k=k, max_iter=max_iter, seed=seed)
    d = len(roles.features)
    labelled = kmeans_assign(mart, value_columns(mart, "scaled_features", d), fit.centres)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    sil = silhouette(labelled, value_columns(labelled, "scaled_features", d), "prediction")
    log.info("Silhouette score: %s", sil.score)
    for r in preview(labelled.select(*roles.ids, "prediction"), [key]).collect():
        log.info("%s", r)
    _save(spark, save_to, scaler, fit)
    stored = upsert_predictions(store, labelled.select(key, "prediction"))
    labels = materialize(spark, labelled.select(*roles.ids, "prediction"), "cluster_table")
    labelled.unpersist()
    mart.unpersist()
    return TrainingResult(labels, fit.centres, sil.score, stored)


def train_food_clusters(
    spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED,
    size: int = SIZE, save_to: str | None = None,
) -> DataFrame:
    """The training run: mart, fit, label, silhouette, save, write labels back.

    Returns ``(code, product_name, prediction)`` for the mart rows, with the
    label read back from the updated product table. The model replaces any earlier
    one under ``save_to`` (by default in the run's folder), from where the scoring jobs
    take it. The folder's product table is only read: its labels are kept under the run's
    folder. With an existing store, call :func:`cluster_table` directly.
    """
    store = product_store(spark, folder, "train_food_clusters")
    save_to = save_to or f"{store.root.rsplit('/', 1)[0]}/model"
    result = cluster_table(
        spark, complete_food(spark, folder), store, save_to,
        size=size, k=k, max_iter=max_iter, seed=seed,
    )
    return result.labels.select("code", "product_name").join(
        result.stored.select("code", "prediction"), "code"
    )


def score_into_store(
    spark: SparkSession, products: DataFrame, store: VersionedTable, model: SavedModel, job: str
) -> DataFrame:
    """Label the complete rows of ``products`` with ``model`` and upsert the labels.

    Rows with an infinite scaled value get a null label (clearing any stored
    one). A label depends on its own row alone and ``products`` holds a code once, so
    nothing is joined or shuffled. Returns ``(code, prediction, distance)`` as stored.
    """
    rows = complete_rows(products, FOOD_ROLES)
    sc, _ = scored(rows, model, keep_infinite=True)
    scores = materialize(spark, sc.select("code", "prediction", "distance"), job)
    store.set_labels(scores)
    return scores


def score_food_with_saved_model(
    spark: SparkSession, folder: str, model_id: int = 1, saved_in: str | None = None
) -> DataFrame:
    """Label every complete product with a saved model and store the labels.

    The model comes from ``saved_in``, the place a training job saved to, or from the
    folder's model tables. The folder's product table is only read: its labels are kept
    under the run's folder. With an existing store, call :func:`score_into_store` directly.
    """
    m = stored_model(spark, folder, model_id, saved_in)
    store = product_store(spark, folder, "score_food_with_saved_model")
    return score_into_store(spark, food(spark, folder), store, m, "score_food_with_saved_model")


def retrain_and_score_export(
    spark: SparkSession, folder: str, save_to: str | None = None, k: int = K, max_iter: int = MAX_ITER,
    seed: int = SEED,
) -> DataFrame:
    """Train on all complete products, save the model, and label the export with what was saved.

    Rows with an infinite feature are neither trained on nor scored. The model replaces
    any earlier one under ``save_to`` (by default in the run's folder) and is read back
    from there. Returns ``(code, prediction, distance, center)``, the centre in scaled space.
    """
    path = save_to or f"{run_dir(spark, 'retrain_and_score_export')}/model"
    mart, scaler = feature_mart(finite_food(spark, folder), FOOD_ROLES, size=None)
    fit = fit_kmeans(mart, "scaled_features", k=k, max_iter=max_iter, seed=seed)
    labelled = _label(mart, fit)
    sil = silhouette(labelled, value_columns(labelled, "scaled_features", len(FEATURES)), "prediction")
    log.info("Silhouette score: %s", sil.score)
    _save(spark, path, scaler, fit)
    mart.unpersist()

    model = read_saved_model(spark, path)[1]
    export = complete_rows(ingested_export(spark, folder, FOOD_ROLES.columns), FOOD_ROLES)
    rows, _ = scored(finite(export), model)
    centres = F.array(*[F.array(*[F.lit(x) for x in c]) for c in model.centres])
    return rows.select("code", "prediction", "distance", centres[F.col("prediction")].alias("center"))
