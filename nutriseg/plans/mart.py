"""Feature-mart jobs: complete rows, scaler statistics and scaled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import (
    assemble_features,
    feature_mart,
    feature_stats,
    fit_scaler,
    limit_rows,
    scale_features,
    training_order,
)
from ..schema import FEATURES, FOOD_ROLES
from ..session import materialize, run_dir
from ..sources.models import SCALER_SCHEMA
from .inputs import complete_food

SIZE = 10000


def complete_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Identifier, feature and category columns of every complete product, uncapped."""
    return complete_food(spark, folder).select(*FOOD_ROLES.columns)


def capped_rows(spark: SparkSession, folder: str, size: int | None = SIZE) -> DataFrame:
    """The training rows: complete products capped by MD5 of the code, then code."""
    return limit_rows(complete_food(spark, folder), size, training_order("code"))


def _store_stats(spark: SparkSession, stats: DataFrame, job: str, model_id: int = 0) -> DataFrame:
    """Write scaler statistics in the saved-model layout and read them back."""
    path = f"{run_dir(spark, job)}/scaler_stats"
    out = stats.select(
        F.lit(model_id).cast("bigint").alias("model_id"), "pos", "feature", "n", "mean", "std"
    )
    out.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(SCALER_SCHEMA).parquet(path)


def capped_feature_stats(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """Scaler state of the capped training rows, stored for later scoring."""
    stats = feature_stats(capped_rows(spark, folder, size), FEATURES)
    stored = _store_stats(spark, stats, "capped_feature_stats")
    return stored.select(F.col("pos").cast("int"), "feature", "n", "mean", "std")


def food_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min and max of each feature over all complete products."""
    stats = feature_stats(complete_food(spark, folder), FEATURES)
    return stats.select(
        F.col("pos").cast("int"),
        "feature",
        "n",
        "mean",
        F.when(F.col("n") == 0, F.lit(None)).otherwise(F.col("std")).alias("std"),
        "min",
        "max",
    )


def scaled_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete product scaled by whole-table standard deviations."""
    rows = assemble_features(complete_food(spark, folder), FEATURES)
    scaler = fit_scaler(rows, FEATURES)
    return scale_features(rows, scaler).select("code", "features", "scaled_features")


def build_feature_mart(spark: SparkSession, folder: str, size: int = SIZE) -> DataFrame:
    """The model-ready table: complete, capped rows with feature and scaled arrays.

    The scaler state (feature order and std) is stored beside the run so the
    rows can be scored again later.
    """
    mart, scaler = feature_mart(
        complete_food(spark, folder), FOOD_ROLES, size=size, order_by=training_order("code")
    )
    stats = spark.createDataFrame(
        [
            (i, f, n, m, s, None, None)
            for i, (f, n, m, s) in enumerate(
                zip(scaler.features, scaler.n, scaler.means, scaler.stds, strict=True)
            )
        ],
        "pos int, feature string, n bigint, mean double, std double, min double, max double",
    )
    _store_stats(spark, stats, "build_feature_mart")
    result = materialize(spark, mart.select(*FOOD_ROLES.columns, "features", "scaled_features"), "build_feature_mart")
    mart.unpersist()
    return result
