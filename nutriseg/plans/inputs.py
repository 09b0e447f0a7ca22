"""Shared inputs of the product jobs: tables, complete rows, model spaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distance import ranked, with_nearest
from ..functions.features import all_finite, as_double_sql, scaled
from ..functions.sqltext import ident
from ..operators.features import cast_features, drop_incomplete
from ..schema import FOOD_ROLES, Roles
from ..sources.models import SavedModel, load_models
from ..sources.tables import read_table


def food(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "food")


def complete_food(
    spark: SparkSession, folder: str, extra: Sequence[str] = (), roles: Roles = FOOD_ROLES
) -> DataFrame:
    """Role columns of the complete product rows, features as float, plus ``extra``."""
    df = food(spark, folder).select(*roles.columns, *extra)
    return drop_incomplete(cast_features(df, roles.features), roles)


def finite(df: DataFrame, roles: Roles = FOOD_ROLES) -> DataFrame:
    """Rows of ``df`` without an infinite feature."""
    return df.where(" AND ".join(f"abs({ident(f)}) < CAST('Infinity' AS DOUBLE)" for f in roles.features))


def finite_food(spark: SparkSession, folder: str) -> DataFrame:
    """Role columns of the complete product rows whose features are all finite."""
    return finite(complete_food(spark, folder))


def saved_models(spark: SparkSession, folder: str) -> dict[int, SavedModel]:
    return load_models(read_table(spark, folder, "scaler_stats"), read_table(spark, folder, "cluster_centres"))


def model_values(model: SavedModel) -> list[str]:
    """SQL for the model's scaled feature values ``x / std`` of a row."""
    return scaled(as_double_sql(model.features), model.stds)


def with_scaled(df: DataFrame, model: SavedModel, prefix: str = "s") -> tuple[DataFrame, list[str]]:
    """Append scaled values as ``s0..s{d-1}`` plus ``finite`` (all values finite)."""
    vals = model_values(model)
    out = df.select("*", *[F.expr(v).alias(f"{prefix}{i}") for i, v in enumerate(vals)])
    cols = [f"{prefix}{i}" for i in range(len(vals))]
    return out.withColumn("finite", all_finite(cols)), cols


def scored(df: DataFrame, model: SavedModel, keep_infinite: bool = False) -> tuple[DataFrame, list[str]]:
    """Rows scaled into ``model``'s space with nearest cluster and distance.

    Rows with an infinite scaled value are dropped, or kept with null
    ``prediction`` and ``distance`` when ``keep_infinite``.
    """
    sdf, cols = with_scaled(df, model)
    sdf = with_nearest(sdf, cols, model.centres, out="_best")
    out = sdf.select(
        "*",
        F.when(F.col("finite"), F.col("_best.cluster")).cast("int").alias("prediction"),
        F.when(F.col("finite"), F.col("_best.distance")).alias("distance"),
    ).drop("_best")
    if not keep_infinite:
        out = out.where(F.col("finite"))
    return out, cols


def ranked_centres(cols: Sequence[str], model: SavedModel) -> Column:
    return ranked(cols, model.centres)
