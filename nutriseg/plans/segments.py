"""Product segments at several levels, and samples to find them on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import coreset
from ..operators.features import assemble_features, fit_scaler, scale_features
from ..operators.hierarchy import nested_clusters
from ..schema import FEATURES
from .inputs import finite_food


def _scaled_products(spark: SparkSession, folder: str) -> DataFrame:
    """Code and scaled features of all complete products."""
    products = assemble_features(finite_food(spark, folder), FEATURES)
    return scale_features(products, fit_scaler(products, FEATURES)).select("code", "scaled_features")


def segment_tree(spark: SparkSession, folder: str, finest: int = 10) -> DataFrame:
    """Nested segments of all complete products: the labels of the cuts into 2, 3 and up to ``finest`` segments."""
    labels = nested_clusters(_scaled_products(spark, folder), "code", "scaled_features", range(2, finest + 1))
    return labels.withColumnRenamed("labels", "segments")


def kmeans_coreset(spark: SparkSession, folder: str, size: int = 10000) -> DataFrame:
    """A weighted sample of products that stands for all of them in k-means training."""
    return coreset.kmeans_coreset(_scaled_products(spark, folder), "code", "scaled_features", size)
