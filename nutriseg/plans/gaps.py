"""Completing products whose nutrient values are partly missing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators.imputation import estimate_missing, fit_imputer
from ..schema import FEATURES
from .inputs import food


def fill_missing_nutrients(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate for each missing nutrient value, learnt from the known values of all products."""
    products = food(spark, folder).select("code", *FEATURES)
    numbers = products.select(*FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_imputer(numbers, FEATURES)
    finally:
        numbers.unpersist()
    return estimate_missing(products, "code", model)
