"""Finding products that resemble one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.near_strings import one_edit_apart
from ..operators.neighbours import nearest_neighbours
from ..session import materialize
from .export_jobs import ingested_export
from .inputs import finite_food, food, model_values
from .saved_models import _model


def similar_products(spark: SparkSession, folder: str, neighbours: int = 10) -> DataFrame:
    """The ten products nearest to each complete product in saved model 1's scaled space, as substitutes."""
    values = ", ".join(model_values(_model(spark, folder, 1)))
    products = finite_food(spark, folder).select("code", F.expr(f"array({values})").alias("scaled"))
    found = nearest_neighbours(products, "code", "scaled", neighbours)
    return found.select(F.col("id").alias("code"), "rank", F.col("other").alias("similar_code"), "distance")


def similar_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names of the table and a new export that differ by one character, as likely misspellings."""
    columns = ["code", "product_name"]
    products = food(spark, folder).select(*columns).union(ingested_export(spark, folder, columns).select(*columns))
    names = products.where("product_name is not null").groupBy("product_name").agg(F.count_distinct("code").alias("products"))
    names = materialize(spark, names, "product-names")
    pairs = one_edit_apart(names, "product_name")
    for side in ("a", "b"):
        counts = names.select(F.col("product_name").alias(side), F.col("products").alias(f"products_{side}"))
        pairs = pairs.join(counts, side)
    return pairs.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "products_a", "products_b")
