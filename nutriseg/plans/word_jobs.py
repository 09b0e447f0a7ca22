"""Word-count jobs over product ingredient texts.

Lines are the non-null ``ingredients_text`` values, one line each even when
they hold line breaks; tokens come from splitting at every single space.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.itemsets import frequent_sets
from ..operators.words import (
    count_extremes,
    filter_prefix,
    read_lines,
    tokenize,
    word_count_report as run_report,
    word_counts,
)
from ..session import run_dir
from ..functions.text import split_spaces
from .inputs import food

log = logging.getLogger(__name__)


def ingredient_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, food(spark, folder), "ingredients_text")


def ingredient_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token in ingredient texts."""
    return word_counts(tokenize(ingredient_lines(spark, folder)))


def word_count_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Least and most frequent ``(n, word)`` and the total token count, one row."""
    return count_extremes(word_counts(tokenize(ingredient_lines(spark, folder))))


def prefix_token_occurrences(spark: SparkSession, folder: str, prefix: str = "a") -> DataFrame:
    """Every occurrence of a token starting with ``prefix`` (case-sensitive), as ``(word, 1)``."""
    return filter_prefix(tokenize(ingredient_lines(spark, folder)), prefix)


def word_counts_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per exact category text."""
    df = food(spark, folder).where(
        F.col("ingredients_text").isNotNull() & F.col("categories_en").isNotNull()
    )
    tokens = df.select("categories_en", F.explode(split_spaces("ingredients_text")).alias("word"))
    return tokens.groupBy("categories_en", "word").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens, with the exact token total."""
    tokens = tokenize(ingredient_lines(spark, folder))
    return tokens.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_top_words(
    spark: SparkSession, folder: str, top: int = 100, tracked: int = 10_000
) -> DataFrame:
    """About the ``top`` most frequent tokens with estimated counts.

    Each partition keeps a sketch of at most ``tracked`` tokens. Counts are right within
    about ``3.5 / tracked`` of the number of all tokens.
    """
    tokens = tokenize(ingredient_lines(spark, folder))
    sketch = tokens.agg(F.expr(f"approx_top_k(word, {int(top)}, {int(tracked)})").alias("words"))
    return sketch.selectExpr("inline(words) AS (word, n)")


def word_count_report(spark: SparkSession, folder: str, prefix: str = "a") -> DataFrame:
    """The word-count job: count, write the counts, report extremes and total.

    Counts are written as JSON lines under the run's folder; the least and
    most frequent words and the total are logged; occurrences of tokens
    starting with ``prefix`` are written beside them and their number logged.
    Returns the counts ordered by count, then word.
    """
    out = run_dir(spark, "word_count_report")
    report = run_report(ingredient_lines(spark, folder), prefix=prefix, out=f"{out}/counts")
    report.prefixed.write.mode("errorifexists").parquet(f"{out}/prefixed")
    log.info("least frequent: %s", report.least)
    log.info("most frequent: %s", report.most)
    log.info("total tokens: %d", report.total)
    log.info("tokens starting with %r: %d", prefix, spark.read.parquet(f"{out}/prefixed").count())
    counts = spark.read.schema("word string, n bigint").json(f"{out}/counts").orderBy("n", "word")
    report.release()
    return counts


def ingredient_sets(spark: SparkSession, folder: str, least_products: int = 20, least_percent: int = 2) -> DataFrame:
    """Ingredients, the pieces of the text between commas, that often occur together in one product."""
    pieces = F.transform(F.split("ingredients_text", ","), lambda piece: F.btrim(piece, F.lit(" \t\r\n")))
    products = food(spark, folder).where("ingredients_text is not null")
    products = products.select(F.filter(pieces, lambda piece: piece != "").alias("ingredients"))
    return frequent_sets(products, "ingredients", least_products, least_percent).withColumnRenamed("rows", "products")
