"""Reports over the product table: completeness, value audits and group counts.

Each report is one scan feeding one grouped aggregation (Spark combines
partial aggregates before the shuffle, which absorbs skewed groups such as a
bulk-import creator account); per-feature results are unpivoted from one wide
aggregate row rather than computed by one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import is_complete
from ..functions.numbers import is_number, parse_float
from ..functions.sqltext import ident
from ..schema import FEATURES, FOOD_ROLES
from ..sources.tables import table_layout
from .inputs import complete_food, food

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _row_count(df: DataFrame) -> int:
    return df.count()


def invalid_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature value that is NaN, infinite or negative, with its kind."""
    df = food(spark, folder).select("code", *FEATURES)
    cells = ", ".join(f"'{f}', CAST({ident(f)} AS DOUBLE)" for f in FEATURES)
    inf = "CAST('Infinity' AS DOUBLE)"
    kind = (
        f"CASE WHEN isnan(value) THEN 'nan' WHEN abs(value) = {inf} THEN 'infinite' "
        "WHEN value < 0 THEN 'negative' END"
    )
    return (
        df.selectExpr("code", f"stack({len(FEATURES)}, {cells}) AS (feature, value)")
        .selectExpr("code", "feature", f"{kind} AS kind", "value")
        .where(F.col("kind").isNotNull())
    )


def category_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each nutrient per exact category text, over complete products."""
    rows = complete_food(spark, folder)
    wide = rows.groupBy("categories_en").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.expr(f"avg(CAST({ident(f)} AS DOUBLE))").alias(f"m{i}") for i, f in enumerate(FEATURES)],
    )
    cells = ", ".join(f"'{f}', m{i}" for i, f in enumerate(FEATURES))
    return wide.selectExpr(
        "categories_en", "n", f"stack({len(FEATURES)}, {cells}) AS (feature, mean)"
    ).select("categories_en", "feature", "n", "mean")


def approx_feature_quantiles(
    spark: SparkSession, folder: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate percentiles of each nutrient over complete products.

    ``percentile_approx`` keeps a bounded-size sketch per feature and merges
    sketches across partitions; its rank error is at most ``n / accuracy``,
    and the accuracy is set ten times finer than ``rank_error`` asks.
    """
    accuracy = int(round(10 / rank_error))
    rows = complete_food(spark, folder)
    ps = ", ".join(repr(float(p)) + "D" for p in QUANTILES)
    wide = rows.selectExpr(
        *[
            f"percentile_approx(CAST({ident(f)} AS DOUBLE), array({ps}), {accuracy}) AS q{i}"
            for i, f in enumerate(FEATURES)
        ]
    )
    cells = [
        f"'{f}', {p!r}D, q{i}[{j}]"
        for i, f in enumerate(FEATURES)
        for j, p in enumerate(float(p) for p in QUANTILES)
    ]
    return wide.selectExpr(f"stack({len(cells)}, {', '.join(cells)}) AS (feature, p, value)").where(
        F.col("value").isNotNull()
    )


def food_creator_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Products and complete products per creator account, with each one's share."""
    df = food(spark, folder)
    total = _row_count(df)
    return df.groupBy("creator").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(is_complete(FOOD_ROLES), F.lit(1))).alias("complete"),
    ).select(
        "creator", "products", "complete", (F.col("products") / F.lit(float(total))).alias("share")
    )


def category_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Products, complete products and labelled products per exact category text."""
    df = food(spark, folder)
    return df.groupBy("categories_en").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(is_complete(FOOD_ROLES), F.lit(1))).alias("complete"),
        F.count("prediction").alias("labelled"),
    )


def stored_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Products per stored label (null included) and their share of all rows."""
    df = food(spark, folder)
    total = _row_count(df)
    return df.groupBy("prediction").agg(F.count(F.lit(1)).alias("products")).select(
        "prediction", "products", (F.col("products") / F.lit(float(total))).alias("share")
    )


def _type_label(t: str) -> str:
    return {"string": "string", "float": "float", "int": "int"}.get(t, t)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def food_column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Filled, NaN and empty counts and the filled share of every column.

    One aggregation over the table (written as SQL text, so a 204-column
    report is one expression list rather than thousands of column objects),
    then one ``stack`` turns the wide row into a row per column.
    """
    df = food(spark, folder)
    layout = table_layout(df.schema)
    aggs = ["count(1) AS _rows"]
    cells = []
    for c in layout:
        col = ident(c.name)
        aggs.append(f"count({col}) AS f{c.position}")
        nan, empty = "0L", "0L"
        if c.type_name in ("float", "double"):
            aggs.append(f"count(CASE WHEN isnan({col}) THEN 1 END) AS n{c.position}")
            nan = f"n{c.position}"
        if c.type_name == "string":
            aggs.append(f"count(CASE WHEN {col} = '' THEN 1 END) AS e{c.position}")
            empty = f"e{c.position}"
        cells.append(
            f"{c.position}, {_sql_string(c.name)}, {_sql_string(_type_label(c.type_name))}, "
            f"f{c.position}, {nan}, {empty}"
        )
    wide = df.selectExpr(*aggs)
    stacked = wide.selectExpr(
        "_rows",
        f"stack({len(cells)}, {', '.join(cells)}) AS (position, name, type, filled, nan, empty)",
    )
    return stacked.selectExpr(
        "position", "name", "type", "filled", "nan", "empty", "CAST(try_divide(filled, _rows) AS DOUBLE) AS share"
    )


def feature_cast_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, NaN, infinite, negative and over-100 counts per feature, one pass."""
    df = food(spark, folder)
    complete = df.select(is_complete(FOOD_ROLES).alias("_complete"), *FEATURES)
    inf = "CAST('Infinity' AS DOUBLE)"
    aggs = ["count(1) AS _rows", "count(CASE WHEN _complete THEN 1 END) AS _complete"]
    cells = []
    for i, f in enumerate(FEATURES):
        x = f"CAST({ident(f)} AS DOUBLE)"
        finite = f"(NOT isnan({x}) AND abs({x}) != {inf})"
        aggs += [
            f"count(CASE WHEN {x} IS NULL THEN 1 END) AS null{i}",
            f"count(CASE WHEN isnan({x}) THEN 1 END) AS nan{i}",
            f"count(CASE WHEN abs({x}) = {inf} THEN 1 END) AS inf{i}",
            f"count(CASE WHEN {finite} AND {x} < 0 THEN 1 END) AS neg{i}",
            f"count(CASE WHEN {finite} AND {x} > 100 THEN 1 END) AS big{i}",
            f"min(CASE WHEN {finite} THEN {x} END) AS lo{i}",
            f"max(CASE WHEN {finite} THEN {x} END) AS hi{i}",
        ]
        cells.append(f"{i}, '{f}', _rows, null{i}, nan{i}, inf{i}, neg{i}, big{i}, lo{i}, hi{i}, _complete")
    return complete.selectExpr(*aggs).selectExpr(
        f"stack({len(cells)}, {', '.join(cells)}) AS "
        "(pos, feature, rows, nulls, nans, infinite, negative, over_100, min, max, complete_rows)"
    )


def cast_energy_kj(spark: SparkSession, folder: str) -> DataFrame:
    """Type the numeric-text ``energy_kj_100g`` column and flag unparseable values."""
    df = food(spark, folder).where(F.col("energy_kj_100g").isNotNull())
    text = F.col("energy_kj_100g")
    return df.select(
        "code",
        text.alias("text"),
        parse_float(text, "float").alias("value"),
        F.coalesce(is_number(text), F.lit(False)).alias("ok"),
    )
