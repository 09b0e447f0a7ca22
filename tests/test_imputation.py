"""Estimates of missing values against values that were hidden."""

import numpy as np
from pyspark.sql import functions as F

from nutriseg.operators.imputation import estimate_missing, fit_imputer
from nutriseg.plans.gaps import fill_missing_nutrients
from nutriseg.schema import FEATURES


def _share_nearer_than_median(df, key, columns, seed):
    """Hide a tenth of the known values, estimate them, and compare with the column's median."""
    table = df.toPandas()
    x = table[columns].to_numpy(float)
    there = np.isfinite(x)
    hidden = there & (np.random.default_rng(seed).random(x.shape) < 0.1)
    left = np.where(hidden, np.nan, x)
    rows = [(k, *(None if np.isnan(v) else float(v) for v in row)) for k, row in zip(table[key], left)]
    shown = df.sparkSession.createDataFrame(rows, f"`{key}` {dict(df.dtypes)[key]}, " + ", ".join(f"`{c}` double" for c in columns))
    got = estimate_missing(shown, key, fit_imputer(shown, columns)).toPandas()
    place = {k: i for i, k in enumerate(table[key])}
    row, column = got[key].map(place).to_numpy(), got["feature"].map(columns.index).to_numpy()
    assert np.isfinite(got["value"]).all() and not np.isfinite(left[row, column]).any()
    asked = hidden[row, column]
    medians = np.nanmedian(np.where(np.isfinite(left), left, np.nan), axis=0)
    truth = x[row, column][asked]
    return (np.abs(got["value"].to_numpy()[asked] - truth) < np.abs(medians[column][asked] - truth)).mean()


def test_hidden_nutrients_are_nearer_than_the_median(spark, sf001):
    food = spark.read.parquet(f"{sf001}/food.parquet").select("code", *FEATURES)
    share = _share_nearer_than_median(food, "code", list(FEATURES), 1)
    print("share nearer than the median:", share)
    assert share >= 0.55


def test_related_columns_are_found_from_each_other(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=2000)
    x = np.exp(np.stack([base, 2 * base, -base], axis=1) + 0.2 * rng.normal(size=(2000, 3)))
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "id int, a double, b double, c double")
    assert _share_nearer_than_median(df, "id", ["a", "b", "c"], 2) > 0.85


def test_every_gap_gets_one_estimate(spark, odd):
    food = spark.read.parquet(f"{odd}/food.parquet")
    finite = {c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) for c in FEATURES}
    cells = food.select("code", F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), finite[c].alias("there")) for c in FEATURES))).alias("c"))
    some = food.select("code", sum(f.cast("int") for f in finite.values()).alias("n")).where("n > 0")
    used = {r[0] for r in cells.where("c.there").select("c.feature").distinct().collect()}
    gaps = cells.where("NOT c.there").join(some, "code").select("code", "c.feature").where(F.col("feature").isin(*used))
    got = fill_missing_nutrients(spark, odd)
    assert got.select("code", "feature").exceptAll(gaps).count() == 0 == gaps.exceptAll(got.select("code", "feature")).count()


def test_tables_without_known_values_get_no_estimates(spark):
    empty = spark.createDataFrame([(1, None), (2, float("nan"))], "id int, a double")
    for df in (empty, empty.where("false")):
        assert estimate_missing(df, "id", fit_imputer(df, ["a"])).count() == 0
