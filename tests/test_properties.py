"""Parity with MLlib and properties of the operators on the product tables."""

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from nutriseg.operators import clustering, features, words
from nutriseg.plans import inputs
from nutriseg.schema import FEATURES, FOOD_ROLES
from nutriseg.sources.models import model_tables, read_saved_model, save_model


def _rows(spark, folder):
    return inputs.complete_food(spark, folder)


def test_assemble_and_scale_match_mllib(spark, sf001):
    mart, scaler = features.feature_mart(_rows(spark, sf001), FOOD_ROLES, size=None)
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="v").transform(_rows(spark, sf001))
    model = StandardScaler(inputCol="v", outputCol="sv", withMean=False, withStd=True).fit(assembled)
    theirs = {
        r.code: (r.f, r.s)
        for r in model.transform(assembled)
        .select("code", vector_to_array("v").alias("f"), vector_to_array("sv").alias("s"))
        .collect()
    }
    assert np.allclose(scaler.stds, model.std.toArray(), rtol=1e-9)
    for r in mart.select("code", "features", "scaled_features").collect():
        f, s = theirs[r.code]
        assert np.allclose(r.features, f, rtol=0, atol=0)
        assert np.allclose(r.scaled_features, s, rtol=1e-9, atol=1e-12)


def test_scaled_features_have_unit_or_zero_std(spark, sf001):
    mart, _ = features.feature_mart(_rows(spark, sf001), FOOD_ROLES, size=None)
    x = np.array([r.scaled_features for r in mart.select("scaled_features").collect()])
    sd = x.std(axis=0, ddof=1)
    assert np.all(np.isclose(sd, 1.0) | np.isclose(sd, 0.0))


def test_lloyd_cost_never_rises(spark, sf001):
    mart, _ = features.feature_mart(_rows(spark, sf001), FOOD_ROLES, size=None)
    vals = clustering.value_columns(mart, "scaled_features", len(FEATURES))
    data = mart.select("scaled_features").cache()
    centres = [r.scaled_features for r in data.limit(4).collect()]
    costs = []
    for _ in range(6):
        step = clustering.lloyd_step(data, vals, centres)
        costs.append(sum(step.costs))
        centres = step.centres
    assert all(b <= a + 1e-9 * max(1.0, a) for a, b in zip(costs, costs[1:]))


def test_word_total_is_spaces_plus_lines(spark, sf001):
    food = spark.read.parquet(f"{sf001}/food.parquet")
    lines = words.read_lines(spark, food, "ingredients_text")
    total = words.total_words(words.word_counts(words.tokenize(lines))).collect()[0].total
    spaces = lines.select(
        F.sum(F.length("line") - F.length(F.regexp_replace("line", " ", ""))).alias("s"), F.count("line").alias("n")
    ).collect()[0]
    assert total == spaces.s + spaces.n


def test_saved_model_round_trip_labels_raw_rows(spark, sf001, tmp_path):
    mart, scaler = features.feature_mart(_rows(spark, sf001), FOOD_ROLES, size=None)
    fit = clustering.kmeans_fit(mart, k=3, seed=7)
    scaler_df, centres_df = model_tables(
        spark, 9, scaler.features, list(zip(scaler.n, scaler.means, scaler.stds)), fit.centres
    )
    save_model(str(tmp_path / "m"), scaler_df, centres_df, fit.model)
    save_model(str(tmp_path / "m"), scaler_df, centres_df, fit.model)
    model = read_saved_model(spark, str(tmp_path / "m"))[9]
    assert model.centres == fit.centres and model.stds == scaler.stds
    direct = clustering.kmeans_assign(mart, clustering.value_columns(mart, "scaled_features", len(FEATURES)), fit.centres)
    reloaded, _ = inputs.scored(_rows(spark, sf001), model)
    a = {r.code: r.prediction for r in direct.collect()}
    b = {r.code: r.prediction for r in reloaded.collect()}
    assert a == b


@pytest.mark.parametrize("k", [2, 4])
def test_mllib_labels_are_nearest_centres(spark, sf001, k):
    mart, _ = features.feature_mart(_rows(spark, sf001), FOOD_ROLES, size=None)
    fit = clustering.kmeans_fit(mart, k=k, seed=21)
    x = np.array([r.scaled_features for r in mart.select("scaled_features").collect()])
    c = np.array(fit.centres)
    assert fit.cost == pytest.approx(((x[:, None] - c[None]) ** 2).sum(axis=2).min(axis=1).sum(), rel=1e-6)
