"""Training jobs are checked by laws: their centres depend on the random start."""

import glob
import logging

import numpy as np
import pytest

from nutriseg.operators import clustering
from nutriseg.operators.features import complete_rows, feature_mart
from nutriseg.plans import export_jobs, mart, training
from nutriseg.plans.inputs import finite_food
from nutriseg.schema import FEATURES, FOOD_ROLES
from nutriseg.sources.keyed import VersionedTable
from nutriseg.sources.models import read_saved_model


def _mart_matrix(spark, folder):
    rows = mart.build_feature_mart(spark, folder).select("code", "scaled_features").collect()
    return [r.code for r in rows], np.array([r.scaled_features for r in rows])


def _latest(pattern):
    return sorted(glob.glob(pattern), key=lambda p: __import__("os").path.getmtime(p))[-1]


def test_kmeans_fit_laws(spark, sf001):
    out = training.kmeans_fit(spark, sf001).orderBy("cluster").collect()
    codes, x = _mart_matrix(spark, sf001)
    assert 1 <= len(out) <= 5
    assert sum(r.size for r in out) == len(codes)
    lo, hi = x.min(axis=0), x.max(axis=0)
    for r in out:
        c = np.array(r.center)
        assert np.all(np.isfinite(c))
        assert np.all(c >= lo - 1e-9) and np.all(c <= hi + 1e-9)
    again = training.kmeans_fit(spark, sf001).orderBy("cluster").collect()
    assert [r.center for r in again] == [r.center for r in out]


def test_train_food_clusters_writes_nearest_labels(spark, sf001, tmp_path, caplog):
    caplog.set_level(logging.INFO, "nutriseg")
    model_dir = str(tmp_path / "model")
    training.kmeans_fit(spark, sf001, k=2, save_to=model_dir)  # an earlier model, to be replaced
    rows = training.train_food_clusters(spark, sf001, save_to=model_dir).collect()
    out = {r.code: r.prediction for r in rows}
    codes, x = _mart_matrix(spark, sf001)
    assert set(out) == set(codes)
    cp = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    model = read_saved_model(spark, model_dir)[1]
    centres = np.array(model.centres)
    assert len(centres) <= 5
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    for code, row in zip(codes, d):
        assert out[code] == int(np.argmin(row))
    store = _latest(f"{cp}/nutriseg/train_food_clusters-*/food")
    stored = VersionedTable(spark, store, base=f"{sf001}/food.parquet").read()
    original = spark.read.parquet(f"{sf001}/food.parquet")
    got = {r.code: r.prediction for r in stored.select("code", "prediction").collect()}
    before = {r.code: r.prediction for r in original.select("code", "prediction").collect()}
    assert set(got) == set(before)
    for code, label in got.items():
        assert label == (out[code] if code in out else before[code])

    logged = [r.getMessage() for r in caplog.records if r.name.startswith("nutriseg")]
    score = float(logged[0].removeprefix("Silhouette score: "))
    labels = spark.createDataFrame([(*map(float, v), out[c]) for c, v in zip(codes, x)], [*map("x{}".format, range(15)), "p"])
    assert score == pytest.approx(clustering.silhouette(labels, labels.columns[:-1], "p").score, rel=1e-9)
    assert len(logged) == 21
    for line, code in zip(logged[1:], sorted(out)):
        assert repr(code) in line and f"prediction={out[code]}" in line

    scores = training.score_food_with_saved_model(spark, sf001, saved_in=model_dir).collect()
    assert {r.code: r.prediction for r in scores if r.code in out} == out


def test_retrained_model_labels_the_export(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    rows = training.retrain_and_score_export(spark, sf001, save_to=path).collect()
    model = read_saved_model(spark, path)[1]
    again = export_jobs.score_export_with_saved_model(spark, sf001, saved_in=path).collect()
    assert {r.code: (r.prediction, r.distance) for r in rows} == {r.code: (r.prediction, r.distance) for r in again}
    export = complete_rows(export_jobs.ingested_export(spark, sf001), FOOD_ROLES).collect()
    export = [r for r in export if np.all(np.isfinite([r[f] for f in FEATURES]))]
    assert rows and len(rows) == len(export) == len({r.code for r in rows})
    values = {r.code: np.array([r[f] for f in FEATURES], dtype=float) for r in export}
    centres, std = np.array(model.centres), np.array(model.stds)
    for r in rows:
        s = np.divide(values[r.code], std, out=np.zeros(len(std)), where=std != 0)
        d = ((centres - s) ** 2).sum(axis=1)
        assert r.prediction == int(np.argmin(d)) and r.distance == pytest.approx(d.min(), rel=1e-9, abs=1e-12)
        assert r.center == list(model.centres[r.prediction])


def test_k_sweep_reports_each_k(spark, sf001):
    rows = training.kmeans_k_sweep(spark, sf001, ks=range(2, 5)).orderBy("k").collect()
    assert [r.k for r in rows] == [2, 3, 4]
    mart_rows, _ = feature_mart(finite_food(spark, sf001), FOOD_ROLES, size=None)
    vals = clustering.value_columns(mart_rows, "scaled_features", len(FEATURES))
    for r in rows:
        fit = clustering.kmeans_fit(mart_rows, k=r.k, seed=training.SEED)
        labelled = clustering.kmeans_assign(mart_rows, vals, fit.centres)
        alone = clustering.silhouette(labelled, vals, "prediction").score
        assert r.silhouette == pytest.approx(alone, rel=1e-9)
        assert r.cost == pytest.approx(clustering.clustering_cost(mart_rows, vals, fit.centres), rel=1e-9)
        assert -1 <= r.silhouette <= 1


def test_full_table_fit_labels_every_complete_row(spark, sf001):
    labels = {r.code: r.prediction for r in training.kmeans_fit_full_table(spark, sf001).collect()}
    scaled = mart.scaled_feature_rows(spark, sf001).collect()
    assert set(labels) == {r.code for r in scaled}
    cp = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    model = read_saved_model(spark, _latest(f"{cp}/nutriseg/kmeans_fit_full_table-*/model"))[1]
    centres = np.array(model.centres)
    x = np.array([r.scaled_features for r in scaled])
    assert len(centres) <= 5
    assert np.all(centres >= x.min(axis=0) - 1e-9) and np.all(centres <= x.max(axis=0) + 1e-9)
    d = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    for r, row in zip(scaled, d):
        assert labels[r.code] == int(np.argmin(row))
