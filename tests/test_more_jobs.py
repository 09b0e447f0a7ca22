"""Laws and round trips for jobs whose result SQL does not state."""

import glob
import json
import os

import numpy as np
from pyspark.sql import functions as F

from nutriseg.operators.features import complete_rows
from nutriseg.plans import categories, export_jobs, stream_jobs, word_jobs
from nutriseg.plans.revision_jobs import unique_revisions
from nutriseg.schema import FEATURES, FOOD_ROLES

from .test_brute_force import _ingest


def _latest(pattern):
    return sorted(glob.glob(pattern), key=os.path.getmtime)[-1]


def test_per_category_labels_are_nearest_category_centre(spark, sf001):
    labels = {r.code: r for r in categories.per_category_kmeans(spark, sf001).collect()}
    cp = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    centres = spark.read.parquet(_latest(f"{cp}/nutriseg/per_category_kmeans-*") + "/centres").collect()
    by_cat = {}
    for c in centres:
        by_cat.setdefault(c.categories_en, {})[c.cluster] = np.array(c.c)
    assert labels and set(r.categories_en for r in labels.values()) <= set(by_cat)
    rows = complete_rows(spark.read.parquet(f"{sf001}/food.parquet"), FOOD_ROLES).toPandas()
    rows = rows[rows.categories_en.isin(by_cat)]
    for cat, grp in rows.groupby("categories_en"):
        x = grp[list(FEATURES)].astype("float64").to_numpy()
        sd = x.std(axis=0, ddof=1)
        s = np.where(sd == 0, 0.0, x / np.where(sd == 0, 1, sd))
        ids = sorted(by_cat[cat])
        c = np.array([by_cat[cat][j] for j in ids])
        for code, row in zip(grp.code, s):
            d = ((c - row) ** 2).sum(axis=1)
            assert labels[code].prediction == ids[int(np.argmin(d))]
            assert abs(labels[code].distance - d.min()) <= 1e-9 * max(1.0, d.min())


def test_ingest_matches_plain_python(spark, sf001):
    want = _ingest(sf001)
    got = {r.code: r.asDict() for r in export_jobs.ingest_food_export(spark, sf001).collect()}
    assert set(got) == set(want)
    for code, row in want.items():
        assert got[code]["prediction"] is None
        for k, v in row.items():
            g = got[code][k]
            assert (isinstance(v, float) and v != v and g != g) or g == v, (code, k)


def test_keyed_store_scan_round_trip(spark, sf001):
    scanned = export_jobs.keyed_store_load_and_scan(spark, sf001)
    loaded = complete_rows(export_jobs.ingested_export(spark, sf001), FOOD_ROLES)
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, loaded.collect()))


def test_watermarked_counts_never_exceed_exact_counts(spark, sf001):
    got = stream_jobs.stream_watermarked_revision_counts(spark, sf001).collect()
    starts = [r.window_start for r in got]
    assert len(starts) == len(set(starts))
    revs = unique_revisions(spark.read.parquet(f"{sf001}/product_revisions.parquet"))
    exact = {
        r.w: r["count"]
        for r in revs.groupBy(F.window("edited_at", "1 hour").start.alias("w")).count().collect()
    }
    for r in got:
        assert 0 < r.revisions <= exact[r.window_start]


def test_word_count_report_writes_json_counts(spark, sf001):
    counts = {r.word: r.n for r in word_jobs.word_count_report(spark, sf001).collect()}
    cp = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    out = _latest(f"{cp}/nutriseg/word_count_report-*") + "/counts"
    written = {}
    for path in glob.glob(f"{out}/part-*"):
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                obj = json.loads(line)
                written[obj["word"]] = obj["n"]
    assert written == counts


def test_score_into_store_updates_only_scored_codes(spark, sf001, tmp_path):
    from nutriseg.plans import inputs, training
    from nutriseg.sources.keyed import VersionedTable

    food = spark.read.parquet(f"{sf001}/food.parquet")
    store = VersionedTable(spark, str(tmp_path / "food"))
    store.write(food, 0)
    model = inputs.saved_models(spark, sf001)[1]
    out = {r.code: r.prediction for r in training.score_into_store(spark, food, store, model, "t").collect()}
    stored = {r.code: r.prediction for r in store.read().select("code", "prediction").collect()}
    before = {r.code: r.prediction for r in food.select("code", "prediction").collect()}
    assert set(stored) == set(before)
    for code, label in stored.items():
        assert label == (out[code] if code in out else before[code])


def test_model_reports_list_models_without_rows(spark, sf0001, tmp_path):
    from nutriseg.plans import saved_models

    for name in ("scaler_stats", "cluster_centres"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{sf0001}/food.parquet").limit(0).write.parquet(str(tmp_path / "food.parquet"))
    folder = str(tmp_path)
    ids = {r.model_id for r in spark.read.parquet(f"{folder}/cluster_centres.parquet").collect()}
    cost = saved_models.kmeans_cost_saved_model(spark, folder).collect()
    assert {r.model_id for r in cost} == ids and all((r.rows, r.cost, r.empty_clusters) == (0, 0, r.k) for r in cost)
    scores = saved_models.silhouette_saved_model(spark, folder).collect()
    assert {r.model_id for r in scores} == ids and all((r.rows, r.clusters, r.silhouette) == (0, 0, None) for r in scores)
