"""Streaming jobs give the batch answer across micro-batches and restarts."""

import math
import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from nutriseg.plans import label_jobs, revision_jobs
from nutriseg.schema import FEATURES
from nutriseg.sources.keyed import UpdateLog, VersionedTable
from nutriseg.sources.models import load_models
from nutriseg.sources.tables import read_feed
from nutriseg.streaming import jobs
from nutriseg.streaming.centres import CentreLog, start_centre_updates

ONCE = {"availableNow": True}


def _split_feed(spark, folder, tmp, table, order, parts=4):
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    staged = str(tmp / f"{table}-all")
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    live = tmp / f"{table}-live"
    live.mkdir()
    return df.schema, staged, files, live


def _run_in_two_starts(spark, schema, staged, files, live, start):
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(os.path.join(staged, f), live / f)
    q = start(read_feed(spark, str(live), schema))
    q.awaitTermination()
    for f in files[half:]:
        shutil.copy(os.path.join(staged, f), live / f)
    q = start(read_feed(spark, str(live), schema))
    q.awaitTermination()


def test_revisions_to_food_survives_restart(spark, sf001, tmp_path):
    schema, staged, files, live = _split_feed(spark, sf001, tmp_path, "product_revisions", ["arrived_at", "rev_id"])
    table = UpdateLog(spark, str(tmp_path / "current"), ["code"], ["edited_at", "rev_id"])
    cp = str(tmp_path / "cp")
    _run_in_two_starts(
        spark, schema, staged, files, live,
        lambda s: jobs.start_keyed_latest(s, table, cp, ONCE),
    )
    got = {r.code: r.rev_id for r in table.read().collect()}
    revs = spark.read.parquet(f"{sf001}/product_revisions.parquet")
    best = revs.groupBy("code").agg(F.max(F.struct("edited_at", "rev_id")).alias("b")).collect()
    assert got == {r.code: r.b.rev_id for r in best}


def test_dedup_emits_each_revision_once(spark, sf001, tmp_path):
    schema, staged, files, live = _split_feed(spark, sf001, tmp_path, "product_revisions", ["arrived_at", "rev_id"])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    _run_in_two_starts(spark, schema, staged, files, live, lambda s: jobs.start_dedup_revisions(s, out, cp, ONCE))
    got = spark.read.parquet(out)
    distinct = spark.read.parquet(f"{sf001}/product_revisions.parquet").select("rev_id").distinct().count()
    assert got.count() == distinct == got.select("rev_id").distinct().count()


def test_label_upserts_any_order(spark, sf001, tmp_path):
    # Deliver newest runs first so older labels arrive later and must lose.
    schema, staged, files, live = _split_feed(spark, sf001, tmp_path, "label_updates", ["scored_at"])
    files = list(reversed(files))
    table = UpdateLog(spark, str(tmp_path / "labels"), ["code"], ["run_id"])
    cp = str(tmp_path / "cp")
    _run_in_two_starts(
        spark, schema, staged, files, live,
        lambda s: jobs.start_keyed_latest(s.select("code", "run_id", "prediction", "scored_at"), table, cp, ONCE),
    )
    got = {r.code: (r.run_id, r.prediction) for r in table.read().collect()}
    want = {r.code: (r.run_id, r.prediction) for r in label_jobs.latest_label_per_code(spark, sf001).collect()}
    assert got == want


def test_hourly_counts_and_word_counts_survive_restart(spark, sf001, tmp_path):
    schema, staged, files, live = _split_feed(spark, sf001, tmp_path, "product_revisions", ["arrived_at", "rev_id"])
    words = str(tmp_path / "words")

    def start_both(s):
        for q in jobs.start_hourly_counts(s, str(tmp_path / "counts"), str(tmp_path / "cp1"), ONCE):
            q.awaitTermination()
        return jobs.start_word_counts(s, words, str(tmp_path / "cp2"), ONCE)

    _run_in_two_starts(spark, schema, staged, files, live, start_both)
    revs = revision_jobs.unique_revisions(spark.read.parquet(f"{sf001}/product_revisions.parquet"))
    want = revs.groupBy(F.window("edited_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("revisions"), F.count_distinct("code").alias("codes"), F.count_distinct("editor").alias("editors")
    )
    got = jobs.hourly_counts(spark, str(tmp_path / "counts"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    tokens = revs.where(F.col("ingredients_text").isNotNull()).select(F.explode(F.split("ingredients_text", " ", -1)).alias("word"))
    want_words = {r.word: r["count"] for r in tokens.groupBy("word").count().collect()}
    assert {r.word: r.n for r in jobs.word_counts(spark, words).collect()} == want_words


def test_feature_stats_survive_restart(spark, sf001, tmp_path):
    schema, staged, files, live = _split_feed(spark, sf001, tmp_path, "product_revisions", ["arrived_at", "rev_id"])
    stats = str(tmp_path / "stats")
    _run_in_two_starts(
        spark, schema, staged, files, live,
        lambda s: jobs.start_feature_stats(s, FEATURES, stats, str(tmp_path / "cp"), ONCE),
    )
    got = {r.feature: r for r in jobs.feature_stats(spark, stats, FEATURES).collect()}
    revs = revision_jobs.unique_revisions(spark.read.parquet(f"{sf001}/product_revisions.parquet"))
    for f in FEATURES:
        x = F.col(f).cast("double")
        v = revs.where(~F.isnan(x) & (F.abs(x) != float("inf"))).agg(F.count(x).alias("n"), F.avg(x).alias("m")).collect()[0]
        assert got[f].n == v.n
        assert abs(got[f].mean - v.m) <= 1e-9 * max(1.0, abs(v.m))


def test_watermark_drops_exactly_the_edits_behind_it(spark, tmp_path):
    """A feed made up for the test, delivered one file after the other."""
    live = tmp_path / "feed"
    for k, hours in enumerate([[10, 10, 11], [14, 15, 8], [20, 14, 9]]):  # the windows of 8 and 9 have closed
        rows = [(10 * k + i, f"2024-01-01 {h:02d}:30:00") for i, h in enumerate(hours)]
        df = spark.createDataFrame(rows, "rev_id long, t string").select("rev_id", F.to_timestamp("t").alias("edited_at"))
        df.coalesce(1).write.mode("append").parquet(str(live))
        query = jobs.start_watermarked_counts(
            read_feed(spark, str(live), df.schema), str(tmp_path / "out"), str(tmp_path / "cp"), ONCE, "2 hours"
        )
        query.awaitTermination()
    counts = {r.window_start.hour: r.revisions for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert counts == {10: 2, 11: 1, 14: 2, 15: 1}


def test_versions_are_found_on_any_path_spark_writes_to(spark, tmp_path):
    for root in (str(tmp_path / "plain"), f"file://{tmp_path}/uri", f"file:{tmp_path}/short"):
        table = VersionedTable(spark, root)
        for version in (0, 1):
            table.write(spark.range(version + 1), version)
        assert table.versions() == [0, 1] and table.read().count() == 2


def test_a_batch_written_again_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, None)], "code string, at int, v string")
    log = UpdateLog(spark, str(tmp_path / "log"), ["code"], ["at"])
    for batch in (rows, rows, rows.where("at = 1")):  # the last one arrives late
        log.append(log.latest(batch))
    assert sorted(map(tuple, log.read().collect())) == [("a", 2, "y"), ("b", 1, None)]


def _months_of_centres(rows, stats, centres):
    """The centres after the last month, one revision after the other."""
    use, months = {}, set()
    for r in rows:
        month = 12 * r.arrived_at.year + r.arrived_at.month
        months.add(month)
        x = [r[s.feature] for s in stats]
        if r.product_name is not None and r.categories_en is not None and all(v is not None and math.isfinite(v) for v in x):
            use[r.rev_id] = month, np.array([v / s.std if s.std else 0.0 for v, s in zip(x, stats)])
    centres, weights = np.array(centres), np.zeros(len(centres))
    for month in range(min(months), max(months) + 1):
        weights /= 2
        own = np.array([x for m, x in use.values() if m == month]).reshape(-1, len(stats))
        nearest = ((own[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for k in set(nearest.tolist()):
            found = own[nearest == k]
            centres[k] = (weights[k] * centres[k] + found.sum(axis=0)) / (weights[k] + len(found))
            weights[k] += len(found)
    return centres, weights


def test_centres_are_the_same_for_any_order_and_restart(spark, sf001, tmp_path):
    stats = spark.read.parquet(f"{sf001}/scaler_stats.parquet").where("model_id = 1").orderBy("pos").collect()
    saved = spark.read.parquet(f"{sf001}/cluster_centres.parquet").where("model_id = 1").orderBy("cluster").collect()
    rows = spark.read.parquet(f"{sf001}/product_revisions.parquet").where("arrived_at < '2023-09-15'")
    rows.write.parquet(str(tmp_path / "feed" / "product_revisions.parquet"))
    centres, weights = _months_of_centres(rows.collect(), stats, [r.center for r in saved])
    assert weights.sum() > 2
    model = load_models(spark.read.parquet(f"{sf001}/scaler_stats.parquet"), spark.read.parquet(f"{sf001}/cluster_centres.parquet"))[1]
    # Not in order of arrival: the second start reaches back before the first.
    schema, staged, files, live = _split_feed(spark, str(tmp_path / "feed"), tmp_path, "product_revisions", [F.abs(F.month("arrived_at") - 5), "rev_id"], 2)
    _run_in_two_starts(
        spark, schema, staged, files, live,
        lambda s: start_centre_updates(s, CentreLog(spark, str(tmp_path / "log"), model), str(tmp_path / "cp"), ONCE),
    )
    _, got = CentreLog(spark, str(tmp_path / "log"), model).state()
    assert np.allclose(got.weights, weights) and np.allclose(got.centres, centres)


def test_a_feed_of_many_small_files_needs_few_batches(spark, tmp_path):
    spark.range(500).repartition(50).write.parquet(str(tmp_path / "feed"))
    seen = []
    query = read_feed(spark, str(tmp_path / "feed"), spark.range(1).schema).writeStream.foreachBatch(lambda b, _: seen.append(b.count()))
    query.option("checkpointLocation", str(tmp_path / "cp")).trigger(**ONCE).start().awaitTermination()
    assert sum(seen) == 500 and len(seen) < 5
