"""Physical plans: pruned scans, pushed filters, no Python rows, no row pairs."""

import contextlib
import io

from nutriseg.plans import food_reports, label_jobs, mart, revision_jobs, saved_models, word_jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_complete_rows_prune_and_push_down(spark, sf001):
    p = plan(mart.complete_feature_rows(spark, sf001))
    schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert schema.split("struct<", 1)[1].count(":") == 18
    assert "IsNotNull(code)" in p and "IsNotNull(energy_kcal_100g)" in p


def test_scoring_is_one_scan_without_shuffle(spark, sf001):
    p = plan(saved_models.assign_all_models(spark, sf001))
    assert "Exchange" not in p
    scans = [line for line in p.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1


def test_no_python_rows_or_row_pairs(spark, sf001):
    jobs = [
        saved_models.silhouette_per_cluster,
        saved_models.nearest_centre_margin,
        word_jobs.ingredient_word_counts,
        word_jobs.word_count_extremes,
        revision_jobs.revision_feature_changes,
        label_jobs.latest_label_per_code,
        food_reports.feature_cast_audit,
    ]
    for job in jobs:
        p = plan(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p, (job.__name__, bad)


def test_latest_label_uses_aggregation_not_window(spark, sf001):
    p = plan(label_jobs.latest_label_per_code(spark, sf001))
    assert "Window" not in p


def test_small_label_upsert_does_not_shuffle_the_table(spark, sf001):
    from nutriseg.sources.keyed import merge_by_key

    target = spark.read.parquet(f"{sf001}/food.parquet")
    updates = spark.createDataFrame([("0001", 1), ("x-new", 2)], "code string, prediction int")
    p = plan(merge_by_key(target, updates, "code"))
    assert "BroadcastHashJoin" in p
    wide_shuffles = [line for line in p.splitlines() if line.startswith("Arguments: hashpartitioning") and "url" in line]
    assert not wide_shuffles


def test_scoring_into_a_store_writes_labels_only(spark, sf001):
    from nutriseg.plans import training

    p = plan(training.score_food_with_saved_model(spark, sf001))
    assert "Exchange" not in p and "Join" not in p
    read = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<code:string,prediction:int,distance:double>"]
