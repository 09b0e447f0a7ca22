"""Jobs over label write-backs (``label_updates``: run, code, label, time).

Repeated rows are exact copies. The aggregates here (greatest, least and
distinct counts) give the same with and without copies; only the job that lists
rows drops them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import join_in_force
from ..sources.tables import read_table


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "label_updates").select("run_id", "code", "prediction", "scored_at")


def latest_label_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's label from the latest run that labelled it, and its run count."""
    rows = _labels(spark, folder)
    return rows.groupBy("code").agg(
        F.max(F.struct("run_id", "prediction", "scored_at")).alias("w"),
        F.count_distinct("run_id").alias("runs"),
    ).select("code", "w.run_id", "w.prediction", "w.scored_at", "runs")


def label_changes_between_runs(
    spark: SparkSession, folder: str, before: int = 5, after: int = 6
) -> DataFrame:
    """Codes labelled in both runs whose labels differ (null differs from a value)."""
    rows = _labels(spark, folder).where(F.col("run_id").isin(before, after))
    per = rows.groupBy("code").agg(
        F.max(F.when(F.col("run_id") == before, F.struct("prediction"))).alias("b"),
        F.max(F.when(F.col("run_id") == after, F.struct("prediction"))).alias("a"),
    )
    return per.where(
        F.col("a").isNotNull()
        & F.col("b").isNotNull()
        & ~F.col("b.prediction").eqNullSafe(F.col("a.prediction"))
    ).select(
        "code",
        F.col("b.prediction").alias("before_prediction"),
        F.col("a.prediction").alias("after_prediction"),
    )


def unknown_label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Run labels for codes the product table does not hold (an anti join on code)."""
    rows = _labels(spark, folder).select("run_id", "code", "prediction").distinct()
    codes = read_table(spark, folder, "food").select("code")
    return rows.join(codes, "code", "left_anti").select("run_id", "code", "prediction")


def run_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Codes per label in each run, with share of the run and time range."""
    rows = _labels(spark, folder)
    per = rows.groupBy("run_id", "prediction").agg(
        F.count_distinct("code").alias("codes"),
        F.min("scored_at").alias("first_scored"),
        F.max("scored_at").alias("last_scored"),
    )
    # One row per run: bounded by the number of scoring runs.
    totals = rows.groupBy("run_id").agg(F.count_distinct("code").alias("_run_codes"))
    return per.join(F.broadcast(totals), "run_id").select(
        "run_id",
        "prediction",
        "codes",
        (F.col("codes") / F.col("_run_codes")).cast("double").alias("share"),
        "first_scored",
        "last_scored",
    )


def duplicate_label_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(run, code) pairs written more than once, flagging copies that disagree."""
    rows = _labels(spark, folder)
    per = rows.groupBy("run_id", "code").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("prediction", "scored_at")).alias("lo"),
        F.max(F.struct("prediction", "scored_at")).alias("hi"),
    )
    return per.where(F.col("copies") > 1).select(
        "run_id", "code", "copies", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting")
    )


def scoring_run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted Rand index of each two runs over the codes that both labelled.

    It compares the groupings, whatever numbers the runs gave the clusters. Codes that
    got the same labels from the same runs are counted together first, so pairs of runs are
    formed per combination of labels and not per code.
    """
    rows = _labels(spark, folder)
    labelled = rows.where(F.col("prediction").isNotNull())
    histories = (
        labelled.groupBy("code")
        .agg(F.array_sort(F.collect_set(F.struct("run_id", "prediction"))).alias("labels"))
        .groupBy("labels")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    later = "filter(labels, l -> l.run_id > a.run_id)"
    cells = (
        histories.selectExpr("n", "labels", "explode(labels) AS a")
        .selectExpr("n", "a", f"explode({later}) AS b")
        .groupBy(
            F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"),
            F.col("a.prediction").alias("label_a"), F.col("b.prediction").alias("label_b"),
        )
        .agg(F.sum("n").cast("double").alias("n"))
    )
    # Per pair of runs there are at most as many cells as pairs of labels.
    pair = ["run_a", "run_b"]
    twos = "n * (n - 1) / 2"
    sums = cells.groupBy(*pair).agg(F.sum("n").alias("n"), F.sum(F.expr(twos)).alias("both"))
    for side in ("a", "b"):
        groups = cells.groupBy(*pair, f"label_{side}").agg(F.sum("n").alias("n"))
        sums = sums.join(groups.groupBy(*pair).agg(F.sum(F.expr(twos)).alias(f"in_{side}")), pair)
    # One row per run: bounded by the number of scoring runs.
    runs = rows.agg(F.array_sort(F.collect_set("run_id")).alias("runs"))
    pairs = runs.selectExpr("runs", "explode(runs) AS run_a").selectExpr(
        "run_a", "explode(filter(runs, r -> r > run_a)) AS run_b"
    )
    expected = f"in_a * in_b / ({twos})"
    return pairs.join(sums, pair, "left").selectExpr(
        "run_a",
        "run_b",
        "CAST(coalesce(n, 0) AS BIGINT) AS codes",
        f"CASE WHEN n >= 2 THEN CASE WHEN (in_a + in_b) / 2 = {expected} THEN 1D "
        f"ELSE (both - {expected}) / ((in_a + in_b) / 2 - {expected}) END END AS agreement",
    )


def label_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster label that was valid when each product revision was made, null where there was none."""
    revisions = read_table(spark, folder, "product_revisions").select("rev_id", "code", "edited_at").dropDuplicates(["rev_id"])
    labels = read_table(spark, folder, "label_updates").select("code", "run_id", "prediction", "scored_at")
    return join_in_force(revisions, labels, "code", "edited_at", "scored_at", ["run_id"])
