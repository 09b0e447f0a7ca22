"""Streaming jobs over the files of a table.

Each job streams its table's own files, one a micro-batch, through a
checkpointed query until all are read, and returns the sink's final content.
The same ``start_*`` functions run unchanged on a live feed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import sessions
from ..schema import FEATURES
from ..session import run_dir
from ..sources.keyed import UpdateLog
from ..sources.tables import stream_table
from ..streaming import jobs
from ..streaming.centres import CentreLog, start_centre_updates
from .saved_models import _model

ONCE = {"availableNow": True}

REVISION_COLUMNS = [
    "rev_id", "code", "edited_at", "arrived_at", "editor", "product_name", "categories_en",
    "ingredients_text", "energy_kj_100g", *FEATURES,
]


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedup_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Pass each revision on exactly once from the feed into an append-only sink."""
    run = run_dir(spark, "stream_dedup_revisions")
    _await(jobs.start_dedup_revisions(stream_table(spark, folder, "product_revisions"), f"{run}/out", f"{run}/checkpoint", ONCE))
    return spark.read.parquet(f"{run}/out").select(*REVISION_COLUMNS)


def stream_revisions_to_food(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest edit per code (edit time, then id) in a keyed current-state table."""
    run = run_dir(spark, "stream_revisions_to_food")
    table = UpdateLog(spark, f"{run}/current", ["code"], ["edited_at", "rev_id"])
    stream = stream_table(spark, folder, "product_revisions")
    _await(jobs.start_keyed_latest(stream, table, f"{run}/checkpoint", ONCE))
    cols = ["code", "rev_id", *[c for c in REVISION_COLUMNS if c not in ("code", "rev_id")]]
    return table.read().select(*cols)


def stream_score_revisions(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """Label each complete incoming revision with a saved model as it arrives."""
    model = _model(spark, folder, model_id)
    run = run_dir(spark, "stream_score_revisions")
    stream = stream_table(spark, folder, "product_revisions")
    _await(jobs.start_score_revisions(stream, model, f"{run}/out", f"{run}/checkpoint", ONCE))
    return spark.read.parquet(f"{run}/out").select("rev_id", "code", "edited_at", "prediction", "distance")


def stream_label_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert label write-backs into a keyed label table, latest run per code winning."""
    run = run_dir(spark, "stream_label_upserts")
    table = UpdateLog(spark, f"{run}/labels", ["code"], ["run_id"])
    stream = stream_table(spark, folder, "label_updates").select(
        "code", "run_id", "prediction", "scored_at"
    )
    _await(jobs.start_keyed_latest(stream, table, f"{run}/checkpoint", ONCE))
    return table.read().select("code", "run_id", "prediction", "scored_at")


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running token counts of the ingredient texts of distinct revisions."""
    run = run_dir(spark, "stream_word_counts")
    stream = stream_table(spark, folder, "product_revisions")
    _await(jobs.start_word_counts(stream, f"{run}/counts", f"{run}/checkpoint", ONCE))
    return jobs.word_counts(spark, f"{run}/counts")


def stream_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running count, mean and sample std of each feature's finite values."""
    run = run_dir(spark, "stream_feature_stats")
    stream = stream_table(spark, folder, "product_revisions")
    _await(jobs.start_feature_stats(stream, FEATURES, f"{run}/stats", f"{run}/checkpoint", ONCE))
    return jobs.feature_stats(spark, f"{run}/stats", FEATURES).select(
        F.col("pos").cast("int"), "feature", "n", "mean", "std"
    )


def stream_hourly_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions, edited products and editors per hour of edit time, late edits included."""
    run = run_dir(spark, "stream_hourly_revision_counts")
    stream = stream_table(spark, folder, "product_revisions")
    for query in jobs.start_hourly_counts(stream, f"{run}/counts", f"{run}/checkpoint", ONCE):
        _await(query)
    return jobs.hourly_counts(spark, f"{run}/counts")


def stream_watermarked_revision_counts(
    spark: SparkSession, folder: str, delay: str = "2 hours"
) -> DataFrame:
    """Hourly revision counts emitted once per window, dropping edits behind the watermark."""
    run = run_dir(spark, "stream_watermarked_revision_counts")
    stream = stream_table(spark, folder, "product_revisions")
    _await(jobs.start_watermarked_counts(stream, f"{run}/out", f"{run}/checkpoint", ONCE, delay))
    return spark.read.parquet(f"{run}/out").select("window_start", "window_end", "revisions")


def stream_kmeans(spark: SparkSession, folder: str, model_id: int = 1) -> DataFrame:
    """A saved model's centres, moved along with the revisions; older ones count half as much each month."""
    log = CentreLog(spark, f"{run_dir(spark, 'stream_kmeans')}/log", _model(spark, folder, model_id))
    stream = stream_table(spark, folder, "product_revisions")
    _await(start_centre_updates(stream, log, f"{run_dir(spark, 'stream_kmeans')}/checkpoint", ONCE))
    _, state = log.state()
    rows = [(k, c, w) for k, (c, w) in enumerate(zip(state.centres, state.weights))]
    return spark.createDataFrame(rows, "cluster int, center array<double>, weight double")


def editor_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Working sessions of each editor: runs of edits with no longer gap between them.

    Edits are taken from the stream once each, however late they arrive. Sessions are told apart when they
    are read, so a late edit joins the two that it lies between.
    """
    run = run_dir(spark, "editor_sessions")
    edits = stream_table(spark, folder, "product_revisions").select("rev_id", "code", "editor", "edited_at")
    _await(jobs.start_dedup_revisions(edits.where("editor is not null"), f"{run}/edits", f"{run}/checkpoint", ONCE))
    return sessions(spark.read.parquet(f"{run}/edits"), "editor", "edited_at", gap, "code").select(
        "editor", F.col("first").alias("first_edit"), F.col("last").alias("last_edit"),
        F.col("events").alias("revisions"), F.col("items").alias("codes"),
    )
