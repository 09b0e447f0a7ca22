"""Streaming jobs: de-duplicate, keep current state, score and count.

Each ``start_*`` function takes a streaming DataFrame and output locations and
returns the started query; callers pick the trigger. The final result does
not depend on how the input is split into micro-batches or on restarts. Jobs
that keep a current state append each micro-batch's rows to an
:class:`~nutriseg.sources.keyed.UpdateLog`, so a batch costs what it holds, whatever
is stored already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.distance import nearest
from ..functions.features import all_finite, as_double_sql, scaled
from ..functions.text import split_spaces
from ..sources.keyed import UpdateLog
from ..sources.models import SavedModel


def dedup_revisions(stream: DataFrame) -> DataFrame:
    """Drop redelivered revisions: each ``rev_id`` passes once, however late.

    The seen ids live in the checkpointed state store (use the RocksDB
    provider for large id sets).
    """
    return stream.dropDuplicates(["rev_id"])


def start_dedup_revisions(stream: DataFrame, out: str, checkpoint: str, trigger: dict):
    """Append each revision once to a Parquet file sink."""
    return (
        dedup_revisions(stream)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_keyed_latest(stream: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict):
    """Keep the latest row per key of a stream.

    The row with the greatest order columns of ``log`` wins, whichever batch it arrives
    in; exact repeats change nothing.
    """

    def write(batch: DataFrame, _: int) -> None:
        log.append(log.latest(batch))

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def running_values(spark: SparkSession, path: str, key: Sequence[str]) -> UpdateLog:
    """The log that :func:`start_running_values` fills: the newest batch's row of each key."""
    return UpdateLog(spark, path, key, ["batch"])


def start_running_values(totals: DataFrame, path: str, mode: str, checkpoint: str, trigger: dict):
    """Append the running values of a streaming aggregate, each with its batch number.

    Each emitted row carries its key's full value, so it replaces the earlier ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return (
        totals.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def score_revisions(stream: DataFrame, model: SavedModel) -> DataFrame:
    """Label complete, de-duplicated revisions with a saved model's nearest centre."""
    complete = F.col("product_name").isNotNull() & F.col("categories_en").isNotNull()
    for f in model.features:
        complete = complete & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    vals = scaled(as_double_sql(model.features), model.stds)
    best = nearest(vals, model.centres)
    ok = all_finite(vals)
    return (
        dedup_revisions(stream)
        .where(complete)
        .select(
            "rev_id",
            "code",
            "edited_at",
            F.when(ok, best["cluster"]).cast("int").alias("prediction"),
            F.when(ok, best["distance"]).alias("distance"),
        )
    )


def start_score_revisions(stream: DataFrame, model: SavedModel, out: str, checkpoint: str, trigger: dict):
    return (
        score_revisions(stream, model)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_word_counts(stream: DataFrame, path: str, checkpoint: str, trigger: dict):
    """Running token counts of ingredient texts of distinct revisions."""
    tokens = (
        dedup_revisions(stream)
        .where(F.col("ingredients_text").isNotNull())
        .select(F.explode(split_spaces("ingredients_text")).alias("word"))
    )
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return start_running_values(counts, path, "update", checkpoint, trigger)


def word_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts kept by :func:`start_word_counts`."""
    return running_values(spark, path, ["word"]).read().select("word", "n")


def feature_stats_aggregate(stream: DataFrame, features: Sequence[str]) -> DataFrame:
    """Running count, mean and sample std of each feature's finite values."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        v = F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    return dedup_revisions(stream).agg(*aggs)


def unpivot_feature_stats(wide: DataFrame, features: Sequence[str]) -> DataFrame:
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(f).alias("feature"),
                F.col(f"n{i}").alias("n"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.inline(cells))


def start_feature_stats(stream: DataFrame, features: Sequence[str], path: str, checkpoint: str, trigger: dict):
    return start_running_values(feature_stats_aggregate(stream, features), path, "complete", checkpoint, trigger)


def feature_stats(spark: SparkSession, path: str, features: Sequence[str]) -> DataFrame:
    """The statistics kept by :func:`start_feature_stats`, one row per feature."""
    return unpivot_feature_stats(running_values(spark, path, []).read(), features)


HOURLY_PARTS = {
    "revisions": (["rev_id"], None),
    "codes": (["window_start", "code"], "code"),
    "editors": (["window_start", "editor"], "editor"),
}


def start_hourly_counts(stream: DataFrame, root: str, checkpoint_root: str, trigger: dict) -> list:
    """Per-hour revision, code and editor counts of a revision stream.

    Distinct counts do not add up across batches, so each is kept by its own
    de-duplication (revision id; hour and code; hour and non-null editor)
    whose seen items live in the checkpointed state store, followed by a running
    count. Every revision counts, however late. Returns the three started queries;
    read the result with :func:`hourly_counts`.
    """
    rows = stream.withColumn("window_start", F.window("edited_at", "1 hour").start)
    queries = []
    for name, (keys, required) in HOURLY_PARTS.items():
        src = rows if required is None else rows.where(F.col(required).isNotNull())
        counts = src.dropDuplicates(keys).groupBy("window_start").agg(F.count(F.lit(1)).alias(name))
        queries.append(
            start_running_values(counts, f"{root}/{name}", "update", f"{checkpoint_root}/{name}", trigger)
        )
    return queries


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """The per-hour counts kept by :func:`start_hourly_counts`."""
    revisions, codes, editors = (
        running_values(spark, f"{root}/{name}", ["window_start"]).read().drop("batch") for name in HOURLY_PARTS
    )
    out = revisions.join(codes, "window_start", "left").join(editors, "window_start", "left")
    return out.select("window_start", "revisions", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("codes", "editors")])


def watermarked_hourly_counts(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly revision counts by edit time, final once the watermark passes.

    Edits older than the watermark (the latest edit time seen, minus
    ``delay``) are dropped; each window is emitted once, in append mode.
    Copies are dropped within the watermark.
    """
    events = stream.withWatermark("edited_at", delay).dropDuplicatesWithinWatermark(["rev_id"])
    return (
        events.groupBy(F.window("edited_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("revisions"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "revisions",
        )
    )


def start_watermarked_counts(stream: DataFrame, out: str, checkpoint: str, trigger: dict, delay: str = "2 hours"):
    return (
        watermarked_hourly_counts(stream, delay)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
