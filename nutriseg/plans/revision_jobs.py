"""Batch jobs over the product revision feed (``product_revisions``).

Redelivered revisions are exact copies sharing a ``rev_id``. Jobs that only
count use distinct counts of ``rev_id`` directly; jobs that need whole rows
filter first and drop copies after, so the de-duplication shuffle carries as
few rows as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordered import previous_row
from ..schema import FEATURES
from ..sources.tables import read_table


def _revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_revisions")


def unique_revisions(df: DataFrame) -> DataFrame:
    """One row per ``rev_id``.

    Redelivered copies are identical in every column, so a plain ``distinct``
    over the selected columns removes them; it plans as a hash aggregate
    (partial before the shuffle) rather than a sort-based first-value one.
    """
    return df.distinct()


def late_revisions(
    spark: SparkSession, folder: str, max_lag_seconds: float = 3600.0
) -> DataFrame:
    """Revisions that reached the feed over an hour late, or before they were made."""
    df = _revisions(spark, folder)
    lag = (F.unix_micros("arrived_at") - F.unix_micros("edited_at")) / F.lit(1e6)
    late = df.select(
        "rev_id", "code", "editor", "edited_at", "arrived_at", lag.cast("double").alias("lag_seconds")
    ).where((F.col("lag_seconds") > max_lag_seconds) | (F.col("lag_seconds") < 0))
    return unique_revisions(late)


def revisions_per_editor(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions, distinct products and active period per editor (null is a group)."""
    df = _revisions(spark, folder)
    return df.groupBy("editor").agg(
        F.count_distinct("rev_id").alias("revisions"),
        F.count_distinct("code").alias("codes"),
        F.min("edited_at").alias("first_edit"),
        F.max("edited_at").alias("last_edit"),
    )


def approx_distinct_codes_per_editor(
    spark: SparkSession, folder: str, rsd: float = 0.01
) -> DataFrame:
    """Exact revisions and HyperLogLog++ estimate of distinct products per editor.

    Each editor's sketch has a fixed size set by ``rsd`` whatever the number
    of products it touched.
    """
    df = _revisions(spark, folder)
    # Apart, since beside an exact distinct count there would be a sketch for each revision.
    exact = df.groupBy("editor").agg(F.count_distinct("rev_id").alias("revisions"))
    sketch = df.groupBy(F.col("editor").alias("_editor")).agg(
        F.approx_count_distinct("code", rsd).cast("double").alias("codes")
    )
    return exact.join(sketch, F.col("editor").eqNullSafe(F.col("_editor"))).select("editor", "revisions", "codes")


def revision_feature_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: revisions, revisions that changed a nutrient, and the last change.

    Each revision is compared with the previous one of the same code (by edit
    time, then id). The comparison runs per (code, day) with day boundaries
    stitched from one summary row per (code, day), so a heavily edited code
    does not sit in a single task.
    """
    df = unique_revisions(_revisions(spark, folder).select("rev_id", "code", "edited_at", *FEATURES))
    prev = previous_row(
        df, "code", F.date_trunc("day", "edited_at"), ["edited_at", "rev_id"], list(FEATURES)
    )
    changed = None
    for f in FEATURES:
        term = ~F.col(f).eqNullSafe(F.col(f"prev_{f}"))
        changed = term if changed is None else changed | term
    marked = prev.withColumn("changed", F.col("has_prev") & changed)
    return marked.groupBy("code").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(F.col("changed"), F.lit(1))).alias("changes"),
        F.max(F.when(F.col("changed"), F.col("edited_at"))).alias("last_change"),
    )


def hot_code_revision_share(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` most revised codes and their share of all revisions."""
    df = _revisions(spark, folder).select("rev_id", "code")
    total = df.select(F.count_distinct("rev_id")).collect()[0][0]
    per = df.groupBy("code").agg(F.count_distinct("rev_id").alias("revisions"))
    order = [F.col("revisions").desc(), F.col("code").asc()]
    head = per.orderBy(*order).limit(top)
    # The window runs over at most ``top`` rows.
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "code",
        "revisions",
        (F.col("revisions") / F.lit(float(total))).alias("share"),
    )
