"""Order-dependent operators that stay balanced under skewed keys.

A window partitioned by key alone sends every row of a hot key to one task.
Here the key's rows are also split by a segment column (a file chunk, a day):
the heavy per-row work runs per (key, segment), and only one summary row per
(key, segment) goes through the per-key window that stitches segments together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(
    df: DataFrame,
    key: str,
    segment: str,
    order: Sequence[str],
    value: str,
    out: str = "max_before",
) -> DataFrame:
    """Append the greatest non-null ``value`` of earlier rows with the same key.

    Rows are ordered by ``segment`` then ``order``. Within a (key, segment)
    a running window covers the earlier rows; the maximum over all earlier
    segments comes from per-segment maxima, windowed per key (one row per
    segment), and joined back on (key, segment).
    """
    within = Window.partitionBy(key, segment).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = df.withColumn("_within", F.max(value).over(within))
    per_segment = df.groupBy(key, segment).agg(F.max(value).alias("_seg_max"))
    earlier = Window.partitionBy(key).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    before = per_segment.select(key, segment, F.max("_seg_max").over(earlier).alias("_earlier"))
    return (
        rows.join(before, [key, segment])
        .withColumn(out, F.greatest("_within", "_earlier"))
        .drop("_within", "_earlier")
    )


def previous_row(
    df: DataFrame,
    key: str,
    segment: Column,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Append the previous row's ``values`` within each key, by ``order``.

    ``segment`` must be monotone in ``order`` (a coarser prefix of it, such as
    the day of a timestamp). Rows get their predecessor inside their (key,
    segment) from a lag window; the first row of a segment takes the last row
    of the nearest earlier segment of the same key, found from one summary
    row per (key, segment). Adds ``{prefix}{v}`` for each value and
    ``has_prev`` (false only for a key's first row).
    """
    seg = df.withColumn("_seg", segment)
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    lagged = seg.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(v).over(w).alias(f"{prefix}{v}") for v in values],
    )
    last = seg.groupBy(key, "_seg").agg(
        F.max(F.struct(*[F.col(o) for o in order], *[F.col(v).alias(f"_v_{v}") for v in values])).alias(
            "_last"
        )
    )
    w_seg = Window.partitionBy(key).orderBy("_seg")
    carried = last.select(key, "_seg", F.lag("_last").over(w_seg).alias("_carry"))
    joined = lagged.join(carried, [key, "_seg"])
    first = F.col("_rn") == 1
    out = joined.select(
        *[c for c in lagged.columns if c not in {f"{prefix}{v}" for v in values} and c != "_rn"],
        *[
            F.when(first, F.col(f"_carry._v_{v}")).otherwise(F.col(f"{prefix}{v}")).alias(f"{prefix}{v}")
            for v in values
        ],
        (~first | F.col("_carry").isNotNull()).alias("has_prev"),
    )
    return out.drop("_seg")


def join_in_force(
    rows: DataFrame, changes: DataFrame, key: str, at: str, since: str, order: Sequence[str] = ()
) -> DataFrame:
    """Add to each row the latest change of its key that is not after the row's time ``at``.

    ``since`` is the time of a change; of equal times the greatest ``order`` columns win. The other
    columns of ``changes`` are appended, null where no change is in force. Every row of ``rows`` stays, once.

    The changes of a key are gathered into one array, repeats dropped, so they must be few for
    each key, such as one for each scoring run. A hot key may have any number of rows:
    each meets a single row of the other side, and Spark splits such a partition.
    """
    first = [since, *order]
    rest = [c for c in changes.columns if c != key and c not in first]
    history = (
        changes.where(F.col(key).isNotNull() & F.col(since).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(F.collect_set(F.struct(*first, *rest)).alias("_history"))
    )
    in_force = F.array_max(F.filter("_history", lambda change: change[since] <= F.col(at)))
    return (
        rows.join(history, F.col(key) == F.col("_key"), "left")
        .withColumn("_change", in_force)
        .select(*rows.columns, *(F.col(f"_change.{c}").alias(c) for c in changes.columns if c != key))
    )


#: Keys with fewer events than this are never split by hour, and at most this many keys are: those with the most events.
SPLIT_FROM = 10_000
SPLIT_KEYS = 10_000


def sessions(events: DataFrame, key: str, at: str, gap: str, distinct: str) -> DataFrame:
    """Group each key's events into sessions, which end where no event follows within ``gap``.

    An event exactly ``gap`` after the one before still belongs to its session. Returns ``key``, ``first`` and
    ``last`` (times of the session's first and last event), ``events`` and ``items``, the number of distinct
    non-null values of the column ``distinct``. Events without a key or a time are left out.

    Events are shuffled once, by key. Only the keys with the most events, which are counted first, are split by
    hour, so that none fills a task; a session may last for any time and hold any number of events.
    """
    rows = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("key"), F.col(at).alias("at"), F.col(distinct).alias("item")
    )
    most = rows.groupBy("key").count().where(F.col("count") >= SPLIT_FROM).orderBy(F.desc("count")).limit(SPLIT_KEYS)
    hot = F.col("key").isin([r["key"] for r in most.collect()])
    # A session of a small key fits a set, which takes less memory than the tables of a distinct count.
    whole = _per_session(_opened_by_key(rows.where(~hot), gap), F.size(F.collect_set("item")).cast("bigint"))
    split = _per_session(_opened_by_hour(rows.where(hot), gap), F.count_distinct("item"))
    return whole.unionByName(split).withColumnRenamed("key", key)


def _opens(gap: str) -> Column:
    """The time of an event that opens a session, null for any other event."""
    late = F.col("at") > F.col("prev_at") + F.expr(f"interval {gap}")
    return F.when(F.col("prev_at").isNull() | late, F.col("at"))


def _opened_by_key(rows: DataFrame, gap: str) -> DataFrame:
    """Add ``first``, the time at which each event's session opened."""
    in_order = Window.partitionBy("key").orderBy("at")
    rows = rows.withColumn("prev_at", F.lag("at").over(in_order)).withColumn("opens", _opens(gap))
    return rows.withColumn("first", F.max("opens").over(in_order))


def _opened_by_hour(rows: DataFrame, gap: str) -> DataFrame:
    """The same as :func:`_opened_by_key`, with each key's events split by hour."""
    rows = rows.withColumn("hour", F.date_trunc("hour", "at"))
    rows = previous_row(rows, "key", F.col("hour"), ["at"], ["at"]).withColumn("opens", _opens(gap))
    # Of events at the same time, the one that opens the session comes first.
    rows = rows.withColumn("goes_on", F.col("opens").isNull())
    rows = max_before(rows, "key", "hour", ["at", "goes_on"], "opens", out="opened")
    return rows.withColumn("first", F.coalesce("opens", "opened"))


def _per_session(rows: DataFrame, items: Column) -> DataFrame:
    return rows.groupBy("key", "first").agg(
        F.max("at").alias("last"), F.count(F.lit(1)).alias("events"), items.alias("items")
    )
