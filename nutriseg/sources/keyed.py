"""Keyed tables on plain files: bulk loads as snapshots, updates as appended rows.

Spark enforces no primary key, so the functions here keep one row per key
themselves. A bulk load writes a new snapshot folder ``v=<version>`` beside the
old ones; readers take the newest complete one. Updates (labels, or the
winners of a stream's micro-batches) are appended as narrow rows, and readers
keep the latest row of each key, so nothing stored is ever rewritten and a batch that
is delivered again changes nothing. Files are never deleted: how long to keep them
is up to whoever owns the folder.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqltext import ident
from .tables import file_system, path_exists

_VERSION = re.compile(r"^v=(\d+)$")


def _list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names in a folder with a flag telling whether ``_SUCCESS`` is inside.

    The folder is looked up where Spark writes it: a path without a scheme is
    on the default file system, which on a cluster is seldom the local disk.
    """
    fs, root = file_system(spark, path)
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return [(name, path_exists(spark, f"{path}/{name}/_SUCCESS")) for name in names]


class UpdateLog:
    """Rows appended to a folder, of which the latest of each key counts.

    ``order`` names the columns whose greatest value is the latest; rows that tie
    on all of them should be copies. With no ``key`` a single row counts.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], order: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = list(order)

    def latest(self, df: DataFrame) -> DataFrame:
        """The latest row of each key in ``df``."""
        return latest_rows(df, self.key, [F.col(c) for c in self.order])

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The latest row of each key over everything appended."""
        return self.latest(self.spark.read.parquet(self.path))


class VersionedTable:
    """A table stored as numbered, immutable snapshots, with labels beside them.

    ``base`` names an existing Parquet table that serves as the state before the
    first snapshot; it is only ever read. Labels belong to the snapshot that they were
    set on, so that a new load starts without any.
    """

    def __init__(
        self, spark: SparkSession, root: str, base: str | None = None, key: str = "code",
        label: str = "prediction",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.key = key
        self.label = label

    def versions(self) -> list[int]:
        out = []
        for name, complete in _list_dir(self.spark, self.root):
            m = _VERSION.match(name)
            if m and complete:
                out.append(int(m.group(1)))
        return sorted(out)

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def labels(self, version: int | None) -> UpdateLog:
        """Labels set on a snapshot (``None``: on the base table)."""
        name = "base" if version is None else f"{version:012d}"
        return UpdateLog(self.spark, f"{self.root}/labels-{name}", [self.key], ["set_at"])

    def read(self, version: int | None = None) -> DataFrame | None:
        """A snapshot (the newest by default) with its latest labels in place."""
        v = self.latest_version() if version is None else version
        if v is None and self.base is None:
            return None
        rows = self.spark.read.parquet(self.base if v is None else self.path(v))
        labels = self.labels(v)
        return merge_by_key(rows, labels.read().drop("set_at"), self.key) if labels.exists() else rows

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write snapshot ``version`` and read it back."""
        df.write.mode("errorifexists").parquet(self.path(version))
        return self.spark.read.parquet(self.path(version))

    def set_labels(self, labels: DataFrame) -> None:
        """Append ``(key, label)`` rows, one per key, to the newest snapshot's labels."""
        log = self.labels(self.latest_version())
        log.append(labels.select(self.key, self.label, F.lit(time.time_ns()).alias("set_at")))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order; columns the input lacks become typed nulls."""
    have = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({ident(f.name) if f.name in have else 'NULL'} AS {f.dataType.simpleString()}) AS {ident(f.name)}"
            for f in schema.fields
        ]
    )


def latest_rows(df: DataFrame, key: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key.

    A grouped ``max`` over a struct led by the order columns: partial
    aggregation runs before the shuffle, so a hot key does not land whole in
    one task.
    """
    ordered = df.select("*", *[o.alias(f"_o{i}") for i, o in enumerate(order_by)])
    keys = ", ".join(f"'_o{i}', _o{i}" for i in range(len(order_by)))
    row = ", ".join(ident(c) for c in df.columns)
    best = F.expr(f"max(named_struct({keys}, '_row', struct({row})))").alias("_best")
    return ordered.groupBy(*key).agg(best).selectExpr("_best._row.*")


def one_per_key(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per non-null key."""
    return latest_rows(df.where(F.col(key).isNotNull()), [key], order_by)


def load_keyed_table(
    df: DataFrame,
    table: VersionedTable,
    key: str,
    order_by: Sequence[Column],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Replace a keyed table with ``df``: one row per key, null keys rejected.

    Among rows sharing a key the greatest ``order_by`` wins. With ``schema``
    the rows are conformed to it, so columns missing from the input (such as
    a label the load does not set) are null. Returns the stored table.
    """
    rows = one_per_key(df, key, order_by)
    if schema is not None:
        rows = conform(rows, schema)
    current = table.latest_version()
    return table.write(rows, 0 if current is None else current + 1)


def merge_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``.

    Columns present in ``updates`` take the update's value where the key
    matched -- null included, so an update can clear a label; all other
    columns and unmatched target rows are unchanged. Keys only in
    ``updates`` are inserted with nulls elsewhere.

    The target is the streamed side of a left join, and only its key column is read
    again to find the inserts. Spark broadcasts the updates where they are small,
    and then no target row is shuffled.
    """
    upd_cols = [c for c in updates.columns if c != key]
    u = updates.select(
        F.col(key), *[F.col(c).alias(f"_u_{c}") for c in upd_cols], F.lit(True).alias("_matched")
    )
    kept, inserted = [], []
    for f in target.schema.fields:
        new = F.col(f"_u_{f.name}") if f.name in upd_cols else F.lit(None)
        if f.name == key:
            kept.append(F.col(key))
            inserted.append(F.col(key))
            continue
        old = F.col(ident(f.name))
        if f.name in upd_cols:
            old = F.when(F.col("_matched"), new.cast(f.dataType)).otherwise(old)
        kept.append(old.alias(f.name))
        inserted.append(new.cast(f.dataType).alias(f.name))
    unknown = u.join(target.select(key), key, "left_anti")
    return target.join(u, key, "left").select(*kept).unionByName(unknown.select(*inserted))


def assert_unique_keys(updates: DataFrame, key: str) -> None:
    """Raise if a key occurs twice in ``updates``."""
    most = updates.groupBy(key).count().agg(F.max("count")).collect()[0][0]
    if (most or 0) > 1:
        raise ValueError(f"an update key occurs {most} times")


def upsert_predictions(table: VersionedTable, updates: DataFrame) -> DataFrame:
    """Set labels by key in a keyed table; return the table as now stored.

    Other columns and unmatched rows stay as they were; unknown keys are
    inserted. Duplicate update keys are rejected. Applying the same updates
    twice changes nothing further. Only the labels are written.
    """
    assert_unique_keys(updates, table.key)
    if table.base is None and table.latest_version() is None:
        raise ValueError(f"no keyed table at {table.root}")
    table.set_labels(updates)
    return table.read()


def send_predictions(df: DataFrame, fmt: str, key: str = "code", label: str = "prediction", **options: str) -> None:
    """Write labels back through a connector whose appends replace rows by key.

    Keyed databases such as Cassandra work so: pass the connector's format and its
    ``keyspace`` and ``table`` options.
    """
    project_predictions(df, key, label).write.format(fmt).options(**options).mode("append").save()


def project_predictions(df: DataFrame, key: str = "code", label: str = "prediction") -> DataFrame:
    """Reduce a labelled table to ``(key, label)``."""
    return df.select(key, label)
