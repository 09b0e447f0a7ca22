"""Saved clustering models: scaler state plus centres.

A saved model is two small tables that travel together:

* scaler statistics ``(model_id, pos, feature, n, mean, std)`` -- the feature
  order and the per-feature sample standard deviation used to scale rows;
* centres ``(model_id, cluster, center, k, trained_at)`` in scaled space.

Both are bounded by the model's size (features x clusters), never by the data,
so reading them to the driver and turning them into literal expressions is
safe at any data volume.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("pos", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("mean", T.DoubleType(), False),
        T.StructField("std", T.DoubleType(), False),
    ]
)

CENTRES_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("k", T.IntegerType(), False),
        T.StructField("trained_at", T.TimestampType(), False),
    ]
)


@dataclass(frozen=True)
class SavedModel:
    """Feature order, scaler std and centres of one clustering model."""

    model_id: int
    features: tuple[str, ...]
    stds: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...]
    means: tuple[float, ...] = ()
    counts: tuple[int, ...] = ()

    @property
    def k(self) -> int:
        return len(self.centres)


def load_models(scaler_stats: DataFrame, cluster_centres: DataFrame) -> dict[int, SavedModel]:
    """Read every model in the two tables (a few hundred numbers) to the driver."""
    # Repeated rows are copies; they are dropped here, on a few hundred rows,
    # rather than with a shuffle.
    stats = scaler_stats.select("model_id", "pos", "feature", "n", "mean", "std").collect()
    centres = cluster_centres.select("model_id", "cluster", "center").collect()
    by_model: dict[int, dict] = {}
    for r in stats:
        by_model.setdefault(int(r.model_id), {"stats": {}, "centres": {}})["stats"][int(r.pos)] = r
    for r in centres:
        by_model.setdefault(int(r.model_id), {"stats": {}, "centres": {}})["centres"][int(r.cluster)] = r
    models = {}
    for mid, parts in sorted(by_model.items()):
        st = parts["stats"]
        cs = parts["centres"]
        if not st or not cs:
            continue
        if sorted(st) != list(range(len(st))) or sorted(cs) != list(range(len(cs))):
            raise ValueError(f"model {mid}: positions or clusters are not numbered from 0")
        models[mid] = SavedModel(
            model_id=mid,
            features=tuple(st[p].feature for p in range(len(st))),
            stds=tuple(float(st[p].std) for p in range(len(st))),
            centres=tuple(tuple(float(x) for x in cs[c].center) for c in range(len(cs))),
            means=tuple(float(st[p].mean) for p in range(len(st))),
            counts=tuple(int(st[p].n) for p in range(len(st))),
        )
    return models


def load_scaler(scaler_stats: DataFrame, model_id: int) -> SavedModel:
    """Feature order and std of one model, without its centres."""
    rows = scaler_stats.where(F.col("model_id") == model_id).select("pos", "feature", "n", "mean", "std").collect()
    by_pos = {int(r.pos): r for r in rows}
    if not by_pos or sorted(by_pos) != list(range(len(by_pos))):
        raise KeyError(f"no complete scaler statistics for model {model_id}")
    order = range(len(by_pos))
    return SavedModel(
        model_id=model_id,
        features=tuple(by_pos[p].feature for p in order),
        stds=tuple(float(by_pos[p].std) for p in order),
        centres=(),
        means=tuple(float(by_pos[p].mean) for p in order),
        counts=tuple(int(by_pos[p].n) for p in order),
    )


def model_tables(
    spark: SparkSession,
    model_id: int,
    features: Sequence[str],
    stats: Sequence[tuple[int, float, float]],
    centres: Sequence[Sequence[float]],
    trained_at: _dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Build the scaler and centre tables of a model from driver-side values.

    ``stats`` holds ``(n, mean, std)`` per feature in ``features`` order.
    """
    when = trained_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    scaler = spark.createDataFrame(
        [
            (int(model_id), i, f, int(n), float(m), float(s))
            for i, (f, (n, m, s)) in enumerate(zip(features, stats, strict=True))
        ],
        SCALER_SCHEMA,
    )
    cents = spark.createDataFrame(
        [(int(model_id), j, [float(x) for x in c], len(centres), when) for j, c in enumerate(centres)],
        CENTRES_SCHEMA,
    )
    return scaler, cents


def save_model(
    path: str,
    scaler: DataFrame,
    centres: DataFrame,
    mllib_model=None,
) -> str:
    """Persist a model under ``path``, replacing any earlier one for readers.

    Each save is a new numbered version ``path/v=<n>`` holding
    ``scaler_stats`` and ``cluster_centres`` as Parquet (so the model can
    scale and label raw rows later) and, when given, the fitted MLlib model
    under ``mllib``; :func:`read_saved_model` reads the newest complete one.
    Earlier versions are left in place. Returns the version's folder.
    """
    from .keyed import VersionedTable

    spark = scaler.sparkSession
    versions = VersionedTable(spark, path)
    latest = max(_model_versions(spark, path), default=-1)
    target = versions.path(latest + 1)
    centres.coalesce(1).write.mode("errorifexists").parquet(f"{target}/cluster_centres")
    if mllib_model is not None:
        mllib_model.write().save(f"{target}/mllib")
    # Written last: a version counts as saved once its scaler statistics exist.
    scaler.coalesce(1).write.mode("errorifexists").parquet(f"{target}/scaler_stats")
    return target


def _model_versions(spark: SparkSession, path: str) -> list[int]:
    from .keyed import _VERSION, _list_dir

    out = []
    for name, _ in _list_dir(spark, path.rstrip("/")):
        m = _VERSION.match(name)
        if m:
            out.append(int(m.group(1)))
    return out


def read_saved_model(spark: SparkSession, path: str) -> dict[int, SavedModel]:
    """Models of the newest complete version saved under ``path``."""
    from .keyed import VersionedTable

    versions = VersionedTable(spark, path)
    for v in sorted(_model_versions(spark, path), reverse=True):
        base = versions.path(v)
        try:
            scaler = spark.read.parquet(f"{base}/scaler_stats")
        except Exception:
            continue
        return load_models(scaler, spark.read.parquet(f"{base}/cluster_centres"))
    raise FileNotFoundError(f"no saved model under {path}")
