"""Cluster centres that follow a stream of products, month by month.

Each month all weights are halved, and a centre moves to the weighted mean of where it
was and of the month's products that are nearest to it. The state after each month is
kept. Products may arrive in any order: a batch that reaches back to an earlier month
has the months from there on computed again, from the stored products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import as_double_sql, scaled
from ..operators.neighbours import squared_distances
from ..sources.keyed import UpdateLog
from ..sources.models import SavedModel

#: The day of arrival in UTC, whatever the session's time zone.
_DAY = "date_from_unix_date(cast(floor(unix_seconds(arrived_at) / 86400) AS int))"
_STATE = "month int, cluster int, center array<double>, weight double, batch long"


class Centres(NamedTuple):
    """Centres and their weights after a month."""

    centres: list[list[float]]
    weights: list[float]


class CentreLog:
    """Products by month, and the state after each month, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, model: SavedModel):
        self.spark = spark
        self.model = model
        self.products = f"{path}/products"
        self.states = UpdateLog(spark, f"{path}/states", ["month", "cluster"], ["batch"])
        self.columns = [f"s{i}" for i in range(len(model.features))]

    def state(self, before: int | None = None) -> tuple[int | None, Centres]:
        """The last month with a state (before a month, if given), and the state; the model's own if there is none."""
        start = Centres([list(map(float, c)) for c in self.model.centres], [0.0] * len(self.model.centres))
        if not self.states.exists():
            return None, start
        rows = self.states.read()
        rows = rows if before is None else rows.where(F.col("month") < before)
        last = rows.agg(F.max("month")).first()[0]
        if last is None:
            return None, start
        found = rows.where(F.col("month") == last).orderBy("cluster").collect()
        return last, Centres([list(r.center) for r in found], [r.weight for r in found])

    def _after(self, state: Centres, month: int) -> Centres:
        schema = ", ".join(["rev_id long", *(f"{c} double" for c in self.columns), "month int"])
        products = self.spark.read.schema(schema).parquet(self.products).where(F.col("month") == month)
        now = np.array(state.centres)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(now), now.shape[1] + 1))
            for batch in batches:
                rows = np.stack([column.to_numpy() for column in batch.columns], axis=1)
                nearest = squared_distances(rows, now).argmin(axis=1)
                np.add.at(total, nearest, np.column_stack([rows, np.ones(len(rows))]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "part"])

        # A revision that was delivered again, or whose batch was, is there twice.
        found = products.dropDuplicates(["rev_id"]).select(*self.columns).mapInArrow(sums, "at long, part double")
        found = found.groupBy("at").agg(F.sum("part").alias("part")).toPandas()
        total = np.zeros(now.size + len(now))
        total[found["at"].to_numpy(int)] = found["part"].to_numpy(float)
        total = total.reshape(len(now), -1)
        centres, weights = [], []
        for centre, weight, (*own, size) in zip(state.centres, state.weights, total.tolist()):
            weight /= 2
            centres.append([(weight * c + s) / (weight + size) for c, s in zip(centre, own)] if size else centre)
            weights.append(weight + size)
        return Centres(centres, weights)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's complete products and bring the states up to date from its first month on."""
        values: Sequence[str] = scaled(as_double_sql(self.model.features), self.model.stds)
        batch = batch.withColumn("month", F.expr(f"12 * year({_DAY}) + month({_DAY}) - 1")).persist()
        try:
            first, last = batch.agg(F.min("month"), F.max("month")).first()
            if first is None:
                return
            finite = " AND ".join(f"abs({x}) < CAST('Infinity' AS DOUBLE)" for x in as_double_sql(self.model.features))
            batch.where(f"product_name IS NOT NULL AND categories_en IS NOT NULL AND {finite}").selectExpr(
                "rev_id", *(f"{v} AS {c}" for v, c in zip(values, self.columns)), "month"
            ).write.mode("append").partitionBy("month").parquet(self.products)
        finally:
            batch.unpersist()
        latest, _ = self.state()
        before, state = self.state(before=first)
        rows = []
        for month in range(first if before is None else before + 1, max(last, latest or last) + 1):
            state = self._after(state, month)
            rows += [(month, k, c, w, batch_id) for k, (c, w) in enumerate(zip(state.centres, state.weights))]
        self.states.append(self.spark.createDataFrame(rows, _STATE).coalesce(1))


def start_centre_updates(stream: DataFrame, log: CentreLog, checkpoint: str, trigger: dict):
    """Keep the centres of ``log`` current with a stream of product revisions."""
    return stream.writeStream.foreachBatch(log.add).option("checkpointLocation", checkpoint).trigger(**trigger).start()
