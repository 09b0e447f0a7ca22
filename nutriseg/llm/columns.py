"""Add columns computed from whole texts to a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nutriseg.llm.text_arrays import Texts, text_chunks


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or if ``df`` has such a column, the name with as many underscores before it as it takes."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_text_columns(
    df: DataFrame, compute: Callable[[Texts], Sequence[np.ndarray]], new: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return ``df`` with the columns ``new`` (a DDL list) computed from ``text``.

    ``compute`` gets a run of texts and returns one array for each new column,
    with one value a text; a null text reaches it as an empty one. ``keep``
    names the columns to pass on (all by default). A column of ``df`` that has
    the name of a new one is replaced.
    """
    added = T.StructType.fromDDL(new)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.fieldNames()]
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)
    df = df.select(*dict.fromkeys([*kept, "text"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [compute(texts) for _, texts in text_chunks(batch.column("text"))]
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], schema.fieldNames())

    return df.mapInArrow(run, schema)
