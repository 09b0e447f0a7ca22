"""Choosing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold, 0 to ``folds - 1``, that a document belongs to by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 5) -> DataFrame:
    """Up to ``rows`` labelled documents outside fold 0, as ``text`` and ``label``.

    The same documents are taken every time: those with the least hash of
    their id. Rows without a label are left out. The ids are chosen before any
    text is read, and being ``rows`` at most, they are sent to the texts.
    """
    ids = (
        labels.where(F.col(label).isNotNull() & (fold("doc_id", folds) != 0))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")
