"""Toxicity scores from a linear classifier on character n-grams.

The features say which n-grams of characters a text has. Each is scaled by its
naive Bayes log-count ratio, the logarithm of how much more often toxic texts
have it than clean ones, and logistic regression learns weights for the scaled
features. N-grams that are rare or whose ratio is near nothing are noise in long texts
and are left out. Those of six characters hold short words with the spaces around them,
those of eight the stems of long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm import text_arrays as ta
from nutriseg.llm.columns import unused_name, with_text_columns
from nutriseg.llm.labels import fold, labelled_sample
from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

#: Labelled rows that the classifier learns from, at most.
TRAINING_ROWS = 8000
WIDTHS = (6, 8)
#: N-grams in fewer labelled texts than this are left out,
LEAST_TEXTS = 5
#: and so are those whose ratio is nearer to nothing.
LEAST_RATIO = 1.5
_SLOT_BITS = 22
_SLOTS = 1 << _SLOT_BITS


class NgramModel(NamedTuple):
    """Weight of each n-gram slot (ratio times learnt weight) and the intercept."""

    weights: np.ndarray
    bias: float


def character_ngrams(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every character n-gram, and the text it stands in. A-Z count as a-z."""
    leads = np.flatnonzero((texts.data & 0xC0) != 0x80)
    ends = np.append(leads, len(texts.data))
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(leads, texts.bounds)))
    prefix = ta.Prefix(texts, lower=True)
    slots, owners = [], []
    for width in WIDTHS:
        at = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :]) if len(text) >= width else leads[:0]
        slots.append((prefix.spans(leads[at], ends[at + width]) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64))
        owners.append(text[at])
    return np.concatenate(slots), np.concatenate(owners)


def _distinct(slots: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct slots, with the text they belong to."""
    both = np.unique((text << _SLOT_BITS) | slots)
    return both & (_SLOTS - 1), both >> _SLOT_BITS


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts, and toxic texts, that have each n-gram, summed over a task."""
    seen, toxic = np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
    for batch in batches:
        label = batch.column("label").to_numpy()
        for row, texts in ta.text_chunks(batch.column("text")):
            slots, text = _distinct(*character_ngrams(texts))
            for total, own in ((seen, slots), (toxic, slots[label[row + text] == 1])):
                found, times = np.unique(own, return_counts=True)
                total[found] += times.astype(np.int32)
    for slots in np.array_split(np.flatnonzero(seen), 64):
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots]), pa.array(toxic[slots])], ["slot", "seen", "toxic"])


def _learn_weights(value: np.ndarray, feature: np.ndarray, text: np.ndarray, toxic: np.ndarray, rounds: int) -> np.ndarray:
    """Weight of each feature, and the intercept last, by logistic regression in which both labels count alike."""
    learnt = np.zeros(feature.max(initial=-1) + 2)
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    mean, square = np.zeros_like(learnt), np.zeros_like(learnt)
    for k in range(1, rounds + 1):  # Adam on the logistic loss
        z = np.bincount(text, value * learnt[feature], minlength=len(toxic)) + learnt[-1]
        miss = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) * share
        slope = np.append(np.bincount(feature, value * miss[text], minlength=len(learnt) - 1), miss.sum())
        slope[:-1] += 5e-4 * learnt[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        learnt -= 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return learnt


def fit(labelled: DataFrame, rounds: int = 100) -> NgramModel:
    """Learn from ``text`` and ``label`` (1: toxic) of a bounded number of rows.

    The n-grams are counted on the executors. Only those that tell the labels apart are then
    gathered, as slot numbers of each text. With no rows, or with one kind of label only, the
    model has no weights and gives every text the share of toxic rows.
    """
    spark = labelled.sparkSession
    labelled = materialize(spark, labelled.select("text", "label"), "labelled-texts")
    n, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    ratios = np.zeros(_SLOTS, np.float32)
    if n_toxic in (0, n):
        share = (n_toxic + 0.5) / (n + 1)
        return NgramModel(ratios, float(np.log(share / (1 - share))))
    ratio = f"ln((toxic + 1) / {n_toxic + 2}D) - ln((seen - toxic + 1) / {n - n_toxic + 2}D)"
    told = (
        labelled.mapInArrow(_count_slots, "slot long, seen int, toxic int")
        .groupBy("slot")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .where(f"seen >= {LEAST_TEXTS}")
        .select("slot", F.expr(ratio).alias("ratio"))
        .where(f"abs(ratio) >= {LEAST_RATIO}")
        .toArrow()
    )
    ratios[told["slot"].to_numpy()] = told["ratio"].to_numpy()
    sent = spark.sparkContext.broadcast(ratios)

    def told_slots(texts: ta.Texts) -> list[np.ndarray]:
        slots, text = character_ngrams(texts)
        used = sent.value[slots] != 0
        slots, text = _distinct(slots[used], text[used])
        packed = np.empty(len(texts), object)
        packed[:] = [s.astype(np.int32).tobytes() for s in np.split(slots, np.searchsorted(text, np.arange(1, len(texts))))]
        return [packed]

    table = with_text_columns(labelled, told_slots, "slots binary", keep=["label"]).toArrow()
    rows = [np.frombuffer(s, np.int32) for s in table["slots"].to_pylist()]
    kept, feature = np.unique(np.concatenate(rows), return_inverse=True)
    text = np.repeat(np.arange(n), [len(r) for r in rows])
    learnt = _learn_weights(ratios[kept][feature], feature, text, table["label"].to_numpy().astype(np.int64), rounds)
    weights = np.zeros_like(ratios)
    weights[kept] = ratios[kept] * learnt[:-1]
    return NgramModel(weights, float(learnt[-1]))


def _score(texts: ta.Texts, model: NgramModel) -> list[np.ndarray]:
    slots, text = character_ngrams(texts)
    weighted = model.weights[slots] != 0
    slots, text = _distinct(slots[weighted], text[weighted])
    z = np.bincount(text, model.weights[slots], minlength=len(texts)) + model.bias
    return [1 / (1 + np.exp(-np.clip(z, -30, 30)))]


def score(docs: DataFrame, model: NgramModel, keep: list[str] | None = None, column: str = "score") -> DataFrame:
    """Add ``column``, the probability (0 to 1) that a document is toxic.

    Whole texts are scored. A null or empty text, or one shorter than an
    n-gram, gets the score of a text without features.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, lambda texts: _score(texts, sent.value), f"{column} double", keep)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labelled ones outside fold 0."""
    docs = read_table(spark, folder, "documents")
    model = fit(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", TRAINING_ROWS))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier, learnt from the same rows' labels, does not call toxic."""
    model = fit(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", TRAINING_ROWS))
    column = unused_name(docs, "score")
    return score(docs, model, column=column).where(F.col(column) < 0.5).drop(column)
