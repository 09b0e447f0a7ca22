"""Quality scores from gradient-boosted trees over document statistics.

Spark MLlib grows the trees on histograms of the statistics. The saved trees
are then flattened into arrays, so that a task walks all trees for thousands of
documents at once with numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm import text_arrays as ta
from nutriseg.llm.columns import unused_name, with_text_columns
from nutriseg.llm.labels import fold, labelled_sample
from nutriseg.session import materialize, run_dir
from nutriseg.sources.tables import read_table

#: Labelled rows that the trees learn from, at most.
TRAINING_ROWS = 20000
#: A document is good from this score on.
GOOD_FROM = 0.3

_BYTE_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>!=_~^{}[]\\", "stop": b".,;:?"}

STATISTICS = [
    "words", "mean_length", "long_words", "short_words", "distinct_words", "repeated_next",
    "repeated_pairs", "repeated_lines", "words_a_line", *_BYTE_KINDS,
]


class Forest(NamedTuple):
    """Trees as arrays of (tree, node); a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int


def _distinct_per_text(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    _, at = np.unique(ta.mix(hashes + text.astype(np.uint64)), return_index=True)
    return np.bincount(text[at], minlength=texts)


def document_statistics(texts: ta.Texts) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares are 0 where there is nothing to count."""
    n = len(texts)
    words, lines = ta.find_words(texts), ta.find_lines(texts)
    prefix = ta.Prefix(texts)
    hashes, text = prefix.spans(words.starts, words.ends), words.text_of()
    lengths = words.ends - words.starts
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    size = np.maximum(np.diff(texts.bounds), 1)
    at, pairs = ta.window_hashes(hashes, words.first, 2)
    n_lines = np.diff(lines.first)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    columns = [
        np.log1p(count),
        ta.per_text(lengths, words.first) / some,
        ta.per_text(lengths > 12, words.first) / some,
        ta.per_text(lengths <= 3, words.first) / some,
        _distinct_per_text(hashes, text, n) / some,
        ta.per_text(same, words.first) / some,
        1 - (_distinct_per_text(pairs, text[at], n) + (count == 0)) / np.maximum(count - 1, 1),
        1 - _distinct_per_text(prefix.spans(lines.starts, lines.ends), lines.text_of(), n) / n_lines,
        np.log1p(count / n_lines),
    ]
    for members in _BYTE_KINDS.values():
        kind = np.zeros(256, bool)
        kind[list(members)] = True
        columns.append(ta.per_text(kind[texts.data], texts.bounds) / size)
    return np.stack(columns, axis=1)


def flatten(spark: SparkSession, path: str, weights: list[float]) -> Forest:
    """Read the trees of a saved MLlib ensemble; their number and depth bound what is gathered."""
    nodes = (
        spark.read.parquet(f"{path}/data")
        .select(
            "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
            "nodeData.split.featureIndex", F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        )
        .toPandas()
    )
    shape = (len(weights), int(nodes["id"].max()) + 1)
    tree, node = nodes["treeID"].to_numpy(), nodes["id"].to_numpy()
    leaf = nodes["leftChild"].to_numpy() < 0
    arrays = []
    for values, kind in (
        (np.where(leaf, 0, nodes["featureIndex"]), np.int64),
        (np.where(leaf, np.inf, nodes["threshold"]), np.float64),
        (np.where(leaf, node, nodes["leftChild"]), np.int64),
        (np.where(leaf, node, nodes["rightChild"]), np.int64),
        (nodes["prediction"].to_numpy() * np.array(weights)[tree], np.float64),
    ):
        table = np.zeros(shape, kind)
        table[tree, node] = values
        arrays.append(table)
    return Forest(*arrays, depth=int(np.ceil(np.log2(shape[1] + 1))))


def predict(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    margin = np.zeros(len(rows))
    every = np.arange(len(rows))
    for tree in range(len(forest.feature)):
        at = np.zeros(len(rows), np.int64)
        while True:
            goes_left = rows[every, forest.feature[tree, at]] <= forest.threshold[tree, at]
            down = np.where(goes_left, forest.left[tree, at], forest.right[tree, at])
            if (down == at).all():
                break
            at = down
        margin += forest.value[tree, at]
    return 1 / (1 + np.exp(-2 * np.clip(margin, -15, 15)))


def _statistics_column(texts: ta.Texts) -> list[np.ndarray]:
    rows = np.empty(len(texts), object)
    rows[:] = list(document_statistics(texts))
    return [rows]


def fit(labelled: DataFrame, trees: int = 20, depth: int = 4) -> Forest | float:
    """Learn from ``text`` and ``label`` (1: good) of a bounded number of rows.

    With no rows, or with one kind of label only, there is nothing to tell
    apart: the result is then the share of good rows, smoothed towards a half.
    """
    spark = labelled.sparkSession
    rows = materialize(
        spark, with_text_columns(labelled, _statistics_column, "statistics array<double>", keep=["label"]), "quality-rows"
    )
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, n):
        return (good + 0.5) / (n + 1)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=7).fit(
        rows.select("label", array_to_vector("statistics").alias("features")).coalesce(4)
    )
    path = f"{run_dir(spark, 'quality-trees')}/model"
    model.write().save(path)
    return flatten(spark, path, model.treeWeights)


def score(docs: DataFrame, forest: Forest | float, keep: list[str] | None = None, column: str = "score") -> DataFrame:
    """Add ``column``, the probability (0 to 1) that a document is good.

    The statistics cover whole texts. A null or empty text has no words and is
    scored by that.
    """

    def compute(texts: ta.Texts) -> list[np.ndarray]:
        if isinstance(forest, float):
            return [np.full(len(texts), forest)]
        return [predict(forest, document_statistics(texts))]

    return with_text_columns(docs, compute, f"{column} double", keep)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, learning from the labelled ones outside fold 0."""
    docs = read_table(spark, folder, "documents")
    forest = fit(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", TRAINING_ROWS))
    return score(docs, forest, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the trees, learnt from the same rows' labels, call good."""
    forest = fit(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", TRAINING_ROWS))
    column = unused_name(docs, "score")
    return score(docs, forest, column=column).where(F.col(column) >= GOOD_FROM).drop(column)
