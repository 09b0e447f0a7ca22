"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector by multiplying the first letter's vector rotated by two places,
the second's rotated by one and the third's. A text's profile is the sum
(bundle) of the vectors of all its runs and, so that a text of a word or two has something in
common with its language, of its single letters; a language's prototype is the sum of
the profiles of its texts, each scaled to length 1. A text gets the language
whose prototype makes the smallest angle with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm import text_arrays as ta
from nutriseg.llm.columns import with_text_columns
from nutriseg.llm.labels import fold
from nutriseg.sources.tables import read_table

DIMENSIONS = 1024
#: Letters are told apart by 6-bit symbols; 0 stands for any run of other characters.
_SYMBOLS = 64
#: Weight of a letter by itself beside a run of three.
SINGLE_LETTER = 0.25
UNKNOWN = "und"


class Prototypes(NamedTuple):
    """Languages and their prototype vectors, one row each, of length 1."""

    languages: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Symbol of each character: a-z have their own, other letters share the rest."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(len(table)):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (_SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))
    return np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters


def _symbols(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all characters and the texts' bounds among them."""
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.bounds]
    return _symbol_table()[codes], bounds


def profiles(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Profile of each text, scaled to length 1, and whether it has any letter."""
    symbols, bounds = _symbols(texts)
    has_letter = ta.per_text(symbols > 0, bounds) > 0
    # Words are set apart by one 0; longer runs of other characters are closed up.
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (text[1:] != text[:-1])
    symbols, text = symbols[kept].astype(np.int64), text[kept]
    # One 0 before and after each text keeps very short texts from having no run at all.
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    places = np.sort(np.concatenate([ends[:-1], ends[1:]]), kind="stable")
    symbols = np.insert(symbols, places, 0)
    text = np.insert(text, places, np.repeat(np.arange(len(texts)), 2))
    runs = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
    within = (text[:-2] == text[2:]) & (symbols[1:-1] > 0)
    runs, text = runs[within], text[1:-1][within]
    used = np.zeros(_SYMBOLS**3, bool)
    used[runs] = True
    kinds = np.flatnonzero(used)
    column = np.zeros(_SYMBOLS**3, np.int64)
    column[kinds] = np.arange(len(kinds))
    first, second, third = _letter_vectors()
    bound = first[kinds // _SYMBOLS**2] * second[kinds // _SYMBOLS % _SYMBOLS] * third[kinds % _SYMBOLS]
    bound = bound + np.float32(SINGLE_LETTER) * third[kinds // _SYMBOLS % _SYMBOLS]  # each letter is in the middle once
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for low in range(0, len(texts), 256):
        rows = slice(*np.searchsorted(text, [low, low + 256]))
        high = min(low + 256, len(texts))
        counts = np.bincount((text[rows] - low) * len(kinds) + column[runs[rows]], minlength=(high - low) * len(kinds))
        out[low:high] = counts.reshape(high - low, len(kinds)).astype(np.float32) @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.maximum(length, 1e-9), has_letter


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the profiles of each language's texts, one row for each dimension."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for row, texts in ta.text_chunks(batch.column("text")):
            rows, has_letter = profiles(texts)
            own = languages[row : row + len(texts)]
            for lang in set(own):
                total[lang] = total.get(lang, 0) + rows[(own == lang) & has_letter].sum(axis=0, dtype=np.float64)
    for lang, vector in total.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(vector)], ["lang", "at", "value"]
        )


def learn(labelled: DataFrame) -> Prototypes:
    """Learn prototypes from all rows of ``text`` and ``lang``; rows with a null ``lang`` are left out.

    Every task sends one vector a language into a grouped sum; the driver gets
    one vector a language. An empty table gives no languages.
    """
    sums = (
        labelled.where("lang is not null")
        .select("text", "lang")
        .mapInArrow(_bundles, "lang string, at long, value double")
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    if sums.empty:
        return Prototypes([], np.zeros((0, DIMENSIONS)))
    table = sums.pivot(index="lang", columns="at", values="value").sort_index()
    vectors = table.to_numpy(np.float64)
    return Prototypes(list(table.index), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def predict(docs: DataFrame, prototypes: Prototypes, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1).

    Whole texts count. A text that is null or has no letter gets ``und`` and 0,
    as does every text if no language was learnt. Of equal cosines the first
    language in alphabetical order wins.
    """
    names = np.array([*prototypes.languages, UNKNOWN], object)

    def compute(texts: ta.Texts) -> list[np.ndarray]:
        if len(names) == 1:
            return [np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))]
        rows, has_letter = profiles(texts)
        cosines = rows @ prototypes.vectors.T
        best = np.where(has_letter, cosines.argmax(axis=1), len(names) - 1)
        return [names[best], np.where(has_letter, np.clip(cosines.max(axis=1), 0, 1), 0.0)]

    return with_text_columns(docs, compute, "lang_pred string, score double", keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, learning from those outside fold 2 of 4."""
    docs = read_table(spark, folder, "documents")
    prototypes = learn(docs.where(fold("doc_id", 4) != 2))
    return predict(docs, prototypes, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )
