"""Pairs of strings that differ by one character, without comparing all with each other.

Each string is hashed whole and with each of its characters left out. Two
strings that differ by a replaced character are equal without it, at the same
place. If one has a character more, it is equal to the other without it. So all
pairs meet on a hash, and hardly any others do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Characters hashed at once, about; a single longer string is never cut.
CHUNK_CHARACTERS = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C1B)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))


def shortened_hashes(strings: list[str]) -> tuple[np.ndarray, ...]:
    """Hashes of strings and of what is left of them without one character, in time in proportion to the text.

    Returns the hash of each string; and for each of their characters the
    string's number, the character's place in it, whether the one before is
    another, and the hash of the rest.
    """
    characters = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(s) for s in strings], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    string = np.repeat(np.arange(len(strings)), sizes)
    place = np.arange(len(characters)) - bounds[string]
    terms = _mix(characters.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, int(sizes.max(initial=0)))[place]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    before = total[:-1] - total[bounds[string]]
    after = (total[bounds[string + 1]] - total[1:]) * _INVERSE
    fresh = place == 0
    fresh[1:] |= characters[1:] != characters[:-1]
    return _mix(total[bounds[1:]] - total[bounds[:-1]]), string, place, fresh, _mix(before + after)


def _chunks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    strings, first, size = [], 0, 0
    for text in column.to_pylist():
        if size + len(text) > CHUNK_CHARACTERS and strings:
            yield first, strings
            strings, first, size = [], first + len(strings), 0
        strings.append(text)
        size += len(text)
    if strings:
        yield first, strings


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of strings whole (``place`` is -1) and without the character at a place."""
    for batch in batches:
        for first, strings in _chunks(batch.column("text")):
            whole, string, place, fresh, rest = shortened_hashes(strings)
            ids = batch.column("id").slice(first, len(strings))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([whole, rest]).view(np.int64)),
                    pa.concat_arrays([ids, ids.take(pa.array(string))]),
                    pa.array(np.concatenate([np.full(len(strings), -1), place])),
                    pa.array(np.concatenate([np.ones(len(strings), bool), fresh])),
                ],
                ["key", "id", "place", "fresh"],
            )


def one_edit_apart(strings: DataFrame, column: str) -> DataFrame:
    """All pairs of distinct strings of which one becomes the other by one character.

    The character (a Unicode code point) is inserted, deleted or replaced. Returns ``a``
    and ``b``, with ``a`` before ``b`` by code point, each pair once. Nulls are in no pair, and strings
    of any length are compared whole.

    The joins carry hashes only, and a string's characters give one row each. Strings that meet on a
    hash differ at one and the same place, so a common beginning or word brings none together.
    """
    spark = strings.sparkSession
    texts = strings.select(F.col(column).alias("text")).where("text is not null").distinct()
    texts = materialize(spark, texts.withColumn("id", F.monotonically_increasing_id()), "distinct-strings")
    keys = materialize(spark, texts.mapInArrow(_keys, "key long, id long, place long, fresh boolean"), "string-hashes")
    shortened = keys.where("place >= 0")
    replaced = shortened.alias("x").join(shortened.alias("y"), ["key", "place"]).where("x.id < y.id")
    # Any of several equal characters in a row may be the one inserted; the first stands for all.
    inserted = keys.where("place < 0").alias("x").join(shortened.where("fresh").alias("y"), "key")
    pairs = replaced.select("x.id", F.col("y.id").alias("other_id"), "place", F.lit(True).alias("replaced")).union(
        inserted.select("x.id", "y.id", "y.place", F.lit(False))
    )
    sides = pairs.join(texts, "id").join(texts.select(F.col("id").alias("other_id"), F.col("text").alias("other")), "other_id")

    def without(text: str) -> Column:
        return F.overlay(text, F.lit(""), F.col("place").cast("int") + 1, F.lit(1))

    # Strings that only share a hash are told apart here.
    same = F.when(F.col("replaced"), without("text")).otherwise(F.col("text")) == without("other")
    return sides.where(same).select(F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b"))
