"""A fixed-size filter that tells which 64-bit keys may belong to a set.

The set may be of any size: it is gathered on the executors into 2**20 words
of 64 bits, so 8 MB reach the driver and each worker, never more. A key of
the set always passes; others pass as often as bits are set, so a filter is
only ever put in front of an exact join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriseg.llm.text_arrays import mix

_WORDS = 1 << 20


def _place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    spread = mix(keys.astype(np.uint64, copy=False))
    return (spread >> np.uint64(44)).astype(np.int64), np.uint64(1) << (spread & np.uint64(63))


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, bit = _place(batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bit.view(np.int64))], ["word", "bit"])


def key_filter(keys: DataFrame) -> np.ndarray:
    """Filter over the only column of ``keys``, a long; nulls are left out."""
    words = keys.mapInArrow(_bits, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    filled = np.zeros(_WORDS, np.uint64)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return filled


def may_hold(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Mask of the 64-bit ``keys`` that may be in the set."""
    word, bit = _place(keys)
    return (filled[word] & bit) != 0
