"""Finding benchmark items in training documents, also where words were replaced.

A spaced seed is a mask over a short run of words that looks at some positions
and ignores the others. Runs of benchmark items and of documents are hashed
under a few fixed masks and joined on the hash, so a replaced word only hides
the runs in which it stands at a position looked at. Around each hit the item is laid
beside the document and compared word by word.

Words are runs of letters and digits; case A-Z, punctuation and symbols do not count.
Scripts written without spaces are compared character by character. A character of
Chinese or Japanese counts as a word, and a letter of Thai, Khmer and the like as a
quarter of one, or a single long name would pass for a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm import text_arrays as ta
from nutriseg.llm.columns import unused_name
from nutriseg.llm.key_filter import key_filter, may_hold
from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

#: Positions looked at (1) and ignored (0). The first six leave out any one of 7 words and the
#: others, with the first, any two of 10. An overlap of 7 words or more with 80 % the same words
#: always has 7 with one replaced at most, or 10 with two, so one of the masks meets it.
MASKS = (
    "111111", "1011111", "1101111", "1110111", "1111011", "1111101",
    "11110011", "11001111", "1111000011", "1100001111", "1100110011",
)
#: Masks for items of so many words only, which leave out any one of them.
SHORT_MASKS = {5: ("1111", "10111", "11011", "11101"), 6: ("11111", "101111", "110111", "111011", "111101")}
#: An overlap is a leak from this many words on, or the whole item if that is shorter,
LEAST_WORDS = 13
#: if at least this many in a hundred of them are the same.
LEAST_SHARE = 80
#: Items shorter than this are not looked for.
LEAST_ITEM = 5


def _seeds(hashes: np.ndarray, first: np.ndarray, mask: str, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of each run of words under a mask."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, salt, np.uint64)
    for k, looked_at in enumerate(mask):
        if looked_at == "1":
            total += hashes[k : k + n] * _ORDER[k]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:n] == text[len(mask) - 1 :])
    return at, ta.mix(total[at])


_ORDER = ta.mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _term_hashes(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and the texts' bounds. The lowest bit tells single letters of longer words."""
    words, letters = ta.find_terms(texts)
    hashes = ta.Prefix(texts, lower=True).spans(words.starts, words.ends)
    return hashes & ~np.uint64(1) | letters.astype(np.uint64), words.first


def _quarters(hashes: np.ndarray) -> np.ndarray:
    """Length of each word in quarters of a word."""
    return np.where(hashes & np.uint64(1), 1, 4)


def _all_masks(short: list[int]) -> list[tuple[str, int | None]]:
    """The masks, and those for each length of short items with that length."""
    return [*((m, None) for m in MASKS), *((m, n) for n in short for m in SHORT_MASKS[n])]


def _seed_rows(batches: Iterator[pa.RecordBatch], masks: list[tuple[str, int | None]], wanted=None) -> Iterator[pa.RecordBatch]:
    """Hash, owner (first column) and position of all seeds of items, or of those of documents that may be wanted."""
    for batch in batches:
        for row, texts in ta.text_chunks(batch.column("text")):
            hashes, first = _term_hashes(texts)
            sizes = np.diff(first)
            text = np.repeat(np.arange(len(texts)), sizes)
            for salt, (mask, length) in enumerate(masks):
                at, seeds = _seeds(hashes, first, mask, salt)
                if wanted is None and length:
                    own = sizes[text[at]] == length
                    at, seeds = at[own], seeds[own]
                if wanted is not None:
                    hit = may_hold(wanted.value, seeds)
                    at, seeds = at[hit], seeds[hit]
                owner = batch.column(0).slice(row, len(texts)).take(pa.array(text[at]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), owner, pa.array(at - first[text[at]])], ["seed", "owner", "at"]
                )


def _term_rows(batches: Iterator[pa.RecordBatch], wanted=None) -> Iterator[pa.RecordBatch]:
    """The word hashes of each text, packed; of documents only those that may be wanted, of items those long enough."""
    for batch in batches:
        if wanted is not None:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(may_hold(wanted.value, ids.view(np.uint64))))
        for row, texts in ta.text_chunks(batch.column("text")):
            hashes, first = _term_hashes(texts)
            offsets = pa.py_buffer((first * 8).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(np.ascontiguousarray(hashes))])
            rows = pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), packed], ["owner", "words"])
            if wanted is None:
                rows = rows.filter(pa.array(ta.per_text(_quarters(hashes), first) >= 4 * LEAST_ITEM))
            yield rows


def longest_overlap(same: np.ndarray, share: int = LEAST_SHARE) -> tuple[int, int, int]:
    """Start, length and matches of the longest run in which ``share`` % of the positions are the same.

    It begins and ends at a match.
    """
    if not same.any():
        return 0, 0, 0
    gain = np.concatenate([[0], np.cumsum(np.where(same, 100 - share, -share))])
    low = np.minimum.accumulate(np.where(np.append(same, False), gain, 100 * len(gain)))
    # The first match from which the gain up to each end is not negative.
    start = np.searchsorted(-low, -gain, "left")
    length = np.where(np.append(False, same), np.arange(len(gain)) - start, 0)
    stop = int(length.argmax())
    start = int(start[stop])
    return start, stop - start, int(same[start:stop].sum())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            item, doc = np.frombuffer(row["item_words"], np.uint64), np.frombuffer(row["doc_words"], np.uint64)
            skip = max(0, -row["shift"])
            same = item[skip : skip + len(doc)] == doc
            start, length, matches = longest_overlap(same)
            size = _quarters(item)
            least = min(4 * LEAST_WORDS, size.sum())
            long_enough = size[skip + start : skip + start + length].sum() >= least
            if not long_enough and len(same) == len(item) and 100 * same.sum() >= LEAST_SHARE * len(item):
                # The whole item is there, with its first or last word replaced.
                start, length, matches, long_enough = 0, len(item), int(same.sum()), True
            if long_enough:
                out.append((row["doc_id"], row["item_id"], max(0, row["shift"]) + start, skip + start, length, matches))
        names = ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_same"]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find all passages of benchmark items in documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; ids are longs. Returns one row for each document and item with an
    overlap of at least 13 words, or the whole of a shorter item, of which at
    least 80 % are the same word at the same place: ``doc_id``, ``item_id``,
    ``doc_word`` and ``item_word`` (where the overlap starts, in words),
    ``n_words`` and ``n_same``. Of several overlaps the one with the most same
    words is given, the first of equal ones. Null and empty texts have none, and
    items of fewer than 5 words are not looked for.

    Only seeds that the benchmark may have leave the tasks that read the
    documents; a filter of fixed size tells them.
    """
    spark = docs.sparkSession
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text").where("item_id is not null")
    items = materialize(spark, benchmark.mapInArrow(_term_rows, "owner long, words binary"), "item-words")
    lengths = items.select((F.length("words") / 8).cast("int").alias("n")).where(F.col("n").isin(*SHORT_MASKS)).distinct()
    masks = _all_masks(sorted(r.n for r in lengths.collect()))
    seed_schema = "seed long, owner long, at long"
    item_seeds = materialize(
        spark,
        benchmark.mapInArrow(partial(_seed_rows, masks=masks), seed_schema)
        .join(items.select("owner"), "owner", "left_semi")
        .select("seed", F.col("owner").alias("item_id"), F.col("at").alias("item_at"))
        .distinct(),
        "item-seeds",
    )
    wanted = spark.sparkContext.broadcast(key_filter(item_seeds.select("seed")))
    hits = (
        docs.mapInArrow(partial(_seed_rows, masks=masks, wanted=wanted), seed_schema)
        .join(item_seeds, "seed")
        .select(F.col("owner").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    hits = materialize(spark, hits, "benchmark-hits")
    hit_docs = spark.sparkContext.broadcast(key_filter(hits.select("doc_id")))
    doc_words = docs.mapInArrow(partial(_term_rows, wanted=hit_docs), "owner long, words binary")
    beside = (
        hits.join(items.select(F.col("owner").alias("item_id"), F.col("words").alias("item_words")), "item_id")
        .join(doc_words.select(F.col("owner").alias("doc_id"), "words"), "doc_id")
        .withColumn(
            "doc_words",
            F.expr("substring(words, cast(8 * greatest(shift, 0) + 1 as int), cast(length(item_words) + 8 * least(shift, 0) as int))"),
        )
        .select("doc_id", "item_id", "shift", "item_words", "doc_words")
    )
    found = beside.mapInArrow(_verify, "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_same long")
    best = F.max(F.struct("n_same", -F.col("n_words"), -F.col("doc_word"), -F.col("item_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col3")).alias("doc_word"), (-F.col("best.col4")).alias("item_word"),
        (-F.col("best.col2")).alias("n_words"), "best.n_same",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark's items in all documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark.

    Rows are numbered first, so ids may be repeated or null.
    """
    row = unused_name(docs, "row")
    docs = materialize(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    leaks = find_leaks(docs.select(F.col(row).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns).drop(row)
