"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut into pieces only where they are longer than a sequence. The
pieces are dealt at random into groups of bounded size, and each group is packed
by itself: largest piece first, each into the open sequence that it fills best.
A segment tree over the space that is left finds that sequence in logarithmic
time. Thousands of pieces of all lengths leave hardly any gap, so packing groups
apart costs a sequence or two for each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nutriseg.llm import text_arrays as ta
from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Pieces that one group packs, about.
GROUP_PIECES = 1 << 15
#: Token that ends each document.
END = 0
#: Words whose ids a worker keeps. A few tokens each, so the table stays under 40 MB, also while it grows.
_KNOWN_WORDS = 1 << 19

# What the tokenizer's own rules do to a word of these characters can be said shortly.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^\sa-z0-9à-öø-ÿß]+")


def _byte_letters() -> dict[int, str]:
    """Letters that stand for the UTF-8 bytes of each character: printable bytes for themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    letter = {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(128, 256)}


class WordTokens:
    """Token ids of words, each encoded once.

    For tokenizers that lower-case, drop white space and never join words, so a
    text's ids are its words' ids one after the other. The table is emptied
    when it holds half a million words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_word(self, word: str) -> list[int]:
        if "<|" in word or not _PLAIN.fullmatch(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if not word.isascii():
            return [t.id for p in _SPLIT.findall(word.lower()) for t in self.tokenize(p.translate(self.letters))]
        return [t.id for p in _SPLIT.findall(word.lower()) for t in self.tokenize(p)]

    def encode(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the texts' bounds."""
        words = ta.find_words(texts)
        hashes = ta.Prefix(texts, lower=True).spans(words.starts, words.ends)
        # Case counts in special tokens, which stand between <| and |>.
        special = np.flatnonzero((texts.data[:-1] == ord("<")) & (texts.data[1:] == ord("|")))
        if len(special) and len(hashes):
            own = np.unique(np.searchsorted(words.starts, special, "right") - 1)
            hashes[own] = ~ta.Prefix(texts).spans(words.starts[own], words.ends[own])
        distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > _KNOWN_WORDS:
            self.clear()
        fresh = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(fresh):
            raw = texts.data.tobytes()
            spans = zip(words.starts[example[fresh]], words.ends[example[fresh]])
            ids = [self.encode_word(raw[a:b].decode("utf-8", "replace")) for a, b in spans]
            counts = np.array([len(i) for i in ids])
            starts = len(self.ids) + np.cumsum(counts) - counts
            self.ids = np.concatenate([self.ids, np.fromiter((t for i in ids for t in i), np.uint32, counts.sum())])
            at = np.searchsorted(self.hashes, distinct[fresh])
            self.hashes = np.insert(self.hashes, at, distinct[fresh])
            self.starts = np.insert(self.starts, at, starts)
            self.counts = np.insert(self.counts, at, counts)
        row = np.searchsorted(self.hashes, distinct)[word]
        counts = self.counts[row]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[row] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[words.first]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, *, with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``length`` tokens.

    Each document is its ids and then ``END``; a null or empty text is ``END``
    alone. Returns a row for each piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) and, if asked for, ``ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_tokens(tokenizer)
        for batch in batches:
            for row, texts in ta.text_chunks(batch.column("text")):
                ids, bounds = table.encode(texts)
                rows, piece, crc, chunks = [], [], [], []
                for k in range(len(texts)):
                    own = np.append(ids[bounds[k] : bounds[k + 1]], np.uint32(END)).astype("<u4")
                    for start in range(0, len(own), length):
                        chunk = own[start : start + length]
                        rows.append(row + k)
                        piece.append(start // length)
                        crc.append(zlib.crc32(chunk))
                        chunks.append(chunk)
                piece = np.array(piece, np.int32)
                columns = [
                    batch.column("doc_id").take(pa.array(rows)), pa.array(piece), pa.array(piece.astype(np.int64) * length),
                    pa.array([len(c) for c in chunks], pa.int64()), pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([c.astype(np.int32) for c in chunks], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Put pieces, given from the longest to the shortest, each where the least space is left over.

    Returns the number of the sequence that each piece goes to and its place
    there. Leaf ``c`` of the tree counts the open sequences with ``c`` tokens left.
    """
    leaves = 1 << size.bit_length()
    tree = [0] * (2 * leaves)
    open_with: list[list[int]] = [[] for _ in range(size + 1)]
    chosen, places, sequences = [], [], 0

    def count(space: int, change: int) -> None:
        node = leaves + space
        while node:
            tree[node] += change
            node >>= 1

    for length in lengths:
        node = leaves + length
        if not tree[node]:
            # Up to the first subtree on the right that has any sequence, then down to its least leaf.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            space = node - leaves
            sequence = open_with[space].pop()
            count(space, -1)
        else:
            space, sequence = size, sequences
            sequences += 1
        chosen.append(sequence)
        places.append(size - space)
        if space > length:
            open_with[space - length].append(sequence)
            count(space - length, 1)
    return chosen, places


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` and is read twice, so it
    should be stored. Offsets in a sequence are gapless from 0. Pieces of equal
    length are taken in the order of ``doc_id`` and ``piece``.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequences, places = best_fit(table["length"].to_pylist(), size)
        ids = np.array(sequences, np.int64) + (key[0].as_py() << 32)
        return table.drop(["_group"]).append_column("sequence_id", pa.array(ids)).append_column(
            "offset", pa.array(places, pa.int64())
        )

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    return dealt.groupBy("_group").applyInArrow(run, schema)


def sequences(docs: DataFrame, packed: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, at most ``length`` of them.

    Pieces find their ids by document, number, length and checksum, so ids of documents may be null or repeated.
    """
    same = ["doc_id", "piece", "length", "ids_crc32"]
    ids = token_pieces(docs, tokenizer, length, with_ids=True).dropDuplicates(same)
    return (
        packed.select(*same, "sequence_id", "offset").alias("packed")
        .join(ids.alias("own"), reduce(and_, (F.col(f"packed.{c}").eqNullSafe(F.col(f"own.{c}")) for c in same)))
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select("sequence_id", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids"))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokenize documents with the vocabulary in ``TOKENIZER_DIR`` and pack them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(materialize(spark, token_pieces(docs, tokenizer), "token-pieces"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark, read_table(spark, folder, "documents"))
