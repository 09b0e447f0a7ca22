"""Exact similarity join of documents on word n-grams, through a token-group matrix.

Each document is the set of its distinct n-grams of words. Two documents link
when their sets' intersection is at least a given share of their union. The
join keeps similar documents in groups, stores the union of each group's
n-grams, and compares a document only with the members of those groups whose
union covers enough of it.

How the work is spread, with nothing dropped, capped or sampled:

1. Equal sets count once, with the number of documents that have them.
2. *Groups.* The space of n-gram hashes is cut into so many parts that two
   sets above the threshold must agree in several whole parts. Sets that share
   a part meet; those that meet too rarely are out, and the least key met is a
   set's home. A part holds several n-grams, so a passage that many unrelated
   documents quote does not bring them together as a common n-gram would.
3. *Sketches.* Each home is dealt into blocks of bounded size. Before any
   n-grams are sent there, the sets are compared by one bit for each n-gram or
   so, from which the number of n-grams they differ in is at least known. Sets
   that differ too much from all others of the block go no further.
4. *Matrix.* For a block, the matrix holds which n-grams occur in which member. A visitor whose overlap
   with the block's union is below the threshold is turned away at once;
   otherwise the block is opened and the overlaps with all its members are
   counted exactly.
5. Links become connected components by repeated joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm import text_arrays as ta
from nutriseg.llm.columns import unused_name
from nutriseg.llm.components import connected_components
from nutriseg.llm.key_filter import key_filter, may_hold
from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

#: N-grams that a block of the matrix holds, about; two blocks are in memory at once.
BLOCK_TOKENS = 1 << 21


def shingle_sets(texts: ta.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, one text after the other.

    A text of fewer words than ``width`` has one n-gram, the whole of it; a
    text without words has none. Returns the hashes and the texts' bounds.
    """
    words = ta.find_words(texts)
    hashes = ta.Prefix(texts, lower=True).spans(words.starts, words.ends)
    at, grams = ta.window_hashes(hashes, words.first, width)
    counts = np.diff(words.first)
    bounds = np.searchsorted(at, words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            whole[has] += hashes[words.first[short[has]] + k] * _ORDER[k]
        grams = np.insert(grams, bounds[short], ta.mix(whole + counts[short].astype(np.uint64)))
        bounds = bounds + np.concatenate([[0], np.cumsum((counts > 0) & (counts < width))])
    for a, b in zip(bounds[:-1], bounds[1:]):
        grams[a:b].sort()
    fresh = np.ones(len(grams), bool)
    fresh[1:] = grams[1:] != grams[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(grams)]] = True
    return grams[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


_ORDER = ta.mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set; equal sets have equal keys."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mix(grams ^ np.uint64(0x5851F42D4C957F2D)))])
    return ta.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


class SizeClass(NamedTuple):
    """Sets of ``low`` to ``high`` n-grams; two linked ones meet in the class of the larger."""

    low: int
    high: int
    differ: int  # n-grams in which two linked sets of the class differ, at most
    parts: int  # parts that the hashes are cut into
    spare: int  # of them, those that may be empty


@lru_cache
def size_classes(share: int) -> list[SizeClass]:
    """The classes for a share.

    Linked sets of ``a`` and ``b`` n-grams differ in at most ``(a + b) * (100 - share)
    / (100 + share)`` of them. Each spoils one part, so with a quarter more
    parts than that, linked sets agree in many. The spare parts make up for
    empty ones, which say nothing.
    """
    out, low = [], 1
    while low < 1 << 31:
        high = max(low, low * 3 // 2)
        differ = 2 * high * (100 - share) // (100 + share)
        parts = differ + differ // 4 + 1
        spare = 2 + math.ceil(2 * parts * math.exp(-low / parts))
        out.append(SizeClass(low, high, differ, parts + spare, spare))
        low = high + 1
    return out


def part_keys(grams: np.ndarray, bounds: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which linked sets are sure to meet, and the set each belongs to.

    The last six bits of a key are its size class. A set with more empty parts
    than the class allows for also gives its first n-grams in hash order,
    enough of them that two such sets share one; their last bits are ``_SINGLE``.
    """
    low, _, differ, parts, spare = (np.array(c) for c in zip(*size_classes(share)))
    sizes = np.diff(bounds)
    own = np.searchsorted(low, sizes, "right") - 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):
        level = own + step
        meets = (sizes > 0) & (differ[level] > 0)
        if step:
            meets &= sizes * 100 // share >= low[level]
        in_use = meets[text]
        owner, own_grams = text[in_use], grams[in_use]
        if not len(owner):
            continue
        part = ((own_grams >> np.uint64(32)) * parts[level[owner]].astype(np.uint64)) >> np.uint64(32)
        heads = np.ones(len(owner), bool)
        heads[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
        heads = np.flatnonzero(heads)
        code = level[owner[heads]].astype(np.uint64)
        content = ta.mix(np.add.reduceat(ta.mix(own_grams), heads) + ta.mix(part[heads] * np.uint64(64) + code))
        keys.append(content & ~np.uint64(63) | code)
        owners.append(owner[heads])
        filled = np.bincount(owner[heads], minlength=len(sizes))
        for i in np.flatnonzero(meets & (parts[level] - filled > spare[level])):
            few = sizes[i] - -(-sizes[i] * share // 100) + 1
            keys.append(ta.mix(grams[bounds[i] : bounds[i] + few] + np.uint64(level[i] + 1)) | _SINGLE)
            owners.append(np.full(few, i))
    return np.concatenate(keys), np.concatenate(owners)


_SINGLE = np.uint64(63)


def _parts_in_common(size: Column, part: Column, share: int) -> Column:
    """Keys of the part's size class that a set has in common with each set it links with, at least."""
    classes = size_classes(share)
    level = part.bitwiseAND(63).cast("int")
    of_class = F.get(F.array(*(F.lit(c.parts - c.spare) for c in classes)), level)
    high = F.get(F.array(*(F.lit(c.high).cast("long") for c in classes)), level)
    larger = F.least(high, F.floor(size * 100 / share))
    differ = F.floor((size + larger) * (100 - share) / (100 + share))
    return F.when(level == int(_SINGLE), F.lit(1)).otherwise(of_class - differ)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in ta.text_chunks(batch.column("text")):
            grams, bounds = shingle_sets(texts, width)
            sizes = np.diff(bounds)
            keys = pa.array(_set_keys(grams, bounds).view(np.int64), mask=sizes == 0)
            yield _batch(doc_id=batch.column("doc_id").slice(row, len(texts)), n_shingles=sizes.astype(np.int64), set_key=keys)


def _parts(batches: Iterator[pa.RecordBatch], width: int, share: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in ta.text_chunks(batch.column("text")):
            grams, bounds = shingle_sets(texts, width)
            sets, first = np.unique(_set_keys(grams, bounds), return_index=True)
            keys, owners = part_keys(grams, bounds, share)
            once = np.isin(owners, first)
            yield _batch(part=keys[once], set_key=_set_keys(grams, bounds)[owners[once]])


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of those parts that several sets have, with the least set key of each.

    Holds a partition's rows as two longs each; Spark sizes the partitions.
    """
    rows = [(b.column("part").to_numpy(), b.column("set_key").to_numpy()) for b in batches if b.num_rows]
    if not rows:
        return
    parts, sets = (np.concatenate(c) for c in zip(*rows))
    del rows
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    again = parts[1:] == parts[:-1]
    several = np.zeros(len(parts), bool)
    several[1:] |= again
    several[:-1] |= again
    parts, sets = parts[several], sets[order[several]]
    order = np.lexsort((sets, parts))
    parts, sets = parts[order], sets[order]
    fresh = np.ones(len(parts), bool)
    fresh[1:] = (parts[1:] != parts[:-1]) | (sets[1:] != sets[:-1])
    parts, sets = parts[fresh], sets[fresh]
    heads = np.ones(len(parts), bool)
    heads[1:] = parts[1:] != parts[:-1]
    counts = np.diff(np.append(np.flatnonzero(heads), len(parts)))
    least, counts = np.repeat(sets[heads], counts), np.repeat(counts, counts)
    yield _batch(part=parts[counts > 1], set_key=sets[counts > 1], leader=least[counts > 1])


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of 64-bit values as binary values."""
    offsets = pa.py_buffer((bounds * 8).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _sketches(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set a bit map of the parity of the n-grams that fall on each bit.

    A map has the next power of two of bits above the set's size, 64 at least.
    Two sets differ in at least as many n-grams as their maps differ in bits.
    """
    sizes = np.diff(bounds)
    words = np.maximum(1, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) >> 6)
    starts = np.concatenate([[0], np.cumsum(words)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    bit = grams & (words[text].astype(np.uint64) * np.uint64(64) - np.uint64(1))
    maps = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(maps, starts[text] + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return maps, starts


def _sets_of(batches: Iterator[pa.RecordBatch], width: int, wanted, sketch: bool) -> Iterator[pa.RecordBatch]:
    """The n-grams, or the sketch, of each document that may be wanted."""
    for batch in batches:
        ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
        batch = batch.filter(pa.array(may_hold(wanted.value, ids.view(np.uint64))))
        for row, texts in ta.text_chunks(batch.column("text")):
            sets = shingle_sets(texts, width)
            packed = _packed(*(_sketches(*sets) if sketch else sets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), packed], ["node", "grams"])


def _fold(maps: np.ndarray, words: int) -> np.ndarray:
    """Bit maps made as short as ``words``, as if they had been built so."""
    while maps.shape[-1] > words:
        half = maps.shape[-1] // 2
        maps = maps[..., :half] ^ maps[..., half:]
    return maps


def _alike_in_block(table: pa.Table, share: int) -> pa.Table:
    """Rows of those sets that may link with another of the same block or pair of blocks."""
    size = table["n_shingles"].to_numpy()
    maps = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
    length = np.array([len(m) for m in maps])
    alike = np.zeros(len(size), bool)
    for words in np.unique(length):
        short = np.flatnonzero(length == words)
        # Sizes of linked sets are within a factor of two, and so are the lengths of their maps.
        near = np.flatnonzero((length == words) | (length == 2 * words))
        stack = np.stack([_fold(maps[i], words) for i in near])
        for q in short:
            differ = np.bitwise_count(stack ^ maps[q]).sum(axis=1, dtype=np.int64)
            found = near[(100 + share) * differ <= (100 - share) * (size[near] + size[q])]
            if len(found) > 1:
                alike[found] = True
    return table.select(["node", "copies", "member", "home", "i", "j", "second"]).filter(pa.array(alike))


def _links_in_block(table: pa.Table, share: int, *, same_block: bool) -> pa.Table:
    """Compare the sets of two blocks of one home (or of one block with itself)."""
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    member, second = table["member"].to_numpy(), table["second"].to_numpy()
    sets = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    links = np.zeros(len(node), np.int64)
    root = np.arange(len(node))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    # Members of the first block are stored; all of the other block visit them, then the
    # other way round for visitors of the first block and members of the second.
    for side in (False,) if same_block else (False, True):
        stored = np.flatnonzero(member & (second == side))
        if not len(stored):
            continue
        grams = np.concatenate([sets[i] for i in stored])
        holder = np.repeat(np.arange(len(stored)), sizes[stored])
        order = np.argsort(grams, kind="stable")
        holder = holder[order]
        union, starts = np.unique(grams[order], return_index=True)
        starts = np.append(starts, len(grams))
        visitors = np.arange(len(node)) if same_block else np.flatnonzero((second != side) & ~(member & side))
        for q in visitors:
            at = np.searchsorted(union, sets[q])
            at[at == len(union)] = 0
            at = at[union[at] == sets[q]]
            if 100 * len(at) < share * sizes[q]:
                continue
            runs = starts[at + 1] - starts[at]
            rows = np.repeat(starts[at] - np.concatenate([[0], np.cumsum(runs[:-1])]), runs) + np.arange(runs.sum())
            both = np.bincount(holder[rows], minlength=len(stored))
            linked = 100 * both >= share * (sizes[q] + sizes[stored] - both)
            if same_block and member[q]:
                linked &= stored > q
            found = stored[linked]
            if len(found):
                links[q] += copies[found].sum()
                links[found] += copies[q]
                for i in found:
                    a, b = top(q), top(i)
                    root[max(a, b)] = min(a, b)
    head = np.array([top(i) for i in range(len(node))], np.int64)
    return pa.table({"node": node, "other": node[head], "links": links}).filter(pa.array(links > 0))


def link_documents(docs: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """Find all documents that are similar, and the components their links form.

    ``docs`` needs ``doc_id`` (unique, long) and ``text``; other columns are
    not read. Words are split at ASCII white space and compared without regard
    to the case of A-Z. Two documents link when 100 times the size of the
    intersection of their n-gram sets is at least ``share`` times that of the
    union.

    Returns for each document ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (least ``doc_id`` it can reach, its own if none) and
    ``n_links`` (number of documents it links with, copies included). A null
    text, an empty one or one without words has an empty set and no links.
    Equal texts always link. An empty table gives an empty table.
    """
    if not 50 <= share <= 100:
        raise ValueError("share must be from 50 to 100")
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sets = materialize(
        spark, docs.mapInArrow(partial(_sets, width=width), "doc_id long, n_shingles long, set_key long"), "shingle-sets"
    )
    shared = materialize(
        spark,
        docs.mapInArrow(partial(_parts, width=width, share=share), "part long, set_key long")
        .repartition("part")
        .mapInArrow(_shared_parts, "part long, set_key long, leader long"),
        "shared-parts",
    )
    distinct_sets = (
        sets.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"))
    )
    # A set that meets others in fewer parts than it has in common with a linked one has no links.
    shared = shared.join(distinct_sets.select("set_key", "n_shingles"), "set_key").select(
        "part", "set_key", "leader", F.col("part").bitwiseAND(63).alias("level"),
        _parts_in_common(F.col("n_shingles"), F.col("part"), share).alias("needed"),
    )
    enough = shared.groupBy("set_key", "level").agg(F.count("*").alias("n"), F.first("needed").alias("least")).where("n >= least")
    shared = materialize(spark, shared.join(enough.select("set_key", "level"), ["set_key", "level"]), "met-parts")
    homes = shared.groupBy("set_key").agg(F.min("leader").alias("home"))
    placed = materialize(spark, distinct_sets.join(homes, "set_key"), "similar-sets")

    # A set visits the homes of the sets it meets often enough, if they come before its own.
    met = shared.join(placed.select("set_key", "home"), "set_key").select("part", "set_key", "level", "needed", "home")
    open_parts = met.groupBy("part").agg(F.min("home").alias("least"), F.max("home").alias("most")).where("least < most")
    met = met.join(open_parts.select("part"), "part", "left_semi")
    visits = (
        met.join(met.select("part", F.col("home").alias("to")).distinct(), "part")
        .where("to < home")
        .groupBy("set_key", "to", "level")
        .agg(F.count("*").alias("n"), F.first("needed").alias("least"))
        .where("n >= least")
        .select("set_key", "to")
        .distinct()
        .join(placed, "set_key")
        .select("node", "copies", "n_shingles", F.col("to").alias("home"), F.lit(False).alias("member"))
    )
    present = materialize(
        spark, placed.select("node", "copies", "n_shingles", "home", F.lit(True).alias("member")).union(visits), "visits"
    )
    blocks = present.groupBy("home").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_TOKENS).cast("int").alias("blocks"), F.count("*").alias("sets")
    )
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pairs = (
        present.join(blocks.where("sets > 1"), "home")
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node", "copies", "member", "n_shingles", "home",
            F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"), (F.col("own") > F.col("with")).alias("second"),
        )
    )

    def of_documents(nodes: DataFrame, *, sketch: bool) -> DataFrame:
        wanted = spark.sparkContext.broadcast(key_filter(nodes.select("node")))
        return docs.mapInArrow(partial(_sets_of, width=width, wanted=wanted, sketch=sketch), "node long, grams binary")

    def alike_in_block(table: pa.Table) -> pa.Table:
        return _alike_in_block(table, share)

    def links_in_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _links_in_block(table, share, same_block=key[1] == key[2])

    alike = materialize(
        spark,
        pairs.join(of_documents(placed, sketch=True), "node")
        .groupBy("home", "i", "j")
        .applyInArrow(
            alike_in_block, "node long, copies long, member boolean, home long, i int, j int, second boolean"
        ),
        "alike-sets",
    )
    compared = materialize(
        spark,
        alike.join(of_documents(alike, sketch=False), "node").groupBy("home", "i", "j").applyInArrow(links_in_block, "node long, other long, links long"),
        "links",
    )
    components = connected_components(compared.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = compared.groupBy("node").agg(F.sum("links").alias("links")).join(
        components, "node"
    )
    classes = (
        distinct_sets.join(linked, "node", "left")
        .where("copies > 1 or links is not null")
        .select(
            "set_key",
            F.coalesce("component", "node").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return sets.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 4-word n-grams are at least 85 % the same."""
    return link_documents(read_table(spark, folder, "documents"), width=4, share=85)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Keep one row, that with the least id, of each component of near copies.

    Rows are numbered first, so ids may be repeated or null. A row without an id is
    kept only if its whole component has none. Texts without words all stay.
    """
    row = unused_name(docs, "row")
    docs = materialize(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    links = link_documents(docs.select(F.col(row).alias("doc_id"), "text")).where("n_links > 0")
    linked = materialize(
        spark, links.select(F.col("doc_id").alias(row), "component_id").join(docs.select(row, "doc_id"), row), "near-copies"
    )
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("at")))
    kept = linked.groupBy("component_id").agg(least.alias("least")).select(F.col("least.at").alias(row))
    copies = linked.select(row).join(kept, row, "left_anti")
    return docs.join(copies, row, "left_anti").drop(row)
