"""Frequent sets and strings one edit apart, against comparisons of everything with everything."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from nutriseg.operators import itemsets
from nutriseg.operators.itemsets import frequent_sets
from nutriseg.operators.near_strings import one_edit_apart
from nutriseg.plans.export_jobs import ingested_export
from nutriseg.plans.similar import similar_product_names
from nutriseg.plans.word_jobs import ingredient_sets


def _counted(baskets, least):
    """Rows that hold each set of two or more items, one size after the other."""
    found, size = {}, 1
    level = {frozenset([item]) for basket in baskets for item in basket}
    while level:
        counts = {items: sum(items <= basket for basket in baskets) for items in level}
        frequent = {items for items, n in counts.items() if n >= least}
        if size > 1:
            found |= {tuple(sorted(items)): counts[items] for items in frequent}
        size += 1
        level = {a | b for a, b in combinations(frequent, 2) if len(a | b) == size}
    return found


def test_frequent_sets_are_those_of_a_full_count(spark):
    rng = random.Random(4)
    baskets = [[i for i in "abcdefgh" if rng.random() < 0.5] * rng.randint(1, 2) for _ in range(200)]
    baskets += [None, [], ["a", None, "b"], ["é", "Z", "a"]]
    got = frequent_sets(spark.createDataFrame([(b, 1) for b in baskets], "basket array<string>, items int"), "basket", 5, 10).collect()
    wanted = _counted([frozenset(i for i in b or [] if i) for b in baskets], 21)
    assert {tuple(r.items): r.rows for r in got} == wanted and len(got) == len(wanted) > 30
    assert all(r.share == r.rows / 204 for r in got)


def test_counts_of_blocks_add_up_when_batches_cut_rows(monkeypatch):
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", 500)
    monkeypatch.setattr(itemsets, "BLOCK_BITS", 640)
    rng = random.Random(6)
    baskets = [rng.sample(range(5), rng.randint(1, 5)) for _ in range(1500)]
    pairs = pa.table({"row": [7 * k for k, b in enumerate(baskets) for _ in b], "item": [i for b in baskets for i in b]})
    blocks = [b["bits"][0].as_py() for b in itemsets._bit_blocks(iter(pairs.to_batches(max_chunksize=77)), 5)]
    bits = [np.unpackbits(np.frombuffer(b, np.uint8).reshape(5, -1), axis=1) for b in blocks]
    # Each block has rows of its own and a bounded size, whatever the number of rows.
    assert len(bits) > 10 and max(b.size for b in bits) <= 640
    for a, b in combinations(range(5), 2):
        assert sum(int((x[a] & x[b]).sum()) for x in bits) == sum(a in s and b in s for s in baskets)


def test_too_few_rows_have_no_frequent_sets(spark):
    rows = spark.createDataFrame([(["a", "b"],)] * 3, "items array<string>")
    assert frequent_sets(rows, "items").count() == frequent_sets(rows.where("false"), "items").count() == 0
    assert [tuple(r) for r in frequent_sets(rows, "items", 3, 100).collect()] == [(["a", "b"], 3, 1.0)]


def test_ingredient_sets(spark, sf001):
    texts = [r[0] for r in spark.read.parquet(f"{sf001}/food.parquet").select("ingredients_text").where("ingredients_text is not null").collect()]
    wanted = _counted([frozenset(p.strip(" \t\r\n") for p in t.split(",")) - {""} for t in texts], max(20, len(texts) / 50))
    assert {tuple(r["items"]): r.products for r in ingredient_sets(spark, sf001).collect()} == wanted


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _pairs(strings):
    by_size = {}
    for s in set(strings) - {None}:
        by_size.setdefault(len(s), []).append(s)
    near = [(a, b) for n, own in by_size.items() for a, b in combinations(own, 2)]
    near += [(a, b) for n, own in by_size.items() for a in own for b in by_size.get(n + 1, [])]
    return {(min(p), max(p)) for p in near if _one_edit(*p)}


def test_strings_one_edit_apart_are_those_of_all_pairs(spark):
    rng = random.Random(8)
    strings = ["".join(rng.choices("abé😀 ", k=rng.randint(0, 5))) for _ in range(600)]
    long = "".join(rng.choices("xyz", k=300_000))
    strings += [None, None, "", long, long[:150_000] + "!" + long[150_000:], long[:-1] + "?"]
    got = [tuple(r) for r in one_edit_apart(spark.createDataFrame([(s, 0) for s in strings], "text string, id int"), "text").collect()]
    assert len(got) == len(set(got)) and set(got) == _pairs(strings)


def test_no_strings_have_no_pairs(spark):
    assert one_edit_apart(spark.createDataFrame([], "text string"), "text").count() == 0


def test_similar_product_names(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/food.parquet").select("code", "product_name")
    codes = {tuple(r) for r in rows.union(ingested_export(spark, sf001).select("code", "product_name")).collect() if r.product_name is not None}
    products = Counter(name for _, name in codes)
    got = [tuple(r) for r in similar_product_names(spark, sf001).collect()]
    assert sorted(got) == sorted((a, b, products[a], products[b]) for a, b in _pairs(products))
