"""Filter orders, source mixing and whitening against plain Python. All texts and vectors are made up."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nutriseg.llm import filter_audit, mixing, whitening


def _failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def _audit(docs, labels):
    """Counts of every part, order and step, one document after the other."""
    first = {}
    for doc_id, _, text in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    counts, shapley = Counter(), Counter()
    for doc_id, lang, text in docs:
        fails = _failed(text or "") | {"E": first[text or ""] < doc_id}
        quality, toxic = labels.get(doc_id, (None, None))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                key = lang or "", order, step
                removed = fails[letter] and not gone
                counts[(*key, "redundant")] += fails[letter] and gone
                gone |= fails[letter]
                counts[(*key, "kept")] += not gone
                counts[(*key, "removed")] += removed
                counts[(*key, "unique_fails")] += fails[letter] and sum(fails.values()) == 1
                counts[(*key, "good_lost")] += removed and quality == 1
                counts[(*key, "toxic_lost")] += removed and toxic == 1
                shapley[lang or "", letter] += removed
    return counts, shapley


def test_filter_orders_match_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "É" * 10, "A b c", "x" * 3000]
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 40) for _ in range(rng.choice([20, 199, 200, 400]))]
        texts.append(" ".join(words) + rng.choice(["", "", " $", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 9]))
    docs = [(k, rng.choice(["en", "de", None, ""]), rng.choice(texts)) for k in range(150)]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 200, 3)}
    rows = [(*d, "x") for d in docs]
    cells = filter_audit.count_masks(
        spark.createDataFrame(rows, "doc_id long, lang string, text string, failed string"),
        spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int"),
        "lang",
    )
    got = filter_audit.audit_orders(cells).collect()
    counts, shapley = _audit(docs, labels)
    assert len(got) == 3 * 600 == len({(r.part, r.filter_order, r.step) for r in got})
    for r in got:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == counts[r.part, r.filter_order, r.step, name]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_filter_orders_of_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(1, "en", "a"), (1, "en", "a"), (None, "en", "a"), (None, "de", None)]
    cells = filter_audit.count_masks(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labels, "lang")
    assert sorted((r.part, r.failed, r.n) for r in cells.where("n > 0").collect()) == [("de", 1, 1), ("en", 1, 1), ("en", 17, 2)]
    none = filter_audit.count_masks(spark.createDataFrame([], "doc_id long, lang string, text string"), labels, "lang")
    assert filter_audit.audit_orders(none).count() == 0


def _targets(sizes, weights, share, most):
    """Deal out again what is over, step by step."""
    targets, full, left = dict.fromkeys(sizes, 0.0), set(), share * sum(sizes.values())
    while left > 1e-9 and len(full) < len(sizes):
        total = sum(weights[s] for s in sizes if s not in full)
        dealt = {s: left * weights[s] / total for s in sizes if s not in full}
        left = 0.0
        for s, more in dealt.items():
            targets[s] += more
            if targets[s] >= most * sizes[s]:
                left += targets[s] - most * sizes[s]
                targets[s] = most * sizes[s]
                full.add(s)
    return targets


def test_sources_are_mixed_to_their_targets(spark):
    rng = random.Random(6)
    names = [None, "", "B", "a", "z", "é", "\U0001f600"]
    docs = [(k, rng.choices(names, [9, 1, 5, 1, 4, 1, 2])[0], rng.choice([0, 1, 5, 40, 41, 900])) for k in range(4000)]
    docs += [(9000, "z", 5000), (None, "a", 3), (None, "a", 3)]
    weights = dict(zip(names, (3.0, 1.0, 2.0, 5.0, 1.0, 0.5, 40.0)))
    got = mixing.mix_sources(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, size long, copies int"),
        spark.createDataFrame(list(weights.items()), "source string, weight double"),
        share=1.5,
    ).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter(docs)
    sizes = {s: sum(d[2] for d in docs if d[1] == s) for s in names}
    targets = _targets(sizes, weights, 1.5, 2.0)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    for s in names:
        assert abs(taken[s] - targets[s]) <= max(d[2] for d in docs if d[1] == s)


def test_documents_come_as_often_as_the_mix_takes_them(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).cast("long").alias("size"))
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    mixed = mixing.mix_sources(docs, weights, share=2.5, most=3)
    assert Counter(r.copies for r in mixed.collect()) == {2: 500, 3: 500}
    assert mixing.take_copies(mixed).count() == 2500
    assert mixed.exceptAll(mixing.mix_sources(docs, weights, share=2.5, most=3)).count() == 0
    assert mixing.take_copies(mixing.mix_sources(docs, weights.where("false"))).count() == 0
    assert mixing.mix_sources(docs.where("false"), weights).count() == 0


@pytest.mark.parametrize("text", [None, "", " \n", "a", " a\x0bb c  d\n", "x " * 5000])
def test_words_are_counted_between_white_space(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(mixing.count_words("text")).first()[0] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def _check_whitening(spark, x, kind, wanted=None):
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], f"id long, x array<{kind}>, whitened int")
    model = whitening.fit(rows, "x", wanted)
    centred = x.astype(float) - x.mean(axis=0, dtype=float)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    rank = np.linalg.matrix_rank(centred)
    k = min(wanted or rank, rank)
    assert model.components.shape == (k, x.shape[1]) and model.identity_error < 1e-9
    assert np.allclose(model.deviations**2, variances[::-1][:k])
    assert np.allclose(model.explained, variances[::-1][:k] / variances.sum())
    got = np.array([r[-1] for r in whitening.whiten(rows, "x", model).orderBy("id").collect()]).reshape(len(x), k)
    want = centred @ vectors[:, ::-1][:, :k] / np.sqrt(variances[::-1][:k])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)


def test_whitening_matches_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    _check_whitening(spark, mixed, "double")
    _check_whitening(spark, np.floor(64 * mixed).astype(np.int64) + 1_000_000, "bigint", 5)
    # Directions without any deviation: a constant, a repeated dimension, and fewer rows than dimensions.
    flat = mixed.copy()
    flat[:, 3], flat[:, 4] = 7.0, flat[:, 5]
    _check_whitening(spark, flat, "double")
    _check_whitening(spark, mixed[:6], "double")


def test_whitening_of_odd_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [1.0, 2.0]), (6, [1.0, 2.0])]
    df = whitening.usable(spark.createDataFrame(rows, "id long, x array<double>"), "x")
    assert [r.id for r in df.collect()] == [6, 6]
    for few in (df, df.where("false")):  # equal rows, and none
        model = whitening.fit(few, "x")
        assert len(model.components) == 0 and [r.whitened for r in whitening.whiten(few, "x", model).collect()] == [[]] * few.count()
