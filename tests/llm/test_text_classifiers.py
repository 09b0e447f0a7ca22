"""Classifiers and rules on small tables built here, odd rows included. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nutriseg.llm import host_rules, language, quality, toxicity
from nutriseg.llm import text_arrays as ta
from nutriseg.llm.text_arrays import find_lines, find_words, text_chunks

ODD = [None, "", " \n\t", "a", "é", "x" * 50_000, "no words !!! ...", "same same same same same same same same same same same same"]


def _words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_words_and_lines_of_odd_texts():
    texts = pa.array([*ODD, "a\nb\n\nb \r\n", "z"])
    for limit in (1, 30, 1 << 20):
        words, lines = [], []
        for _, run in text_chunks(texts, limit):
            for find, out in ((find_words, words), (find_lines, lines)):
                spans = find(run)
                found = [bytes(run.data[a:b]).decode() for a, b in zip(spans.starts, spans.ends)]
                out += [found[a:b] for a, b in zip(spans.first[:-1], spans.first[1:])]
        plain = [t or "" for t in texts.to_pylist()]
        assert words == [re.findall(r"[^\x20\x09-\x0D]+", t) for t in plain]
        assert lines == [t.split("\n") for t in plain]


@pytest.fixture(scope="module")
def insults(spark):
    """Clean texts, and texts with a made-up insult in them."""
    rows = [(_words(k, 60) + (" zzwurk " if k % 4 == 0 else " ") + _words(-k - 1, 60), int(k % 4 == 0)) for k in range(400)]
    return spark.createDataFrame(rows, "text string, label int")


def test_toxicity_finds_new_texts_with_learnt_ngrams(spark, insults):
    model = toxicity.fit(insults)
    new = [(k, _words(10_000 + k, 200) + (" zzwurk" if k % 2 else ""), 1.0) for k in range(60)]
    new += [(100 + k, t, None) for k, t in enumerate(ODD)]
    got = toxicity.score(spark.createDataFrame(new, "doc_id long, text string, score double"), model).toPandas()
    assert len(got) == len(new) and got["score"].between(0, 1).all()
    for doc_id, score in zip(got["doc_id"], got["score"]):
        assert (score >= 0.5) == (doc_id < 100 and doc_id % 2 == 1)


def test_toxicity_without_labels_gives_the_base_rate(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    got = toxicity.score(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).first()
    assert got.score == pytest.approx(0.5)


def test_quality_tells_repetition_from_prose(spark):
    rows = [(_words(k, 80) if k % 3 else " ".join([_words(k, 1)] * 80), int(k % 3 > 0)) for k in range(300)]
    forest = quality.fit(spark.createDataFrame(rows, "text string, label int"), trees=5)
    new = [(k, _words(5000 + k, 90) if k % 2 else " ".join([_words(5000 + k, 1)] * 90)) for k in range(40)]
    new += [(100 + k, t) for k, t in enumerate(ODD)]
    got = {r.doc_id: r.score for r in quality.score(spark.createDataFrame(new, "doc_id long, text string"), forest).collect()}
    assert len(got) == len(new) and all(0 <= s <= 1 for s in got.values())
    assert all((got[k] >= 0.5) == (k % 2 == 1) for k in range(40))


def test_flat_trees_give_what_the_model_gives(spark, tmp_path):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 4))
    rows = [(r.tolist(), int(r[0] * r[1] > 0.1)) for r in x]
    data = spark.createDataFrame(rows, "x array<double>, label int").select("x", "label", array_to_vector("x").alias("features"))
    model = GBTClassifier(maxIter=6, maxDepth=3, seed=1).fit(data)
    model.write().save(str(tmp_path / "model"))
    forest = quality.flatten(spark, str(tmp_path / "model"), model.treeWeights)
    want = model.transform(data).select("x", vector_to_array("probability").alias("p")).collect()
    got = quality.predict(forest, np.array([r.x for r in want]))
    assert np.allclose(got, [r.p[1] for r in want])


def test_quality_with_one_kind_of_label_is_constant(spark):
    share = quality.fit(spark.createDataFrame([("a b", 1), ("c", 1)], "text string, label int"))
    assert share == pytest.approx(2.5 / 3)
    assert quality.score(spark.createDataFrame([(1, None)], "doc_id long, text string"), share).first().score == share


def test_language_prototypes(spark):
    rows = [(_words(k, 40, letters), lang) for k in range(60) for lang, letters in (("ab", "abcdefg"), ("xy", "tuvwxyzé"))]
    rows += [("abc", None), (None, "ab"), ("123", "ab")]
    prototypes = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert prototypes.languages == ["ab", "xy"]
    new = [(0, _words(900, 30, "abcdefg")), (1, _words(901, 30, "tuvwxyzé")), (2, None), (3, "12 !"), (4, ""), (5, "a")]
    got = {r.doc_id: r for r in language.predict(spark.createDataFrame(new, "doc_id long, text string"), prototypes).collect()}
    assert [got[k].lang_pred for k in range(6)] == ["ab", "xy", "und", "und", "und", "ab"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_without_training_rows(spark):
    empty = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert language.predict(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), empty).first().lang_pred == "und"


def test_letters_are_told_from_emoji_in_all_planes(spark):
    rows = [(_words(k, 40), "ab") for k in range(9)]
    prototypes = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    new = ["\U0001f914\U0001f920", "\U00020000\U00020001", "\U0001f914 abc", "१२३", "ªº"]
    got = language.predict(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), prototypes)
    assert [r.lang_pred for r in got.orderBy("doc_id").collect()] == ["und", "ab", "ab", "und", "ab"]


def test_profiles_bundle_the_vectors_of_all_runs():
    first, second, third = (v.astype(float) for v in language._letter_vectors())
    texts = ["Ab, cab", "zz", "éa 12 b", "", "a" * 500 + " b"]
    [(_, run)] = ta.text_chunks(pa.array(texts))
    got, has_letter = language.profiles(run)
    for text, profile, some in zip(texts, got, has_letter):
        symbols = [int(language._symbol_table()[ord(c)]) for c in f" {re.sub('[^a-zé]+', ' ', text.lower())} "]
        want = sum(
            (first[a] * second[b] * third[c] + language.SINGLE_LETTER * third[b] for a, b, c in zip(symbols, symbols[1:], symbols[2:]) if b),
            np.zeros(language.DIMENSIONS),
        )
        assert some == want.any() and np.allclose(profile, want / max(np.linalg.norm(want), 1e-9), atol=1e-5)


def test_character_ngrams_are_all_runs_within_a_text():
    texts = [t or "" for t in ODD[:5]] + ["Scum scum", "ééé ßß日本語 x", "abcdefgh", "12345"]
    for limit in (1, 1 << 20):
        for row, run in ta.text_chunks(pa.array(texts), limit):
            slots, text = toxicity.character_ngrams(run)
            plain = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in texts[row : row + len(run)]]
            want = [(k, t[i : i + w]) for w in toxicity.WIDTHS for k, t in enumerate(plain) for i in range(len(t) - w + 1)]
            assert [k for k, _ in want] == text.tolist()
            slot_of = dict(zip([g for _, g in want], slots.tolist()))
            assert [slot_of[g] for _, g in want] == slots.tolist() and len(set(slot_of.values())) == len(slot_of)


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    covered = {p for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for p in range(k, k + 5)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\v\f\r"):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_document_counts_match_plain_python(spark):
    texts = [*ODD, "a b c d e a b c d e f", "l m\nl m\n\n\nl m ", *(_words(k, 60, "ab") for k in range(20))]
    docs = spark.createDataFrame([(k, f"h{k % 3}" if k else None, t) for k, t in enumerate(texts)], "doc_id long, host string, text string")
    for r in host_rules.judge(docs, "host").collect():
        want = _plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert (r.host_rate is None) == (r.doc_id == 0)


@pytest.mark.parametrize("large_hosts", [1, 2, 1000])
def test_a_bad_host_takes_its_good_documents_along_but_a_small_one_does_not(spark, monkeypatch, large_hosts):
    monkeypatch.setattr(host_rules, "LARGE_HOSTS", large_hosts)
    good, bad = "one two three four five six seven eight nine ten eleven", "short"
    rows = [("good", good)] * 400 + [("bad", bad)] * 80 + [("bad", good)] * 10 + [("small", bad), ("small", good)]
    docs = spark.createDataFrame([(k, h, t) for k, (h, t) in enumerate(rows)], "doc_id long, site string, text string")
    kept = Counter((r.site, r.base_failed) for r in host_rules.judge(docs, "site").where("kept").collect())
    assert kept == {("good", False): 400, ("small", False): 1}


def test_host_rules_on_an_empty_table(spark):
    assert host_rules.judge(spark.createDataFrame([], "doc_id long, host string, text string"), "host").count() == 0


@pytest.mark.parametrize("drop", [quality.drop_poor, toxicity.drop_toxic])
def test_filters_return_the_columns_they_got(spark, tmp_path, drop):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "some text", 7.5, "x")], "doc_id long, text string, Score double, _score string")
    got = drop(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    # Without labels both probabilities are a half: good, and toxic.
    assert [tuple(r) for r in got.collect()] == ([(1, "some text", 7.5, "x")] if drop is quality.drop_poor else [])
