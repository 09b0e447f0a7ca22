"""The pipeline on tables built here, odd rows included. All texts are made up."""

import os
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline


def _text(rng, n=120):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the four tables and names their folder."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")

    def write(docs, labels, benchmark):
        for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, score string"),
            ("labels", labels, "doc_id long, quality int, toxic int"),
            ("benchmark", benchmark, "item_id long, text string"),
        ):
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_drops_what_it_should(spark, folder):
    rng = random.Random(9)
    kinds, docs, labels = {}, [], []
    for k in range(600):
        kind = ("good", "good", "poor", "toxic")[k % 4]
        text = {"good": _text(rng), "poor": "buy now " * 60, "toxic": _text(rng, 60) + " zzwurk krruwzz " + _text(rng, 60)}[kind]
        text = text if kind != "poor" else text + _text(rng, 3)
        kinds[k] = kind
        docs.append((k, text, "x"))
        labels.append((k, int(kind != "poor"), int(kind == "toxic")))
    item = _text(rng, 30)
    leak, copied = f"{_text(rng, 60)} {item} {_text(rng, 60)}", _text(rng)
    docs += [(None, leak, "x"), (700, leak + " more", "x"), (701, copied, "x"), (701, copied, "x"), (None, copied, None), (702, _text(rng), None)]
    packed = corpus_pipeline.run(spark, folder(docs, labels, [(1, item), (None, None)])).collect()
    kept = Counter(r.doc_id for r in packed)
    new = {k for k in kinds if zlib.crc32(str(k).encode()) % 5 == 0}
    assert {k for k in new if kept[k]} == {k for k in new if kinds[k] == "good"}
    assert (kept[None], kept[700], kept[701], kept[702]) == (0, 0, 1, 1)


def test_an_empty_corpus_gives_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [], [])).count() == 0
