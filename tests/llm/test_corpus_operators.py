"""Joins, packing, sharding and rendering against plain Python. All texts are made up."""

import os
import random
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nutriseg.llm import decontamination, jaccard_join, packing, perspectives, sharding
from nutriseg.llm.components import connected_components
from nutriseg.llm.main_text import extract_main_text, main_text


def _prose(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 6))) for _ in range(n)]


def _linked(texts, width, share):
    """All links and components, by comparing every pair."""
    sets = {}
    for k, text in texts.items():
        w = (text or "").lower().encode().split()
        sets[k] = {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    least, links = {k: k for k in texts}, Counter()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in texts:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return {k: (len(sets[k]), least[k], links[k]) for k in texts}


@pytest.mark.parametrize(("width", "share"), [(4, 85), (5, 80), (2, 60)])
def test_similarity_join_finds_exactly_the_links_of_all_pairs(spark, monkeypatch, width, share):
    rng = random.Random(width)
    texts = [None, "", "  ", "one", "ONE", "one two", "a b c d", "a b c d e"]
    quoted = _prose(rng, 40)
    for size in (6, 7, 12, 30, 90, 150, 400):
        base = _prose(rng, size)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + size // 25)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy + _prose(rng, rng.choice([0, 0, 1, size // 12]))))
        texts.append(" ".join(base).upper())
    texts += [" ".join(_prose(rng, 25) + quoted + _prose(rng, 25)) for _ in range(40)]
    rows = dict(enumerate(texts))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows.items()], "doc_id long, text string, component_id string")
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 800)  # so that homes are dealt into several blocks
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.link_documents(docs, width, share).collect()}
    assert got == _linked(rows, width, share)


def test_similarity_join_of_an_empty_table(spark):
    assert jaccard_join.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(1)
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(501, 540)]
    links = chain + star + [(7, 7), (3, 9), (9, 3)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 500 for k in range(500, 540)}, 3: 3, 9: 3}


def test_leaks_are_found_with_words_replaced(spark):
    rng = random.Random(5)
    items = {k: _prose(rng, n) for k, n in enumerate([40, 25, 14, 6, 3])}
    docs, want = [], set()
    for k, item in items.items():
        for changes in (0, 1, len(item) // 10):
            passage = list(item)
            for at in rng.sample(range(len(item)), changes):
                passage[at] = "other"
            text = " ".join(_prose(rng, 50) + passage + _prose(rng, 50))
            if len(item) >= 14 or (changes == 0 and len(item) >= decontamination.LEAST_ITEM):
                want.add((len(docs), k))
            docs.append(text.title().replace(" ", ", ") if changes == 1 else text)
    clean = [" ".join(_prose(rng, 100) + items[0][:9] + _prose(rng, 100)), None, "", "word"]
    rows = [(k, t, 1) for k, t in enumerate(docs + clean)]
    benchmark = [(k, " ".join(i)) for k, i in items.items()] + [(90, None), (91, ""), (None, "left out of it all")]
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string, item_id int"), spark.createDataFrame(benchmark, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.item_id != 3} == {w for w in want if w[1] != 3}
    assert (9, 3) in {(r.doc_id, r.item_id) for r in found}
    whole = next(r for r in found if (r.doc_id, r.item_id) == (0, 0))
    assert (whole.doc_word, whole.item_word, whole.n_words, whole.n_same) == (50, 0, 40, 40)


@pytest.mark.parametrize("size", range(5, 16))
def test_short_items_are_found_with_any_fifth_of_their_words_replaced(spark, size):
    rng = random.Random(size)
    item = _prose(rng, size)
    docs, leaks = [], set()
    for replaced in [(), *combinations(range(size), 1), *combinations(range(size), 2)]:
        passage = ["other" if k in replaced else w for k, w in enumerate(item)]
        if 5 * len(replaced) <= size:
            leaks.add(len(docs))
        docs.append((len(docs), " ".join(_prose(rng, 9) + passage + _prose(rng, 9))))
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    )
    assert {r.doc_id for r in found.collect()} == leaks


def test_items_in_scripts_without_spaces_are_found(spark):
    items = ["中国的首都是哪一座城市？", "日本で一番高い山は何ですか。", "เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร", "«Où» est – la… gare du Nord ?"]
    docs = [f"abc，{items[0]}答案", items[1].replace("高", "低"), f"ก {items[2]} ข", "où est la gare du nord", "กรุงเทพมหานคร", "中国的城市", None]
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(4)}


def test_longest_overlap_matches_all_runs():
    rng = np.random.default_rng(2)
    for _ in range(200):
        same = rng.random(rng.integers(1, 30)) < 0.7
        runs = [b - a for a in range(len(same)) for b in range(a + 1, len(same) + 1) if same[a:b].mean() >= 0.8 and same[a] and same[b - 1]]
        start, length, matches = decontamination.longest_overlap(same)
        assert matches == same[start : start + length].sum()
        assert length == max(runs, default=0) and (not length or matches >= 0.8 * length)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_known_words_take_bounded_memory(tokenizer):
    table = packing.WordTokens(tokenizer)

    def ids(first):
        text = " ".join(f"{k:05x}" for k in range(first, first + 40_000)).encode()
        return table.encode(packing.ta.Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)])))[0]

    before = ids(0)
    for first in range(40_000, 800_000, 40_000):
        ids(first)
        assert sum(a.nbytes for a in (table.hashes, table.starts, table.counts, table.ids)) < 24 << 20
    assert (ids(0) == before).all()


def test_packing_is_a_gapless_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    texts = [None, "", "It's 12ab &&& Don't   ÉTÉ ß × µ", "a\x1cb \x0b x", "<|endoftext|>x", "日本語 ﬁ", "<|EndOfText|>", "<|endoftext|>", "X<|endofTEXT|>"]
    texts += [" ".join(_prose(rng, rng.randint(1, 60))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer, 64).cache()
    packed = packing.pack(pieces, 64)
    rows = packed.collect()
    plain = Tokenizer.from_file(tokenizer)
    want = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    sequences = defaultdict(list)
    for r in rows:
        own = want[r.doc_id][r.start : r.start + r.length]
        assert r.start == 64 * r.piece and (r.length == 64 or r.start + r.length == len(want[r.doc_id]))
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length, own))
    assert Counter(r.doc_id for r in rows) == {k: -(-len(ids) // 64) for k, ids in want.items()}
    for parts in sequences.values():
        parts.sort(key=lambda p: p[0])
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 64
    assert len(sequences) <= -(-sum(map(len, want.values())) // 64) + 3
    written = {r.sequence_id: r.ids for r in packing.sequences(docs, packed, tokenizer, 64).collect()}
    assert written == {k: [t for p in parts for t in p[2]] for k, parts in sequences.items()}


def test_sequences_of_documents_with_repeated_and_missing_ids(spark, tokenizer):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c d e"), (None, "f"), (None, None)], "doc_id long, text string")
    packed = packing.pack(packing.token_pieces(docs, tokenizer, 8).cache(), 8)
    ids = [t for r in packing.sequences(docs, packed, tokenizer, 8).collect() for t in r.ids]
    assert len(ids) == packed.agg(F.sum("length")).first()[0] and ids.count(packing.END) == 5


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(3)
    for size in (7, 64, 100):
        lengths = sorted((rng.randint(1, size) for _ in range(400)), reverse=True)
        left, want = [], []
        for length in lengths:
            fitting = min((space for space in left if space >= length), default=None)
            if fitting is None:
                left.append(size)
                fitting = size
            left[left.index(fitting)] -= length
            want.append(size - fitting)
        chosen, places = packing.best_fit(lengths, size)
        assert places == want and max(chosen) + 1 == len(left)


def test_hilbert_curve_visits_neighbours():
    for dimensions in (2, 3):
        cells = sorted(np.ndindex(*(8,) * dimensions), key=lambda c: sharding.curve_index(c, 3))
        assert [sharding.curve_index(c, 3) for c in cells] == list(range(8**dimensions))
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


@pytest.mark.parametrize("rows", [0, 1, 5, 1003])
def test_shards_are_even_and_gapless(spark, rows):
    df = spark.range(rows).select(
        F.col("id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("host"), F.col("id") % 7)).alias("host"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 50).alias("size"), F.lit("x").alias("shard"),
    )
    got = sharding.hilbert_shards(df, ["host", "size"], 4, ["id"]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(r.id for r in got) == list(range(rows))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(4)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1


def test_shards_part_texts_that_begin_alike(spark):
    """The column names are those that a careless query would use itself."""
    df = spark.range(1600).select("id", F.concat(F.lit("https://www.host-"), F.lpad(F.col("id") % 16, 2, "0")).alias("cell"), F.lit(0).alias("run"))
    got = sharding.hilbert_shards(df, ["cell"], 16, ["id"])
    assert got.columns == ["id", "cell", "run", "shard", "slot"]
    assert got.select("shard", "cell").distinct().count() == 16


def test_each_speaker_is_the_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yes <|im_end|>?"), (1, 2, "bob", "Yes <|im_end|>?"),
        (1, 3, None, None), (1, None, "ann", "first"), (2, 0, "system", "alone"), (3, 70, "ann", "late"), (3, 1, "ann", "early"),
    ]
    got = perspectives.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id, r.stretch, r.speaker) for r in got) == [
        (1, -1, "ann"), (1, -1, "bob"), (1, 0, "ann"), (1, 0, "bob"), (3, 0, "ann"), (3, 1, "ann"),
    ]
    bob = next(r for r in got if r.speaker == "bob" and r.stretch == 0)
    assert bob.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nYes <| im_end|>?<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [bob.text[s.start : s.stop] for s in bob.trained] == ["Yes <| im_end|>?<|im_end|>"]


@pytest.mark.parametrize("conv_id", [1, None])
def test_every_stretch_has_all_speakers_and_the_opening_instructions(spark, conv_id):
    turns = [(0, "system", "Be kind."), (1, "system", "Be brief."), (2, "cat", "once"), *((k, "ann" if k % 2 else "bob", f"{k}") for k in range(3, 150))]
    df = spark.createDataFrame([(conv_id, *t) for t in turns], "conv_id long, turn int, role string, text string")
    got = {(r.stretch, r.speaker): r for r in perspectives.render_perspectives(df).collect()}
    assert set(got) == {(k, s) for k in range(3) for s in ("ann", "bob", "cat")}
    opening = "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>"
    assert all(r.text.startswith(opening) and r.text.count("system") == 2 for r in got.values())
    assert [got[k, "cat"].n_turns for k in range(3)] == [64, 66, 24] and not got[2, "cat"].trained


def test_one_row_of_each_component_is_kept(spark):
    text, other = "a b c d e f g h", "i j k l m n o p"
    rows = [(1, text), (1, text), (None, text), (1, other), (None, "q r s t u v"), (None, "q r s t u v"), (2, "alone in here"), (0, other), (3, None)]
    got = jaccard_join.drop_similar(spark, spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string"))
    assert got.columns == ["doc_id", "text", "row"]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(1, text), (None, "q r s t u v"), (2, "alone in here"), (0, other), (3, None)])


def test_samples_stay_small_when_turns_share_a_number(spark):
    turns = spark.range(1000).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("ann").alias("role"), F.col("id").cast("string").alias("text"))
    got = perspectives.render_perspectives(turns).collect()
    assert len(got) == 16 and sum(r.n_turns for r in got) == 1000 and max(r.n_turns for r in got) == 64


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu, one.</a></li></ul></nav><!-- <p>gone</p> -->
<div class="wrap"><div id="main"><h2>Head &amp; line</h2><p>First <b>bold</b>text, which is long enough to count; really.
<p>Second&nbsp;part<br>goes on, and on, with commas, and an end.</p><p>Short.</p><script>if (a < b) x = "</p>";</script></div>
<div class="side"><ul><li>Link</li><li>More</li></ul></div><div class="user comments"><p>I liked it, a lot, and I say so at length here.</p></div>
</div><form><p>Your name, please, and your address, too.</p></form><footer>&copy; Site, all rights reserved, everywhere.</footer></body></html>"""


def test_main_text_leaves_furniture_out():
    assert main_text(PAGE) == (
        "Head & line First boldtext, which is long enough to count; really. Second part goes on, and on, with commas, and an end. Short."
    )


@pytest.mark.parametrize("wrapper", ['div class="layout with-sidebar"', 'div id="site" class="has-header"', 'form id="page"', 'div class="comments-open"'])
def test_main_text_is_found_within_wrappers_named_like_furniture(wrapper):
    page = PAGE.replace('div class="wrap"', wrapper).replace("</div>\n</div><form>", f"</div>\n</{wrapper.split()[0]}><form>")
    assert main_text(page) == main_text(PAGE)


def test_main_text_in_many_widgets_and_after_closed_drawings():
    texts = [f"Part {k} of the article, which goes on, and on, and ends." for k in range(4)]
    page = "".join(f'<svg class="i"/><div class="elementor-widget-container e{"abcd"[k]}"><p>{t}</p></div>' for k, t in enumerate(texts))
    assert main_text(f'{page}<math/><div class="sidebar"><p>Some, other, text.</p></div>') == " ".join(texts)


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "plain text", "<p>a<p>b", "<div", "a < b", "<p class='x>broken", "</p></div>x", "<nav>only a menu</nav>", "<p>" * 3000 + "deep"]
    df = spark.createDataFrame([(k, p, "x") for k, p in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r for r in extract_main_text(df).collect()}
    assert [got[k].text for k in (0, 1, 2, 3, 5, 7, 8, 9)] == ["", "", "plain text", "a b", "a < b", "x", "", "deep"]
    assert all(r.n_chars == len(r.text) for r in got.values())


LONG = "This part goes on, and on, for much longer than the others; it has commas, and it ends. " * 5


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<body><h1>Title</h1><p>{LONG}</p><ul><li>one</li><li>two</li></ul></body>", f"Title {LONG}one two"),
        (f"<main><section class=intro><p>Soon.</p></section><section class=all><p>{LONG}</p></section></main><div>x</div>", f"Soon. {LONG}"),
        (f"<div><p>{LONG}</p><div class='ad-hoc'><p>Made for it.</p></div></div>", f"{LONG}Made for it."),
        (f"<div id=a><p>{LONG}</p></div><div class='site-footer'>All rights.</div><div class='ad'>Buy.</div>", LONG),
        ("<div class=ad>Longer than all that the article has to say.</div><article><h1>So.</h1><p>Yes.</article>", "So. Yes."),
        (f"<table><tr><td><a>Home</a><td><p>{LONG}</p><p>End</p></table>", f"{LONG}End"),
        (f"<article><h2>A</h2><p>{LONG}</p></article><article><h2>B</h2><p>{LONG}</p></article>", f"A {LONG}B {LONG}"),
    ],
)
def test_articles_come_whole(page, text):
    assert main_text(page) == text.strip()


@pytest.mark.parametrize("tag", ["<div>", "<div class='a b'>", "<ul><li>", "</b></i></div><div>"])
def test_deeply_nested_pages_take_no_longer_than_flat_ones(tag):
    begin = time.process_time()
    assert main_text("".join(f"{tag}text {k}, " for k in range(10_000))).startswith("text 0,")
    assert time.process_time() - begin < 2
