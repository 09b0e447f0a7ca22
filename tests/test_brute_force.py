"""Jobs without expected SQL, checked against plain-Python computations."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from nutriseg.plans import export_jobs, food_reports, revision_jobs, saved_models, word_jobs
from nutriseg.schema import FEATURES

NUMBER = re.compile(
    r"^[ \t\n\x0b\f\r]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\x0b\f\r]*$"
)


def _f32(text):
    return float(np.float32(float(text.strip(" \t\n\x0b\f\r"))))


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _complete(r):
    if r["code"] is None or r["product_name"] is None or r["categories_en"] is None:
        return False
    return all(r[f] is not None and not math.isnan(r[f]) for f in FEATURES)


def test_cast_energy_kj(spark, sf001):
    got = {r.code: r for r in food_reports.cast_energy_kj(spark, sf001).collect()}
    rows = [r for r in _table(sf001, "food") if r["energy_kj_100g"] is not None]
    assert len(got) == len(rows)
    for r in rows:
        g = got[r["code"]]
        ok = bool(NUMBER.match(r["energy_kj_100g"]))
        assert g.ok == ok and g.text == r["energy_kj_100g"]
        if ok:
            want = _f32(r["energy_kj_100g"])
            assert (math.isnan(want) and math.isnan(g.value)) or g.value == want
        else:
            assert g.value is None


def test_food_column_completeness(spark, sf001):
    t = pq.read_table(f"{sf001}/food.parquet")
    got = {r.position: r for r in food_reports.food_column_completeness(spark, sf001).collect()}
    assert len(got) == t.num_columns == 204
    for i, name in enumerate(t.column_names):
        col = t.column(name).to_pylist()
        g = got[i + 1]
        assert g.name == name
        assert g.filled == sum(v is not None for v in col)
        if g.type == "float":
            assert g.nan == sum(v is not None and math.isnan(v) for v in col)
        if g.type == "string":
            assert g.empty == sum(v == "" for v in col)
        assert g.share == pytest.approx(g.filled / t.num_rows)


def _export_lines(folder):
    return sorted(_table(folder, "food_export"), key=lambda r: (r["chunk_id"], r["line_no"]))


def _food_layout(folder):
    schema = pq.read_schema(f"{folder}/food.parquet")
    return [(f.name, str(f.type)) for f in schema if f.name != "prediction"]


def _ingest(folder):
    layout = _food_layout(folder)
    best = {}
    for r in _export_lines(folder):
        if r["line_no"] == 0:
            continue
        f = r["line"].split("\t")
        if len(f) != len(layout) or f[0] == "":
            continue
        if any(t == "float" and v != "" and not NUMBER.match(v) for (n, t), v in zip(layout, f)):
            continue
        t = f[5] if re.match(r"^[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*$", f[5]) else None
        key = (t is not None, int(t) if t is not None else 0, r["chunk_id"], r["line_no"])
        row = {}
        for (n, typ), v in zip(layout, f):
            row[n] = None if v == "" else (_f32(v) if typ == "float" else v)
        if f[0] not in best or key > best[f[0]][0]:
            best[f[0]] = (key, row)
    return {k: v[1] for k, v in best.items()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_export_vs_food_diff(spark, sf001):
    export = _ingest(sf001)
    food = {r["code"]: r for r in _table(sf001, "food")}
    names = [n for n, _ in _food_layout(sf001)]
    got = {r.code: (r.status, r.changed_columns) for r in export_jobs.export_vs_food_diff(spark, sf001).collect()}
    assert set(got) == set(export) | set(food)
    for code, (status, changed) in got.items():
        if code not in food:
            assert (status, changed) == ("new", None)
        elif code not in export:
            assert (status, changed) == ("absent", None)
        else:
            n = sum(not _same(export[code][c], food[code][c]) for c in names)
            assert changed == n and status == ("changed" if n else "same")


def test_score_export_with_saved_model(spark, sf001):
    export = _ingest(sf001)
    stats = sorted((r for r in _table(sf001, "scaler_stats") if r["model_id"] == 1), key=lambda r: r["pos"])
    centres = sorted((r for r in _table(sf001, "cluster_centres") if r["model_id"] == 1), key=lambda r: r["cluster"])
    want = {}
    for code, r in export.items():
        if not _complete(r):
            continue
        s = np.array([0.0 if st["std"] == 0 else r[st["feature"]] / st["std"] for st in stats])
        if not np.all(np.isfinite(s)):
            continue
        d = [float(((s - np.array(c["center"])) ** 2).sum()) for c in centres]
        j = int(np.argmin(d))
        want[code] = (j, d[j])
    got = {r.code: (r.prediction, r.distance) for r in export_jobs.score_export_with_saved_model(spark, sf001).collect()}
    assert set(got) == set(want)
    for code, (p, d) in want.items():
        assert got[code][0] == p and got[code][1] == pytest.approx(d, rel=1e-9)


def test_lloyd_from_saved_centres(spark, sf001):
    stats = sorted((r for r in _table(sf001, "scaler_stats") if r["model_id"] == 1), key=lambda r: r["pos"])
    centres = np.array([c["center"] for c in sorted((r for r in _table(sf001, "cluster_centres") if r["model_id"] == 1), key=lambda r: r["cluster"])])
    x = []
    for r in _table(sf001, "food"):
        if _complete(r):
            s = np.array([0.0 if st["std"] == 0 else r[st["feature"]] / st["std"] for st in stats])
            if np.all(np.isfinite(s)):
                x.append(s)
    x = np.array(x)
    for _ in range(10):
        d = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        sizes = np.bincount(lab, minlength=len(centres))
        costs = np.array([d[lab == j, j].sum() for j in range(len(centres))])
        centres = np.array([x[lab == j].mean(axis=0) if sizes[j] else centres[j] for j in range(len(centres))])
    got = sorted(saved_models.lloyd_from_saved_centres(spark, sf001).collect(), key=lambda r: r.cluster)
    for j, r in enumerate(got):
        assert r.size == sizes[j]
        assert r.cost == pytest.approx(costs[j], rel=1e-9, abs=1e-9)
        assert np.allclose(r.center, centres[j], rtol=1e-9, atol=1e-12)


def _tokens(folder):
    out = []
    for r in _table(folder, "food"):
        if r["ingredients_text"] is not None:
            out.extend(r["ingredients_text"].split(" "))
    return out


def test_approx_distinct_words_within_five_percent(spark, sf001):
    toks = _tokens(sf001)
    r = word_jobs.approx_distinct_words(spark, sf001).collect()[0]
    assert r.tokens == len(toks)
    assert abs(r.distinct_words - len(set(toks))) <= 0.05 * len(set(toks))


def test_approx_top_words_bounds(spark, sf001):
    from collections import Counter

    toks = _tokens(sf001)
    t = len(toks)
    exact = Counter(toks)
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r.word: r.n for r in word_jobs.approx_top_words(spark, sf001).collect()}
    assert len(got) <= 100
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * t
        assert exact[w] >= c100 - 0.002 * t
    for w, n in exact.items():
        if n > c100 + 0.002 * t:
            assert w in got


def test_approx_feature_quantiles_rank_error(spark, sf001):
    rows = [r for r in _table(sf001, "food") if _complete(r)]
    got = food_reports.approx_feature_quantiles(spark, sf001).collect()
    assert len(got) == 15 * 7
    n = len(rows)
    for r in got:
        values = sorted(float(x[r.feature]) for x in rows)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1e-9


def test_approx_distinct_codes_per_editor(spark, sf001):
    rows = _table(sf001, "product_revisions")
    exact = {}
    revs = {}
    for r in rows:
        exact.setdefault(r["editor"], set()).add(r["code"])
        revs.setdefault(r["editor"], set()).add(r["rev_id"])
    got = {r.editor: r for r in revision_jobs.approx_distinct_codes_per_editor(spark, sf001).collect()}
    assert set(got) == set(exact)
    for e, codes in exact.items():
        assert got[e].revisions == len(revs[e])
        assert abs(got[e].codes - len(codes)) <= 0.05 * len(codes)
