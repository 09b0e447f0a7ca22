"""Operators on small hand-built rows, including odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from nutriseg.functions.numbers import is_number, parse_float, parse_long
from nutriseg.operators import clustering, features, words
from nutriseg.schema import Roles
from nutriseg.sources import delimited, keyed
from nutriseg.sources.tables import Column, table_layout

ROLES = Roles(ids=("code", "name"), features=("x-a", "y"), categories=("category",))


def test_number_rule(spark):
    rows = [(" 2 ",), ("1e40",), ("1,5",), ("",), ("0.1",), ("-inf",), ("NaN",), ("1.5f",),
            ("Infinity",), ("+nan",), (".5",), ("5.",), ("0x10",), ("1e",), ("abc",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select("s", is_number("s").alias("ok"), parse_float("s").alias("v"), parse_long("s").alias("l")).collect()
    want_ok = [True, True, False, False, True, True, True, False, True, True, True, True, False, False, False, None]
    assert [r.ok for r in got] == want_ok
    v = {r.s: r.v for r in got}
    assert v[" 2 "] == 2.0 and v["1e40"] == math.inf and v["-inf"] == -math.inf
    assert math.isnan(v["NaN"]) and math.isnan(v["+nan"])
    assert v["1.5f"] is None and v["1,5"] is None and v[""] is None
    assert v["0.1"] == pytest.approx(0.10000000149011612, abs=0)
    assert {r.s: r.l for r in got}[" 2 "] == 2


def _dirty(spark):
    # Made-up rows with deliberately bad feature text.
    rows = [
        ("001", "a", "2", "7", "c"),
        ("002", "b", "4", "7", "c"),
        ("003", "", "6", "7", "c"),
        ("004", None, "1", "7", "c"),
        ("005", "e", "abc", "7", "c"),
        ("006", "f", "NaN", "7", "c"),
        ("007", "g", None, "7", "c"),
        ("008", "h", "1", "7", None),
        ("009", "i", "8", "7", "c"),
    ]
    return spark.createDataFrame(rows, "code string, name string, `x-a` string, y string, category string")


def test_feature_mart_on_dirty_rows(spark):
    mart, scaler = features.feature_mart(_dirty(spark), ROLES, size=3, order_by=[F.col("code")])
    got = {r.code: r.scaled_features for r in mart.collect()}
    assert got == {"001": [1.0, 0.0], "002": [2.0, 0.0], "003": [3.0, 0.0]}
    assert scaler.stds == (2.0, 0.0)


def test_single_row_scales_to_zero(spark):
    mart, scaler = features.feature_mart(_dirty(spark), ROLES, size=1, order_by=[F.col("code")])
    assert [r.scaled_features for r in mart.collect()] == [[0.0, 0.0]]
    assert scaler.stds == (0.0, 0.0)


def test_infinite_feature_fails_naming_it(spark):
    df = spark.createDataFrame([("1", "a", "1e40", "1", "c"), ("2", "b", "1", "2", "c")],
                               "code string, name string, `x-a` string, y string, category string")
    with pytest.raises(ValueError, match="x-a"):
        features.feature_mart(df, ROLES, size=None)


def test_no_complete_rows_fails(spark):
    df = spark.createDataFrame([("1", None, "1", "1", "c")], "code string, name string, `x-a` string, y string, category string")
    with pytest.raises(ValueError):
        features.feature_mart(df, ROLES, size=None)


def _points(spark, xs):
    return spark.createDataFrame([(i, [float(x)]) for i, x in enumerate(xs)], "id bigint, scaled_features array<double>")


def test_kmeans_small_fits(spark):
    fit = clustering.kmeans_fit(_points(spark, [0, 1, 10, 11]), k=2, seed=21)
    assert sorted(c[0] for c in fit.centres) == [0.5, 10.5]
    assert fit.cost == pytest.approx(1.0)
    assert len(clustering.kmeans_fit(_points(spark, [0, 0, 1, 1]), k=5, seed=1).centres) == 2
    with pytest.raises(ValueError):
        clustering.kmeans_fit(_points(spark, [0, 1]), k=1)


def test_assign_tie_goes_to_lowest(spark):
    df = _points(spark, [5.5])
    out = clustering.kmeans_assign(df, ["scaled_features[0]"], [[0.5], [10.5]]).collect()
    assert out[0].prediction == 0 and out[0].distance == 25.0


@pytest.mark.parametrize(
    "xs,labels,want",
    [
        ([0, 1, 10, 11], [0, 0, 1, 1], 1 - (1 / 110.5 + 1 / 90.5) / 2),
        ([0, 1, 10], [0, 0, 1], (99 / 100 + 80 / 81 + 0) / 3),
        ([1, 1, 1, 1], [0, 0, 1, 1], 0.0),
    ],
)
def test_silhouette_closed_form(spark, xs, labels, want):
    df = spark.createDataFrame([(float(x), c) for x, c in zip(xs, labels)], "x double, c int")
    got = clustering.silhouette(df, ["x"], "c")
    assert got.score == pytest.approx(want, rel=1e-12)


def test_silhouette_one_cluster_is_undefined(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0)], "x double, c int")
    assert clustering.silhouette(df, ["x"], "c").score is None


def test_silhouette_matches_mllib(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.functions import array_to_vector

    rows = [([float(i % 7), float(i * i % 11), float(i % 3)], i % 4) for i in range(60)]
    df = spark.createDataFrame(rows, "v array<double>, c int")
    ours = clustering.silhouette(df, [f"v[{i}]" for i in range(3)], "c").score
    ev = ClusteringEvaluator(featuresCol="f", predictionCol="c", distanceMeasure="squaredEuclidean")
    theirs = ev.evaluate(df.select(array_to_vector("v").alias("f"), F.col("c").cast("double").alias("c")))
    assert ours == pytest.approx(theirs, rel=1e-9)


# Made-up text lines.
LINES = ["red fox’s den", "an ant and an owl", "Ant red", "red  owl owl", ""]


def test_word_count_report(spark):
    lines = words.read_lines(spark, LINES)
    report = words.word_count_report(lines, prefix="a")
    got = [(r.word, r.n) for r in report.counts.collect()]
    assert got == [("Ant", 1), ("and", 1), ("ant", 1), ("den", 1), ("fox’s", 1), ("", 2), ("an", 2), ("owl", 3), ("red", 3)]
    assert report.least == (1, "Ant") and report.most == (3, "red") and report.total == 15
    assert sorted(r.word for r in report.prefixed.collect()) == ["an", "an", "and", "ant"]


def test_word_count_of_nothing(spark):
    lines = spark.createDataFrame([], "line string")
    counts = words.word_counts(words.tokenize(lines))
    assert words.least_frequent_word(counts).count() == 0
    assert words.most_frequent_word(counts).count() == 0
    assert words.total_words(counts).collect()[0].total == 0


def test_write_counts_text_round_trip(spark, tmp_path):
    counts = words.word_counts(words.tokenize(words.read_lines(spark, ["a b\nc a"])))
    out = str(tmp_path / "counts")
    words.write_counts_text(counts, out)
    back = spark.read.schema("word string, n bigint").json(out)
    assert sorted((r.word, r.n) for r in back.collect()) == [("a", 2), ("b\nc", 1)]


LAYOUT = [Column(1, "code", "string"), Column(2, "name", "string"), Column(3, "v", "float")]


def _lines(spark, texts):
    # Made-up export lines, tab-separated, quoting off.
    rows = [(0, 0, "code\tname\tv")] + [(0, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "chunk_id bigint, line_no int, line string")


def test_export_lines_load_rule(spark):
    lines = _lines(spark, ['001\t"open quote\t1.5', "002\t\tbad", "003\tshort", '004\t"q"\t2', "005\tlong\t1\textra", "\tx\t1"])
    ok = delimited.accepted_rows(lines, LAYOUT).orderBy("code").collect()
    assert [(r.code, r.name, r.v) for r in ok] == [("001", '"open quote', 1.5), ("004", '"q"', 2.0)]
    bad = {r.line_no: (r.reason, r.column, r.fields) for r in delimited.rejected_lines(lines, LAYOUT).collect()}
    assert bad == {2: ("bad_number", "v", 3), 3: ("field_count", None, 2), 5: ("field_count", None, 4), 6: ("empty_code", None, 3)}


def test_read_delimited_file(spark, tmp_path):
    path = tmp_path / "export.tsv"
    path.write_text('code\tname\tv\n001\t"open quote\t1.5\n002\t\tbad\n003\tshort\n')
    got = delimited.read_delimited(spark, str(path), LAYOUT).collect()
    assert [(r.code, r.name, r.v) for r in got] == [("001", '"open quote', 1.5)]


@pytest.mark.parametrize("sep", ["\t", ",", "|", ";;"])
def test_header_is_found_with_any_separator_and_order(spark, tmp_path, sep):
    # Made-up export whose columns are all text, so that a header would pass for data.
    layout = [Column(i + 1, n, "string") for i, n in enumerate(("code", "name", "v"))]
    path = tmp_path / "export.txt"
    for names in (["code", "name", "v"], ["code", "v", "name"]):
        path.write_text("\n".join(sep.join(f) for f in [names, ["001", "a b", ""], ["v", "name", "codes"]]))
        got = delimited.read_delimited(spark, str(path), layout, sep).collect()
        assert sorted((r.code, r.name, r.v) for r in got) == [("001", "a b", None), ("v", "name", "codes")]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_carriage_returns_stay_within_fields(spark, tmp_path, end):
    # Made-up export whose second name was entered with a carriage return.
    lines = ["code\tname\tv", "001\ta\t1", "002\tb\rc\t2", "003\td\t"]
    (tmp_path / "a.tsv").write_bytes((end.join(lines) + end).encode())
    got = delimited.load_export_files(spark, str(tmp_path / "a.tsv"), LAYOUT)
    assert sorted((r.code, r.name, r.v) for r in got.collect()) == [("001", "a", 1.0), ("002", "b\rc", 2.0), ("003", "d", None)]


def test_load_export_files_keeps_the_latest_line(spark, tmp_path):
    # Made-up export: code 001 appears three times; the last line in file order wins.
    lines = ["code\tname\tv"] + [f"{i % 7:03d}\tn{i}\t{i}" for i in range(2000)] + ["001\tlast\t9"]
    (tmp_path / "a.tsv").write_text("\n".join(lines) + "\n")
    # Small splits, so one file is read as several blocks in several partitions.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = delimited.load_export_files(spark, str(tmp_path / "a.tsv"), LAYOUT)
        got = {r.code: (r.name, r.v) for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got["001"] == ("last", 9.0)
    assert got["006"] == ("n1994", 1994.0)
    assert got["004"] == ("n1999", 1999.0)
    assert len(got) == 7


@pytest.fixture(params=["10MB", "-1"])
def join_limit(request, spark):
    """Small sides broadcast, and no side broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keyed_load_and_upsert(spark, tmp_path, join_limit):
    table = keyed.VersionedTable(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([("001", "old", 1), ("001", "new", 2), ("002", "b", 3), (None, "x", 4)],
                                 "code string, name string, seq int")
    schema = spark.createDataFrame([], "code string, name string, prediction int").schema
    stored = keyed.load_keyed_table(rows, table, "code", [F.col("seq")], schema=schema)
    assert sorted(tuple(r) for r in stored.collect()) == [("001", "new", None), ("002", "b", None)]
    target = spark.createDataFrame([("001", "a", None), ("002", "b", 4), ("003", "c", 2)], "code string, name string, prediction int")
    table.write(target, 5)
    updates = spark.createDataFrame([("001", 0), ("002", 1), ("003", None), ("009", 3)], "code string, prediction int")
    once = keyed.upsert_predictions(table, updates)
    want = [("001", "a", 0), ("002", "b", 1), ("003", "c", None), ("009", None, 3)]
    assert sorted(tuple(r) for r in once.collect()) == want
    twice = keyed.upsert_predictions(table, updates)
    assert sorted(tuple(r) for r in twice.collect()) == want
    dup = spark.createDataFrame([("001", 0), ("001", 1)], "code string, prediction int")
    with pytest.raises(ValueError):
        keyed.upsert_predictions(table, dup)
    again = keyed.load_keyed_table(rows, table, "code", [F.col("seq")], schema=schema)
    assert {r.prediction for r in again.collect()} == {r.prediction for r in table.read().collect()} == {None}


def test_table_layout_positions(spark):
    df = spark.createDataFrame([], "code string, v float, prediction int")
    assert [(c.position, c.name, c.type_name) for c in table_layout(df.schema)] == [
        (1, "code", "string"), (2, "v", "float"), (3, "prediction", "int")]


def test_kmeans_from_explicit_centres(spark):
    fit = clustering.kmeans_fit(_points(spark, [0, 1, 10, 11, 12]), init=[[0.0], [5.0]], max_iter=3)
    assert fit.centres == ((0.5,), (11.0,))
    assert fit.cost == pytest.approx(0.5 + 2.0)


def test_empty_cluster_keeps_its_centre(spark):
    step = clustering.lloyd(_points(spark, [0, 1]), ["scaled_features[0]"], [[0.0], [100.0]], 2)
    assert step.centres == ((0.5,), (100.0,)) and step.sizes == (2, 0)


def test_a_snapshot_stays_readable_after_later_loads(spark, tmp_path):
    table = keyed.VersionedTable(spark, str(tmp_path / "t"))
    first = table.write(spark.createDataFrame([("a", 1)], "code string, v int"), 0)
    for v in range(1, 4):
        table.write(spark.createDataFrame([("a", v + 1)], "code string, v int"), v)
    assert first.collect()[0].v == 1 and table.read().collect()[0].v == 4


def test_capped_rows_are_spread_reproducibly(spark):
    rows = [(f"{i:03d}", "n", str(i % 5), str(i % 3), "c") for i in range(40)]
    df = spark.createDataFrame(rows, "code string, name string, `x-a` string, y string, category string")
    a, _ = features.feature_mart(df, ROLES, size=10)
    b, _ = features.feature_mart(df, ROLES, size=10)
    assert a.rdd.getNumPartitions() > 1
    assert [r.code for r in a.collect()] == [r.code for r in b.collect()]
    assert a.count() == 10
