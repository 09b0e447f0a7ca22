"""Nested clusters and weighted samples against k-means on all rows."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from nutriseg.operators.coreset import kmeans_coreset
from nutriseg.operators.hierarchy import nested_clusters
from nutriseg.plans import segments

CUTS = range(2, 11)


def _cost(x, centres, weight=1.0):
    return (((x[:, None] - np.array(centres)) ** 2).sum(axis=2).min(axis=1) * weight).sum()


def _centres(df, k, seed, weight=None):
    fit = KMeans(k=k, seed=seed, maxIter=20, initMode="random", featuresCol="v", **({"weightCol": weight} if weight else {}))
    return fit.fit(df.withColumn("v", array_to_vector("scaled_features"))).clusterCenters()


def _check_tree(x, labels):
    """Each cut has its number of clusters, each within one of the cut before."""
    distinct = len(np.unique(x, axis=0))
    for at, k in enumerate(CUTS):
        assert set(labels[:, at]) == set(range(min(k, distinct)))
        if at:
            assert len(set(zip(labels[:, at].tolist(), labels[:, at - 1].tolist()))) == min(k, distinct)


def test_segments_are_nested_and_cost_little_more_than_free_ones(spark, sf001):
    rows = segments._scaled_products(spark, sf001).persist()
    values = {r.code: r.scaled_features for r in rows.collect()}
    found = segments.segment_tree(spark, sf001).collect()
    assert {r.code for r in found} == set(values) and len(found) == len(values)
    x, labels = np.array([values[r.code] for r in found]), np.array([r.segments for r in found])
    _check_tree(x, labels)
    for at, k in enumerate(CUTS):
        cost = sum(((own - own.mean(axis=0)) ** 2).sum() for own in (x[labels[:, at] == j] for j in range(k)))
        assert cost <= 1.25 * min(_cost(x, _centres(rows, k, seed)) for seed in range(5))
    rows.unpersist()


@pytest.mark.parametrize("distinct", [0, 1, 4, 12])
def test_few_distinct_rows_are_never_parted(spark, distinct):
    rows = [(k, [float(k % distinct), 1.0]) for k in range(40)] if distinct else []
    df = spark.createDataFrame(rows, "leaf long, x array<double>")
    found = nested_clusters(df, "leaf", "x", CUTS).collect()
    assert len(found) == len(rows)
    if rows:
        values = dict(rows)
        _check_tree(np.array([values[r.leaf] for r in found]), np.array([r.labels for r in found]))


def test_a_weighted_sample_costs_what_all_rows_cost(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(40_000, 4)) + 9 * rng.integers(0, 3, (40_000, 1))
    x[:30] += 400  # a few far away
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "code long, scaled_features array<double>").persist()
    drawn = kmeans_coreset(df, "code", "scaled_features", 4000).persist()
    sample = {r.code: r.weight for r in drawn.collect()}
    assert len(sample) == drawn.count() == 4000 and min(sample.values()) >= 1
    own, weight = x[list(sample)], np.array(list(sample.values()))
    assert weight.sum() == pytest.approx(len(x), rel=0.05)
    for centres in (_centres(df, 5, 1), _centres(df.join(drawn, "code"), 5, 1, "weight")):
        assert _cost(own, centres, weight) == pytest.approx(_cost(x, centres), rel=0.05)


def test_a_sample_as_large_as_the_table_is_the_table(spark, sf001):
    found = segments.kmeans_coreset(spark, sf001).collect()
    assert {r.weight for r in found} == {1.0}
    assert sorted(r.code for r in found) == sorted(r.code for r in segments._scaled_products(spark, sf001).collect())
    none = spark.createDataFrame([], "code string, x array<double>")
    assert kmeans_coreset(none, "code", "x", 5).count() == 0
