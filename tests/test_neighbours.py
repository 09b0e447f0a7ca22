"""Nearest neighbours against a comparison of all pairs."""

import numpy as np
import pytest

from nutriseg.operators.neighbours import nearest_neighbours
from nutriseg.plans.inputs import finite_food
from nutriseg.plans.similar import similar_products


def _check(got, ids, x, k):
    """Ranks, distances and keys of ``got`` (id, rank, other, distance) against all pairs."""
    place = {key: at for at, key in enumerate(ids)}
    apart = np.stack([((x - row) ** 2).sum(axis=1) for row in x])
    np.fill_diagonal(apart, np.inf)
    wanted = np.sort(apart, axis=1)[:, : min(k, len(ids) - 1)]
    assert len(got) == wanted.size and len({(r[0], r[2]) for r in got}) == len(got)
    for key, rank, other, distance in got:
        assert key != other and distance == pytest.approx(apart[place[key], place[other]])
        assert distance == pytest.approx(wanted[place[key], rank - 1])


@pytest.mark.parametrize(("rows", "block_rows"), [(1, 8), (7, 8), (900, 40), (900, 4096)])
def test_neighbours_are_those_of_all_pairs(spark, rows, block_rows):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 4)) + 6 * rng.integers(0, 4, (rows, 1))
    x[rows // 2 : rows // 2 + 60] = x[0]  # many equal rows,
    x[-60:-40] = x[-60:-50].repeat(2, axis=0)[: len(x[-60:-40])]  # some pairs,
    x[-3:] *= 1e5  # and far outliers
    df = spark.createDataFrame([(f"k{i}", v.tolist(), i) for i, v in enumerate(x)], "name string, v array<double>, id int")
    got = nearest_neighbours(df, "name", "v", 5, block_rows).collect()
    _check(got, [f"k{i}" for i in range(rows)], x, 5)


def test_no_rows_have_no_neighbours(spark):
    assert nearest_neighbours(spark.createDataFrame([], "k long, v array<double>"), "k", "v").count() == 0


def test_similar_products(spark, sf001):
    stats = spark.read.parquet(f"{sf001}/scaler_stats.parquet").where("model_id = 1").orderBy("pos").collect()
    rows = finite_food(spark, sf001).collect()
    x = np.array([[r[s.feature] / s.std if s.std else 0.0 for s in stats] for r in rows], float)
    _check(similar_products(spark, sf001).collect(), [r.code for r in rows], x, 10)
