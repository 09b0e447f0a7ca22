"""k-means fitting, assignment and silhouette scoring.

Centres and per-cluster statistics are k x d numbers, so each pass brings
only those to the driver and feeds them back as literals. Rows never leave
the executors and no pass pairs rows with each other: the silhouette uses
per-cluster sums, which makes it linear in the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distance import nearest, squared_distance, with_nearest
from ..functions.sqltext import ident, num


def value_columns(df: DataFrame, array_col: str, d: int) -> list[str]:
    """SQL for the elements of an ``array<double>`` column, one per dimension."""
    return [f"{ident(array_col)}[{i}]" for i in range(d)]


def kmeans_assign(
    df: DataFrame,
    values: Sequence[str],
    centres: Sequence[Sequence[float]],
    prediction: str = "prediction",
    distance: str = "distance",
) -> DataFrame:
    """Append the nearest centre's index and squared distance.

    Ties go to the lowest index. A map-only projection: no shuffle.
    """
    return with_nearest(df, values, centres, out="_nearest").select(
        *df.columns,
        F.col("_nearest.cluster").cast("int").alias(prediction),
        F.col("_nearest.distance").alias(distance),
    )


@dataclass(frozen=True)
class Fit:
    """Result of a k-means fit."""

    centres: tuple[tuple[float, ...], ...]
    cost: float
    iterations: int
    model: KMeansModel | None = None


def kmeans_fit(
    df: DataFrame,
    features_col: str = "scaled_features",
    k: int = 2,
    max_iter: int = 20,
    seed: int = 0,
    tol: float = 1e-4,
    init: Sequence[Sequence[float]] | None = None,
) -> Fit:
    """Euclidean k-means with MLlib (``k-means||`` start, Lloyd iterations).

    The seed is always an integer so a refit on the same rows in the same
    order gives the same centres. Fewer than ``k`` distinct rows give fewer
    centres. Vectors holding NaN or infinity are rejected by MLlib.

    With explicit ``init`` centres, runs ``max_iter`` Lloyd steps from them
    instead (MLlib takes no starting centres); an empty cluster keeps its centre.
    """
    if init is not None:
        d = len(init[0])
        vals = [f"{ident(features_col)}[{i}]" for i in range(d)]
        step = lloyd(df, vals, init, max_iter)
        return Fit(step.centres, float(sum(step.costs)), max_iter, None)
    if k < 2:
        raise ValueError("k must be at least 2")
    data = df.select(array_to_vector(F.col(features_col)).alias("_v"))
    km = KMeans(
        k=k, maxIter=max_iter, seed=int(seed), tol=tol, featuresCol="_v", predictionCol="_p"
    )
    model = km.fit(data)
    centres = tuple(tuple(float(x) for x in c) for c in model.clusterCenters())
    summary = model.summary
    return Fit(centres, float(summary.trainingCost), int(summary.numIter), model)


@dataclass(frozen=True)
class LloydStep:
    centres: tuple[tuple[float, ...], ...]
    sizes: tuple[int, ...]
    costs: tuple[float, ...]


def lloyd_step(
    df: DataFrame, values: Sequence[str], centres: Sequence[Sequence[float]]
) -> LloydStep:
    """Assign rows to their nearest centre, then move each centre to its mean.

    One aggregation job; only k x d sums come back. An empty cluster keeps
    its centre.
    """
    d = len(values)
    xs = df.select(*[F.expr(v).alias(f"_x{i}") for i, v in enumerate(values)])
    assigned = with_nearest(xs, [f"_x{i}" for i in range(d)], centres, out="_b")
    stats = (
        assigned.groupBy(F.col("_b.cluster").alias("cluster"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("_b.distance").alias("cost"),
            *[F.avg(f"_x{i}").alias(f"m{i}") for i in range(d)],
        )
        .collect()
    )
    by = {int(r.cluster): r for r in stats}
    new, sizes, costs = [], [], []
    for j, c in enumerate(centres):
        r = by.get(j)
        if r is None:
            new.append(tuple(float(x) for x in c))
            sizes.append(0)
            costs.append(0.0)
        else:
            new.append(tuple(float(r[f"m{i}"]) for i in range(d)))
            sizes.append(int(r.n))
            costs.append(float(r.cost))
    return LloydStep(tuple(new), tuple(sizes), tuple(costs))


def lloyd(
    df: DataFrame,
    values: Sequence[str],
    centres: Sequence[Sequence[float]],
    iterations: int,
) -> LloydStep:
    """Run ``iterations`` Lloyd steps from explicit starting centres.

    Returns the centres after the last move with the sizes and costs of the
    last assignment. The caller should persist ``df``: each step is one pass.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    step = None
    current = [tuple(c) for c in centres]
    for _ in range(iterations):
        step = lloyd_step(df, values, current)
        current = list(step.centres)
    return step


def clustering_cost(df: DataFrame, values: Sequence[str], centres) -> float:
    """Sum of squared distances of rows to their nearest centre."""
    best = nearest(values, centres)
    row = df.select(F.sum(best["distance"]).alias("c")).collect()[0]
    return float(row.c or 0.0)


@dataclass(frozen=True)
class Silhouette:
    """Silhouette summary: overall mean and per-cluster means and sizes."""

    score: float | None
    rows: int
    clusters: dict[int, tuple[int, float | None]]


def silhouette_rows(
    df: DataFrame, values: Sequence[str], cluster: str, group: str | None = None
) -> DataFrame:
    """Per-row silhouette with squared Euclidean distance.

    For a cluster C with N members and mean m, the mean squared distance of
    a point x to C's members is ``|x - m|^2 + V`` where ``V`` is C's mean
    squared distance to m. So two passes of per-cluster sums give every
    point its ``a`` (own cluster, rescaled by N / (N - 1)) and ``b`` (nearest
    other cluster) without pairing rows. ``s = (b - a) / max(a, b)``, 0 for
    a singleton cluster or ``a == b``. ``values`` and ``cluster`` are SQL
    expressions; with ``group`` (an integer SQL expression) each group is
    clustered separately and all groups share the same three passes.
    Returns ``(group, cluster, s)``; ``s`` is null in a group with fewer than
    two non-empty clusters. Persist ``df`` first.
    """
    d = len(values)
    base = df.select(
        (F.expr(group) if group is not None else F.lit(0)).cast("bigint").alias("_g"),
        F.expr(cluster).cast("int").alias("_c"),
        *[F.expr(v).alias(f"_x{i}") for i, v in enumerate(values)],
    )
    xs = [f"_x{i}" for i in range(d)]
    first = (
        base.groupBy("_g", "_c")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"_x{i}").alias(f"m{i}") for i in range(d)])
        .collect()
    )
    stats: dict[int, dict[int, tuple[int, list[float]]]] = {}
    for r in first:
        stats.setdefault(int(r["_g"]), {})[int(r["_c"])] = (int(r.n), [float(r[f"m{i}"]) for i in range(d)])
    scored = {g: cl for g, cl in stats.items() if len(cl) >= 2}
    if not scored:
        return base.select("_g", F.col("_c").alias("cluster"), F.lit(None).cast("double").alias("s"))

    pairs = [(g, j) for g, cl in scored.items() for j in sorted(cl)]
    # Each (group, cluster) distance is its own column, so generated code is
    # split per column rather than one expression over every cluster.
    own = base.selectExpr(
        "_g",
        "_c",
        *[
            f"CASE WHEN _g = {g} AND _c = {j} THEN {squared_distance(xs, scored[g][j][1])} END AS _o{g}_{j}"
            for g, j in pairs
        ],
    )
    second = own.selectExpr("_g", "_c", f"coalesce({', '.join(f'_o{g}_{j}' for g, j in pairs)}) AS _own").groupBy(
        "_g", "_c"
    ).agg(F.avg("_own").alias("v")).collect()
    spread = {(int(r["_g"]), int(r["_c"])): float(r.v) for r in second if r.v is not None}

    dists = base.selectExpr(
        "_g",
        "_c",
        *[
            f"CASE WHEN _g = {g} THEN {squared_distance(xs, scored[g][j][1])} + {num(spread[(g, j)])} END AS _m{g}_{j}"
            for g, j in pairs
        ],
    )
    a_cases = []
    for g, j in pairs:
        n = scored[g][j][0]
        value = f"_m{g}_{j} * {num(n / (n - 1))}" if n > 1 else "NULL"
        a_cases.append(f"WHEN _g = {g} AND _c = {j} THEN {value}")
    a = "CASE " + " ".join(a_cases) + " END"
    b = "least(" + ", ".join(f"CASE WHEN _c != {j} THEN _m{g}_{j} END" for g, j in pairs) + ")"
    s = (
        "CASE WHEN _a IS NULL THEN 0.0D WHEN _a = _b THEN 0.0D "
        "ELSE (_b - _a) / greatest(_a, _b) END"
    )
    groups = ", ".join(str(g) for g in scored)
    return dists.selectExpr("_g", "_c", f"{a} AS _a", f"{b} AS _b").selectExpr(
        "_g", "_c AS cluster", f"CASE WHEN _g IN ({groups}) THEN {s} END AS s"
    )


def silhouette(df: DataFrame, values: Sequence[str], cluster: str) -> Silhouette:
    """Mean silhouette overall and per cluster (see :func:`silhouette_rows`)."""
    per = (
        silhouette_rows(df, values, cluster)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("total"))
        .collect()
    )
    rows = sum(int(r.n) for r in per)
    clusters = {}
    total = 0.0
    defined = len(per) >= 2
    for r in per:
        mean = float(r.total) / int(r.n) if defined and r.total is not None else None
        clusters[int(r.cluster)] = (int(r.n), mean)
        if defined:
            total += float(r.total)
    score = total / rows if defined and rows else None
    return Silhouette(score, rows, clusters)
