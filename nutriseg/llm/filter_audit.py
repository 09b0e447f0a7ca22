"""What each of several document filters removes, in every order they can run in.

A filter that runs late finds little left to remove, so its use depends on the
order. Each document is reduced to a mask of the filters that it fails, and
documents with equal masks make a cell. A cell folds across the constant array of all orders,
which gives one struct of counts for each order and step; the cells of a part of
the corpus are then summed element by element. The work after the masks does not
grow with the corpus: five filters have 32 masks and 600 steps.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriseg.llm import text_arrays as ta
from nutriseg.llm.columns import with_text_columns
from nutriseg.sources.tables import read_table

#: A: too few words. B: too few different ones. C: too many capitals. D: has a symbol. E: repeats an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT = 50
MOST_CAPITALS = 3

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_CAPITAL, _SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SYMBOL[list(b"#$%&*|")] = True


def failed_text_filters(texts: ta.Texts) -> list[np.ndarray]:
    """Mask of the filters A to D that each whole text fails; A is the lowest bit."""
    words = ta.find_words(texts)
    text = words.text_of().astype(np.uint64)
    hashes = ta.Prefix(texts).spans(words.starts, words.ends)
    _, first = np.unique(ta.mix(hashes + ta.mix(text)), return_index=True)
    count = np.diff(words.first)
    distinct = np.bincount(text[first].astype(np.int64), minlength=len(texts))
    characters = ta.per_text((texts.data & 0xC0) != 0x80, texts.bounds)
    fails = [
        count < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT * count,
        100 * ta.per_text(_CAPITAL[texts.data], texts.bounds) > MOST_CAPITALS * characters,
        ta.per_text(_SYMBOL[texts.data], texts.bounds) > 0,
    ]
    return [sum(f.astype(np.int32) << k for k, f in enumerate(fails))]


def count_masks(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents of each part by the filters they fail: ``part``, ``failed``, ``n``, ``good`` and ``toxic``.

    A null text counts as an empty one, and a null part as the part ``''``. The first document
    with a text is the one of the least id; all others with it fail the last filter, in whatever
    part they are. Rows without an id come last, and of rows that share an id as well one is first.
    Documents without a label are neither good nor toxic; one with several has all that they say.

    Copies are summed before they are brought together by their digest, so a text that
    fills much of the corpus is a few rows by then.
    """
    marked = with_text_columns(
        docs.select(
            "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
        ).withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary")))),
        failed_text_filters,
        "failed int",
        keep=["doc_id", "part", "digest"],
    )
    labelled = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "good", "toxic"))
    alike = (
        marked.join(labelled, "doc_id", "left")
        .na.fill(0, ["good", "toxic"])
        .groupBy("digest", "failed", "part")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), first.alias("first"))
        # At most one row for each part of the corpus has the same digest here.
        .withColumn("is_first", F.col("first") == F.min("first").over(Window.partitionBy("digest")))
    )
    repeats = 1 << (len(FILTERS) - 1)
    rows = F.expr(
        f"""if(is_first,
            array(struct(failed, 1L AS n, first.good, first.toxic),
                  struct(failed + {repeats} AS failed, n - 1 AS n, good - first.good AS good, toxic - first.toxic AS toxic)),
            array(struct(failed + {repeats} AS failed, n, good, toxic)))"""
    )
    return (
        alike.select("part", F.inline(rows))
        .groupBy("part", "failed")
        .agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    )


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Run the ``filters`` (one letter each) in all orders over the cells of :func:`count_masks`.

    Returns one row for each part, ``filter_order`` and ``step`` (from 1), zeros included:
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing its filter alone), ``good_lost`` and ``toxic_lost`` (removed by it),
    and ``shapley``, what its filter removes in all orders together. No cells give no rows.
    """
    orders = list(permutations(range(len(filters))))
    constant = ", ".join(f"array({', '.join(map(str, order))})" for order in orders)
    fails = "getbit(failed, f) = 1"
    counts = {
        "kept": f"if(a.gone OR {fails}, 0L, n)",
        "removed": f"if(NOT a.gone AND {fails}, n, 0L)",
        "redundant": f"if(a.gone AND {fails}, n, 0L)",
        "unique_fails": "if(failed = shiftleft(1, f), n, 0L)",
        "good_lost": f"if(NOT a.gone AND {fails}, good, 0L)",
        "toxic_lost": f"if(NOT a.gone AND {fails}, toxic, 0L)",
    }
    step = f"named_struct({', '.join(f'{name!r}, {value}' for name, value in counts.items())})"
    steps_type = f"array<struct<{', '.join(f'{c}: bigint' for c in _COUNTS)}>>"
    fold = f"""flatten(transform(array({constant}), o -> aggregate(
        o,
        named_struct('gone', false, 'steps', cast(array() AS {steps_type})),
        (a, f) -> named_struct('gone', a.gone OR {fails}, 'steps', concat(a.steps, array({step}))),
        a -> a.steps)))"""
    both = ", ".join(f"'{c}', x.{c} + y.{c}" for c in _COUNTS)
    merge = f"aggregate(slice(cells, 2, size(cells)), cells[0], (s, c) -> zip_with(s, c, (x, y) -> named_struct({both})))"
    names = F.expr(f"array({', '.join(repr(''.join(filters[k] for k in order)) for order in orders)})")
    size = len(filters)
    return (
        cells.select("part", F.expr(fold).alias("steps"))
        .groupBy("part")
        .agg(F.collect_list("steps").alias("cells"))  # one for each mask at most
        .select("part", F.posexplode(F.expr(merge)).alias("at", "sums"))
        .select(
            "part", names[F.expr(f"at div {size}").cast("int")].alias("filter_order"), (F.col("at") % size + 1).alias("step"), "sums.*"
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))))
    )


def document_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Audit five filters over all documents, by language."""
    cells = count_masks(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), "lang")
    return audit_orders(cells)
