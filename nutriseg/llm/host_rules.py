"""Quality rules for documents, and verdicts on the hosts they come from.

A document fails by itself if it is very short or mostly repeats itself. A host
is judged by the share of its documents that break any rule. Small hosts say
little, so their shares are drawn towards the shares of all hosts: these are
taken as draws from a beta distribution, fitted by its moments, and each host
gets the mean of its posterior.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm import text_arrays as ta
from nutriseg.llm.columns import with_text_columns
from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

#: A host is turned away if its shrunken share of failing documents is above this.
HOST_LIMIT = 0.5
#: Rates of the largest hosts that are sent to all tasks, at most.
LARGE_HOSTS = 1000
_WINDOW = 5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _found_before(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash how often its text has it, and whether it is the first such."""
    _, first, inverse, counts = np.unique(
        ta.mix(hashes + text.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True
    )
    is_first = np.zeros(len(hashes), bool)
    is_first[first] = True
    return counts[inverse], is_first


def count_words_and_repeats(texts: ta.Texts) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated 5-word windows."""
    words, lines = ta.find_words(texts), ta.find_lines(texts)
    prefix = ta.Prefix(texts)
    in_word = ~ta.is_space(texts) & ((texts.data & 0xC0) != 0x80)
    hashes, text = prefix.spans(words.starts, words.ends), words.text_of()
    at, windows = ta.window_hashes(hashes, words.first, _WINDOW)
    times, _ = _found_before(windows, text[at])
    cover = np.zeros(len(hashes) + 1, np.int64)
    again = at[times > 1]
    np.add.at(cover, again, 1)
    np.add.at(cover, again + _WINDOW, -1)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text = lines.text_of()[has_word]
    _, first = _found_before(prefix.spans(lines.starts[has_word], lines.ends[has_word]), line_text)
    return [
        np.diff(words.first).astype(np.int64),
        ta.per_text(in_word, texts.bounds),
        ta.per_text(_SYMBOLS[texts.data], texts.bounds),
        np.bincount(line_text[~first], minlength=len(texts)).astype(np.int64),
        ta.per_text(np.cumsum(cover[:-1]) > 0, words.first),
    ]


def judge(docs: DataFrame, host: str, host_limit: float = HOST_LIMIT) -> DataFrame:
    """Count, apply the rules to each document and to each host, and join both verdicts.

    Returns ``doc_id``, the host column, the counts, ``base_failed`` (fewer
    than 10 words, or over 20 % of them in repeated windows), ``rules_failed``
    (that, or more than one symbol to ten words, or more than one repeated
    line to ten words), ``host_rate`` (shrunken share of ``rules_failed``) and ``kept``. A
    null text has no words and fails. Documents without a host are judged by
    themselves and have a null ``host_rate``.
    """
    counted = with_text_columns(
        docs.select("doc_id", F.col(host).alias("host"), "text"),
        count_words_and_repeats,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
        keep=["doc_id", "host"],
    )
    base = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
    ruled = materialize(
        docs.sparkSession,
        counted.withColumn("base_failed", F.expr(base)).withColumn(
            "rules_failed", F.expr("base_failed or 10 * n_symbols > n_words or 10 * n_dup_lines > n_words")
        ),
        "ruled-documents",
    )
    hosts = (
        ruled.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.count_if("rules_failed").alias("failed"))
    )
    # Moments of the hosts' shares; the variance that chance alone gives is taken off.
    mean, spread, chance = hosts.agg(
        F.sum("failed") / F.sum("n"), F.var_pop(F.col("failed") / F.col("n")), F.avg(1 / F.col("n"))
    ).first()
    if mean is None or not 0 < mean < 1:
        strength, mean = 2.0, mean or 0.0
    else:
        between = max(spread - mean * (1 - mean) * chance, 1e-4)
        strength = max(mean * (1 - mean) / between - 1, 2.0)
    rates = hosts.select("host", "n", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))
    # Of hosts with more than a thousandth of all rows there are fewer than a thousand. Their rows stay where they are.
    large = F.col("n") > ruled.count() / LARGE_HOSTS
    large_rates, small_rates = F.broadcast(rates.where(large).drop("n")), rates.where(~large).drop("n")
    of_large = ruled.join(large_rates, "host", "left").where("host is null or host_rate is not null")
    of_small = ruled.where("host is not null").join(large_rates, "host", "left_anti").join(small_rates, "host")
    return of_large.unionByName(of_small).select(
        "doc_id", F.col("host").alias(host), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "rules_failed", "host_rate",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= host_limit)).alias("kept"),
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the rules and by their source."""
    return judge(read_table(spark, folder, "documents"), "source").drop("source")
