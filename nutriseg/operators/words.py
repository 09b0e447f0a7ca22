"""Word counting over text lines.

Lines split at every single space into tokens (empty pieces kept, case and
punctuation kept). Counting is one grouped aggregation: Spark combines counts
map-side before the shuffle, so frequent words -- the skew of any text --
cost one partial row per partition. The report's extremes and total come from
one more aggregation over the counts, with no global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_spaces, starts_with


def read_lines(spark: SparkSession, source, column: str | None = None) -> DataFrame:
    """A one-column ``line`` DataFrame from text files, a table column or a list.

    ``source`` is a path (read with the text source, one line per line break),
    a DataFrame (``column`` is taken, nulls dropped, each value one line even
    when it holds line breaks), or a Python list of strings.
    """
    if isinstance(source, DataFrame):
        if column is None:
            raise ValueError("column is required when source is a DataFrame")
        return source.where(F.col(column).isNotNull()).select(F.col(column).alias("line"))
    if isinstance(source, (list, tuple)):
        return spark.createDataFrame([(s,) for s in source], "line string")
    return spark.read.text(source).select(F.col("value").alias("line"))


def tokenize(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row ``word`` per token."""
    return lines.select(F.explode(split_spaces(line)).alias("word"))


def filter_prefix(tokens: DataFrame, prefix: str = "a") -> DataFrame:
    """Occurrences ``(word, n=1)`` of tokens starting with ``prefix``; repeats stay."""
    return tokens.where(starts_with("word", prefix)).select("word", F.lit(1).alias("n"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of each distinct token."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Counts ordered by ``n`` ascending, then word by code point."""
    return counts.select("word", "n").orderBy("n", "word")


def least_frequent_word(counts: DataFrame) -> DataFrame:
    """The smallest ``(n, word)`` pair; no rows for empty input."""
    m = counts.agg(F.min(F.struct("n", "word")).alias("m"))
    return m.where(F.col("m").isNotNull()).select("m.n", "m.word")


def most_frequent_word(counts: DataFrame) -> DataFrame:
    """The greatest ``(n, word)`` pair: ties go to the greatest word."""
    m = counts.agg(F.max(F.struct("n", "word")).alias("m"))
    return m.where(F.col("m").isNotNull()).select("m.n", "m.word")


def total_words(counts: DataFrame) -> DataFrame:
    """Sum of all counts; 0 for empty input."""
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))


def count_extremes(counts: DataFrame) -> DataFrame:
    """One row: least and most frequent ``(n, word)`` and the total, one pass."""
    agg = counts.agg(
        F.min(F.struct("n", "word")).alias("lo"),
        F.max(F.struct("n", "word")).alias("hi"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
    )
    return agg.select(
        F.col("lo.n").alias("least_n"),
        F.col("lo.word").alias("least_word"),
        F.col("hi.n").alias("most_n"),
        F.col("hi.word").alias("most_word"),
        "total",
    )


def write_counts_text(counts: DataFrame, path: str) -> None:
    """Write counts as text, one JSON object ``{"word":..,"n":..}`` per line.

    JSON keeps tokens holding line breaks on one line. Fails if ``path`` exists.
    """
    counts.select(F.to_json(F.struct("word", "n")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


@dataclass(frozen=True)
class WordCountReport:
    counts: DataFrame
    least: tuple[int, str] | None
    most: tuple[int, str] | None
    total: int
    prefixed: DataFrame
    cached: DataFrame

    def release(self) -> None:
        """Drop the cached counts."""
        self.cached.unpersist()


def word_count_report(
    lines: DataFrame, prefix: str = "a", out: str | None = None, line: str = "line"
) -> WordCountReport:
    """Tokenize, count, write the counts, and report the extremes and total.

    The prefix branch (occurrences of tokens starting with ``prefix``) is a
    side view and does not change the counts. ``counts`` is persisted so the
    write and the report share one counting job.
    """
    from pyspark import StorageLevel

    tokens = tokenize(lines, line)
    counts = word_counts(tokens).persist(StorageLevel.MEMORY_AND_DISK)
    if out is not None:
        write_counts_text(counts, out)
    ext = count_extremes(counts).collect()[0]
    least = (int(ext.least_n), ext.least_word) if ext.least_n is not None else None
    most = (int(ext.most_n), ext.most_word) if ext.most_n is not None else None
    return WordCountReport(
        counts=sort_by_count(counts),
        least=least,
        most=most,
        total=int(ext.total),
        prefixed=filter_prefix(tokens, prefix),
        cached=counts,
    )
