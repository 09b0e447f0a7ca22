"""Delimited product exports: checking, typing and reducing lines.

An export is tab-separated text without quoting: a header line, then one line
per product revision holding the product table's columns in table order, an
empty field meaning null. The functions here take the lines as a DataFrame
``(chunk_id, line_no, line)`` -- ``line_no`` 0 is a chunk's header -- so the
same rules apply to a table of delivered lines and to raw files.

Load rule for a data line: exactly as many fields as the layout, a non-empty
key in field 1, and every float field empty or a number (see
:mod:`nutriseg.functions.numbers`).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import NUMBER_PATTERN, TRIM_PATTERN, parse_long
from ..functions.sqltext import ident
from .keyed import one_per_key
from .tables import Column

SEP = "\t"

FIELD_COUNT = "field_count"
EMPTY_CODE = "empty_code"
BAD_NUMBER = "bad_number"


def _float_columns(layout: Sequence[Column]) -> list[Column]:
    return [c for c in layout if c.type_name == "float"]


def line_pattern(layout: Sequence[Column], sep: str = SEP) -> str:
    """A regular expression matching a line whose float fields are empty or numbers.

    Fields cannot hold the separator, so each field is a run of non-separator
    characters; float fields must match the number rule (white space around
    the number allowed) or be empty.
    """
    other = f"[^{re.escape(sep)}]*"
    ws = r"[ \n\x0B\f\r]" if sep == "\t" else r"[ \t\n\x0B\f\r]"
    number = (
        rf"(?:{ws}*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
        rf"|(?i:nan|inf|infinity)){ws}*)?"
    )
    parts = [number if c.type_name == "float" else other for c in layout]
    return "^" + re.escape(sep).join(parts) + r"\z"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def classify_lines(lines: DataFrame, layout: Sequence[Column], sep: str = SEP) -> DataFrame:
    """Check every data line against the load rule.

    Adds ``fields`` (the split line), ``n_fields``, ``code`` (the text before
    the first separator), ``reason`` (null when the line loads, else
    ``field_count``, ``empty_code`` or ``bad_number``, the first that applies)
    and ``column`` (the first float column by position holding a bad number).
    Header lines (``line_no`` 0) are left out.

    One pattern checks all float fields of a line in a single pass; only
    lines failing it look for the first bad column, field by field.
    """
    width = len(layout)
    floats = _float_columns(layout)
    split = lines.where(F.col("line_no") > 0).withColumn("fields", F.split(F.col("line"), re.escape(sep), -1))
    values = ", ".join(f"try_element_at(fields, {c.position})" for c in floats)
    names = ", ".join(_sql_string(c.name) for c in floats)
    first_bad = (
        f"array_position(transform(array({values}), "
        f"v -> coalesce(v = '' OR v RLIKE {_sql_string(NUMBER_PATTERN)}, false)), false)"
    )
    ok = f"line RLIKE {_sql_string(line_pattern(layout, sep))}"
    bad_col = f"CASE WHEN NOT ({ok}) THEN element_at(array({names}), CAST({first_bad} AS INT)) END"
    return split.selectExpr("*", "size(fields) AS n_fields", "fields[0] AS code").selectExpr(
        "*",
        f"CASE WHEN n_fields != {width} THEN '{FIELD_COUNT}' WHEN code = '' THEN '{EMPTY_CODE}' "
        f"WHEN ({bad_col}) IS NOT NULL THEN '{BAD_NUMBER}' END AS reason",
        f"CASE WHEN n_fields = {width} AND code != '' THEN {bad_col} END AS `column`",
    )


def _typed_sql(c: Column, checked: bool) -> str:
    raw = f"fields[{c.position - 1}]"
    if c.type_name == "string":
        return f"CASE WHEN {raw} != '' THEN {raw} END AS {ident(c.name)}"
    trimmed = f"regexp_replace({raw}, {_sql_string(TRIM_PATTERN)}, '')"
    signed_nan = f"lower({trimmed}) IN ('+nan', '-nan')"
    value = f"coalesce(try_cast({raw} AS FLOAT), CASE WHEN {signed_nan} THEN CAST('NaN' AS FLOAT) END)"
    if not checked:
        value = f"CASE WHEN {raw} RLIKE {_sql_string(NUMBER_PATTERN)} THEN {value} END"
    return f"CAST(CASE WHEN {raw} != '' THEN {value} END AS {c.type_name}) AS {ident(c.name)}"


def typed_columns(layout: Sequence[Column], checked: bool = False) -> list[str]:
    """SQL for the typed values of a split line: empty text is null.

    Float fields must be numbers by the strict rule; with ``checked`` the
    line already passed the load rule, so the pattern is not tested again.
    Spark's cast trims white space and reads ``nan``, ``inf`` and
    ``infinity`` in any case; only a signed ``nan`` needs help.
    """
    return [_typed_sql(c, checked) for c in layout]


def accepted_rows(
    lines: DataFrame, layout: Sequence[Column], sep: str = SEP, columns: Sequence[str] | None = None
) -> DataFrame:
    """Typed rows of the lines that pass the load rule, with their position.

    Whole lines are checked even where only some ``columns`` are typed.
    """
    checked = classify_lines(lines, layout, sep)
    wanted = [c for c in layout if columns is None or c.name in columns]
    return checked.where(F.col("reason").isNull()).selectExpr(
        "chunk_id", "line_no", *typed_columns(wanted, checked=True)
    )


def rejected_lines(lines: DataFrame, layout: Sequence[Column], sep: str = SEP) -> DataFrame:
    """Lines that fail the load rule, with the reason and the offending column."""
    checked = classify_lines(lines, layout, sep)
    return checked.where(F.col("reason").isNotNull()).select(
        "chunk_id",
        "line_no",
        "reason",
        "column",
        F.col("n_fields").cast("int").alias("fields"),
        "line",
    )


def revision_order(
    version_col: str | None = "last_modified_t", position: Sequence[str] = ("chunk_id", "line_no")
) -> list[SparkColumn]:
    """Sort key of a revision: integer version (nulls lowest), then file position."""
    pos = [F.col(c) for c in position]
    if version_col is None:
        return pos
    t = parse_long(F.col(version_col))
    return [t.isNotNull(), F.coalesce(t, F.lit(0)), *pos]


def ingest_export(
    lines: DataFrame, layout: Sequence[Column], key: str = "code", columns: Sequence[str] | None = None
) -> DataFrame:
    """The rows an export load leaves: accepted lines, one per key.

    For each key the line with the greatest integer ``last_modified_t`` wins,
    then the latest in export order (chunk, line). Columns are the layout's,
    typed, or the given ``columns`` alone, so that no others are typed and shuffled;
    the position columns are dropped.
    """
    needed = None if columns is None else {*columns, key, "last_modified_t"}
    rows = accepted_rows(lines, layout, columns=needed)
    latest = one_per_key(rows, key, revision_order())
    return latest.select(*(columns or [c.name for c in layout]))


FILE_POSITION = ("file", "block_start", "row_id")


def read_export_files(
    spark: SparkSession, path: str, layout: Sequence[Column], sep: str = SEP
) -> DataFrame:
    """Read raw export files as ``(chunk_id, line_no, line)`` plus file position.

    Each file is one chunk. The header, a line in the file's first block that holds the
    layout's column names in any order, gets line number 0, data lines 1. The text source gives no line numbers, but
    ``(file, block_start, row_id)`` orders lines exactly as in their file:
    a file split is read in order within one partition, and the
    monotonically increasing id grows along a partition.

    Lines end at a line feed, with or without a carriage return before it. Any other
    carriage return is part of a field.
    """
    names = F.array(*[F.lit(c) for c in sorted(c.name for c in layout)])
    # Comparing lengths first spares data lines the split.
    width = sum(len(c.name) for c in layout) + len(sep) * (len(layout) - 1)
    is_header = (
        (F.input_file_block_start() == 0)
        & (F.length("value") == width)
        & (F.array_sort(F.split("value", re.escape(sep), -1)) == names)
    )
    text = spark.read.text(path, lineSep="\n").withColumn(
        "value", F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    )
    return text.select(
        F.xxhash64(F.input_file_name()).alias("chunk_id"),
        F.when(is_header, F.lit(0)).otherwise(F.lit(1)).alias("line_no"),
        F.col("value").alias("line"),
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def read_delimited(
    spark: SparkSession, path: str, layout: Sequence[Column], sep: str = SEP
) -> DataFrame:
    """Read a headed, delimited file into typed columns bound by position.

    Quoting is off: a double quote is ordinary text. Empty fields become null;
    lines with the wrong field count, an empty key or a bad number are left
    out (see :func:`rejected_lines` for the quarantine view). The file
    position columns ``file``, ``block_start`` and ``row_id`` come along.
    """
    lines = read_export_files(spark, path, layout, sep)
    checked = classify_lines(lines, layout, sep).where(F.col("reason").isNull())
    rows = checked.selectExpr(*FILE_POSITION, *typed_columns(layout, checked=True))
    return rows.select(*[c.name for c in layout], *FILE_POSITION)


def load_export_files(
    spark: SparkSession, path: str, layout: Sequence[Column], key: str = "code", sep: str = SEP
) -> DataFrame:
    """Rows a load of raw export files leaves: one per key, latest revision.

    The greatest integer ``last_modified_t`` wins, then the line latest in
    its file (files compare by name).
    """
    rows = read_delimited(spark, path, layout, sep)
    version = "last_modified_t" if any(c.name == "last_modified_t" for c in layout) else None
    best = one_per_key(rows, key, revision_order(version, position=FILE_POSITION))
    return best.select(*[c.name for c in layout])
