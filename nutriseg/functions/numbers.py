"""Strict parsing of numeric text.

A number is, after trimming white space: an optional sign, then digits with an
optional decimal point and optional exponent (``12``, ``-1.5``, ``.5``,
``2.``, ``1e3``), or one of ``nan``, ``inf``, ``infinity`` in any case.
Comma decimals, units, hex, type suffixes such as ``1.5f`` and empty text are
not numbers. Spark's own cast is more lenient, so the cast only runs behind
this pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[ \t\n\x0B\f\r]"
TRIM_PATTERN = rf"^{_WS}+|{_WS}+\z"
NUMBER_PATTERN = (
    rf"^{_WS}*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    rf"|(?i:nan|inf|infinity)){_WS}*\z"
)
INTEGER_PATTERN = rf"^{_WS}*[+-]?[0-9]+{_WS}*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def is_number(c: str | Column) -> Column:
    """True when the text is a number by the strict rule; null for null."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_float(c: str | Column, type_name: str = "float") -> Column:
    """Parse numeric text to ``float`` (default) or ``double``; null otherwise.

    ``1e40`` becomes infinity as a 32-bit float. ``nan`` and the infinities
    accept an optional sign.
    """
    t = F.lower(trimmed(c))
    unsigned = F.regexp_replace(t, r"^[+-]", "")
    negative = t.startswith("-")
    return (
        F.when(~is_number(c), F.lit(None).cast(type_name))
        .when(unsigned == "nan", F.lit(float("nan")).cast(type_name))
        .when(
            unsigned.isin("inf", "infinity"),
            F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))).cast(type_name),
        )
        .otherwise(t.try_cast(type_name))
    )


def parse_long(c: str | Column) -> Column:
    """Parse integer text (optional sign, digits) to ``bigint``; null otherwise."""
    return F.when(_col(c).rlike(INTEGER_PATTERN), trimmed(c).try_cast("bigint"))


def to_float(c: str | Column, data_type: str) -> Column:
    """Cast a column to ``float``: strictly parsed if text, widened or narrowed if numeric."""
    if data_type == "string":
        return parse_float(c, "float")
    return _col(c).cast("float")
