"""Tokenizing text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_spaces(line: str | Column) -> Column:
    """Split at every single space (U+0020), keeping empty pieces.

    Case, punctuation, tabs and newlines are kept, so ``"a  b"`` gives
    ``["a", "", "b"]`` and ``""`` gives ``[""]``.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, " ", -1)


def starts_with(word: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test by code point."""
    c = F.col(word) if isinstance(word, str) else word
    return c.startswith(prefix)
