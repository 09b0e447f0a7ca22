"""Texts as numpy arrays: words, lines, characters and their hashes for whole Arrow batches.

Tasks receive texts as Arrow string columns. The functions here work on the
UTF-8 bytes of many texts at once, so no Python object is made per word.
Words are runs of bytes other than space and 0x09-0x0D. Hashes are 64 bits
wide and the same in every process.

Memory follows ``CHUNK_BYTES`` or the longest single text, whichever is
larger: ``text_chunks`` cuts a batch between texts, never inside one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_NOT_IN_TERM = np.ones(256, bool)
_NOT_IN_TERM[0x80:] = False
_NOT_IN_TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False

# Scripts written without spaces: characters that stand for a word or a syllable,
_SYLLABLES = (
    (0x3005, 0x3007), (0x3021, 0x3029), (0x3031, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
    (0xA000, 0xA48F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF), (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFD),
)
# and letters of Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese and Javanese.
_LETTERS = (
    (0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0xA980, 0xA9FF), (0xAA60, 0xAADF),
)
_BETWEEN, _WITHIN, _SYLLABLE, _LETTER = range(4)

# Odd, and 3 mod 8, so that its powers do not repeat within any text.
_BASE = 0x9E3779B97F4A7C1B
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


class Texts(NamedTuple):
    """UTF-8 bytes of several texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words of several texts: byte spans, and ``first[i]:first[i + 1]`` are those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields the row number of the run's first text and the run. A null counts
    as an empty text.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    buffers = column.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, Texts(data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Prefix:
    """Running hash of the bytes, from which the hash of any span follows at once."""

    def __init__(self, texts: Texts, lower: bool = False):
        n = len(texts.data) + 1
        self._up, self._down = _powers(1 << max(20, n.bit_length()))
        self._sum = np.zeros(n, np.uint64)
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[texts.data]
        np.multiply(codes, self._up[: n - 1], out=codes)
        np.cumsum(codes, out=self._sum[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte span; equal bytes have equal hashes wherever they stand."""
        return mix((self._sum[ends] - self._sum[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def is_space(texts: Texts) -> np.ndarray:
    return _SPACE[texts.data]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """What each character is to a term. Joiners and characters not yet assigned count as letters."""
    table = np.full(0x110000, _BETWEEN, np.uint8)
    categories = map(unicodedata.category, map(chr, range(len(table))))
    table[[k for k, c in enumerate(categories) if c[0] in "LMN" or c in ("Cn", "Co")]] = _WITHIN
    table[[0xAD, 0x200C, 0x200D]] = _WITHIN
    for ranges, kind in ((_SYLLABLES, _SYLLABLE), (_LETTERS, _LETTER)):
        for low, high in ranges:
            span = table[low : high + 1]
            span[span == _WITHIN] = kind
    return table


def find_terms(texts: Texts) -> tuple[Words, np.ndarray]:
    """Spans of all runs of letters and digits, and which of them are one letter of a longer word.

    In scripts written without spaces each character is a term of its own. Where
    such a script writes single sounds, as Thai does, a term is one letter of a word.
    """
    n = len(texts.data)
    kinds = np.append(~_NOT_IN_TERM[texts.data], [False] * 3).astype(np.uint8)
    leads = np.flatnonzero(texts.data >= 0xC0)
    if not len(leads):
        words = _spans(texts, kinds[:n] > 0, texts.bounds)
        return words, np.zeros(len(words.starts), bool)
    data = np.append(texts.data, [0x80] * 3).astype(np.uint32)
    width = 2 + (data[leads] >= 0xE0) + (data[leads] >= 0xF0)
    codes = data[leads] & (0x7F >> width).astype(np.uint32)
    for k in range(1, 4):
        codes = np.where(width > k, codes << 6 | data[leads + k] & 0x3F, codes)
    kind = _character_kinds()[np.minimum(codes, 0x10FFFF)]
    for k in range(4):
        kinds[leads[width > k] + k] = kind[width > k]
    alone = kind >= _SYLLABLE
    words = _spans(texts, kinds[:n] > 0, np.concatenate([texts.bounds, leads[alone], leads[alone] + width[alone]]))
    return words, kinds[words.starts] == _LETTER


def find_words(texts: Texts) -> Words:
    """Spans of all words, in text order."""
    return _spans(texts, ~_SPACE[texts.data], texts.bounds)


def _spans(texts: Texts, inside: np.ndarray, edges: np.ndarray) -> Words:
    """Runs of bytes that are ``inside``, cut at the ``edges``."""
    n = len(inside)
    edges = edges[(edges > 0) & (edges < n)]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.bounds))


def find_lines(texts: Texts) -> Words:
    """Spans of all lines; a text of n line feeds has n + 1 lines, an empty text one."""
    feeds = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.bounds[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([texts.bounds[1:], feeds]), kind="stable")
    in_text = np.searchsorted(feeds, texts.bounds)
    first = in_text + np.arange(len(texts.bounds))
    return Words(starts, ends, first)


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` successive words that lie within one text.

    Returns the position of each run's first word and the run's hash.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * _BYTE_CODES[k]
    whole = np.ones(len(hashes), bool)
    for k in range(1, width):
        ends = first[1:] - k
        whole[ends[ends >= first[:-1]]] = False
    at = np.flatnonzero(whole[:n])
    return at, mix(total[at] + np.uint64(width))


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
