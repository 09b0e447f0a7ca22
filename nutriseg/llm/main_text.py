"""Main text of web pages, by the ratios of their tag paths.

Text in a page stands at the end of a path of tags from the root. Paragraphs of
an article share their path, and that path carries long, punctuated text;
menus and other furniture carry short scraps. Each path is rated by its text and
punctuation a node, ratings are smoothed along the tree of paths, and the paths above a
share of the best rating carry the content. The article is the smallest element that
holds nearly all of it, and is kept whole but for furniture, short headings and lists included.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.sources.tables import read_table

#: A path carries content from this share of the best rating on.
SHARE = 0.25
#: The article holds at least this share of the content.
MOST = 0.9

# Elements whose content is never text of the page, with all they hold.
_UNSEEN = "script|style|noscript|template|svg|iframe|object|math|textarea|select|title"
# Elements that run within a line of text and do not end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr input link meta param source track".split())
_FURNITURE = frozenset("nav header footer aside head button dialog menu".split())
# Names of a class, id or role that mark furniture, as a form does, unless most of the page's text stands there,
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie"
    " cookies disqus footer header login menu nav navbar navigation newsletter notice pagination popup promo promoted"
    " related reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# and those that do so as a part of a longer name too, as in site-footer.
_FURNITURE_PARTS = frozenset(
    "advertisement breadcrumb breadcrumbs comments cookie cookies footer navbar navigation newsletter pagination popup"
    " sidebar".split()
)
# Readers' comments can be longer than the article, so these count up to a larger share of the text.
_COMMENT_NAMES = frozenset("comment comments disqus reply respond".split())
# Elements that are a piece of an article, never all of it.
_PIECES = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption".split())
# An open element of the key ends when one of the values starts.
_ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre"
        " section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])[^>]*/>|<({_UNSEEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-z/!?][^>]*+>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_MARKS = re.compile(r"""[.,;:!?…。，！？]""")


class Page(NamedTuple):
    """The elements of a page, in page order, and its blocks of text. Element 0 holds all.

    ``parent``, ``tag`` and ``names`` (words that mark furniture) belong to the elements, and so does
    ``path``, the number of an element's tag path. ``path_parent`` has each path less its last step.
    """

    parent: list[int]
    tag: list[str]
    names: list[frozenset[str]]
    path: list[int]
    path_parent: list[int]
    blocks: list[tuple[int, str]]


def _furniture_names(words: list[str]) -> frozenset[str]:
    parts = {part for word in words for part in re.split(r"[^a-z]+", word)}
    return _FURNITURE_NAMES.intersection(words) | _FURNITURE_PARTS & parts


def read_page(page: str) -> Page:
    """Elements and blocks of a page.

    A step of a tag path is a tag and its class, id and role, so that two columns
    of a page part where they should.
    Character references are decoded and white space is one space. Tags that
    were never closed, or closed twice, are taken as browsers take them.
    """
    found = Page([0], [""], [frozenset()], [0], [0], [])
    open_elements, still_open = [0], Counter()
    paths: dict[tuple[int, str], int] = {}
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.blocks.append((open_elements[-1], text))

    def close() -> str:
        name = found.tag[open_elements.pop()]
        still_open[name] -= 1
        return name

    at = 0
    for tag in _MARKUP.finditer(page):
        pieces.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in _INLINE:
            continue
        if name in _VOID:
            pieces.append(" ")
            continue
        end_block()
        if tag[2]:
            while still_open[name] and close() != name:
                pass
            continue
        while name in _ENDED_BY.get(found.tag[open_elements[-1]], ()):
            close()
        words = sorted({w for m in _NAMES.findall(tag[4]) for w in m.lower().strip("\"'").split()}) if tag[4] else []
        step = found.path[open_elements[-1]], " ".join([name, *words])
        if step not in paths:
            paths[step] = len(found.path_parent)
            found.path_parent.append(step[0])
        found.parent.append(open_elements[-1])
        found.tag.append(name)
        found.names.append(frozenset() if name in ("html", "body") else _furniture_names(words) | {name} & {"form"})
        found.path.append(paths[step])
        open_elements.append(len(found.tag) - 1)
        still_open[name] += 1
    pieces.append(page[at:])
    end_block()
    return found


def _held(page: Page, blocks: list[tuple[int, str]]) -> list[int]:
    """Characters of the blocks within each element."""
    held = [0] * len(page.parent)
    for element, text in blocks:
        held[element] += len(text)
    for element in range(len(held) - 1, 0, -1):
        held[page.parent[element]] += held[element]
    return held


def _seen_blocks(page: Page) -> list[tuple[int, str]]:
    """Blocks that stand in no furniture.

    A wrapper such as ``with-sidebar`` holds most of the page's text, and so do all
    elements together that a page builder calls ``widget``. There the name means nothing. An
    element whose text is all its own, in no element within, is no wrapper, however short the article.
    """
    hidden = [False] * len(page.parent)
    for element in range(1, len(hidden)):
        hidden[element] = hidden[page.parent[element]] or page.tag[element] in _FURNITURE
    blocks = [block for block in page.blocks if not hidden[block[0]]]
    held = _held(page, blocks)
    wrapped = held.copy()
    for element, text in blocks:
        wrapped[element] -= len(text)

    def most(names: frozenset[str]) -> float:
        return (0.5 if _COMMENT_NAMES.isdisjoint(names) else 0.75) * held[0]

    by_name: Counter = Counter()
    above = [frozenset()] * len(hidden)
    marks = [names if names and wrapped[k] <= most(names) else frozenset() for k, names in enumerate(page.names)]
    for element in range(1, len(hidden)):
        outer = above[page.parent[element]]
        above[element] = outer if marks[element] <= outer else outer | marks[element]
        for name in marks[element] - outer:
            by_name[name] += wrapped[element]
    common = {name for name, size in by_name.items() if size > most(frozenset([name]))}
    for element in range(1, len(hidden)):
        hidden[element] = hidden[page.parent[element]] or not marks[element] <= common
    return [block for block in blocks if not hidden[block[0]]]


def rate_paths(page: Page, blocks: list[tuple[int, str]]) -> list[float]:
    """Rating of each tag path, smoothed along the tree of paths."""
    chars, marks, nodes = ([0] * len(page.path_parent) for _ in range(3))
    for element, text in blocks:
        path = page.path[element]
        nodes[path] += 1
        chars[path] += len(text)
        marks[path] += len(_MARKS.findall(text))
    # Fuse both ratios: text a node, and punctuation a node, with one mark given to each path.
    rating = [c / max(n, 1) * (1 + m / max(n, 1)) ** 0.5 for c, m, n in zip(chars, marks, nodes)]
    near = rating.copy()
    for path in range(len(near) - 1, 0, -1):
        near[page.path_parent[path]] = max(near[page.path_parent[path]], near[path])
    for path in range(1, len(near)):  # relatives count half for each step that they are away
        near[path] = max(near[path], near[page.path_parent[path]] / 2)
    return [(own * other) ** 0.5 for own, other in zip(rating, near)]


def main_text(page: str | None) -> str:
    """Main text of a page, its blocks joined by one space; empty if the page is null or has none."""
    found = read_page(page or "")
    blocks = _seen_blocks(found)
    rating = rate_paths(found, blocks)
    least = SHARE * max(rating)
    content = [(element, text) for element, text in blocks if rating[found.path[element]] >= least]
    held, with_text = _held(found, content), {element for element, _ in content}
    # These stand within one another. One with content of its own is not left for one inside it.
    holders = [k for k, size in enumerate(held) if size >= MOST * held[0]]
    article = next((k for k in holders if k in with_text), holders[-1])
    while found.tag[article] in _PIECES:
        article = found.parent[article]
    outer = article
    while outer and found.tag[outer] not in ("article", "main"):
        outer = found.parent[outer]
    inside = [False] * len(found.parent)
    inside[outer or article] = True
    for element in range(1, len(inside)):
        inside[element] |= inside[found.parent[element]]
    return " ".join(text for element, text in blocks if inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, and ``n_chars``, its characters.

    Whole pages are read and nothing is cut off. Columns of those names are replaced.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
