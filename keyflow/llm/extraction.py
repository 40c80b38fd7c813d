"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped so that every block element becomes one line. Menus, forms,
adverts, notices, comments and the like count as lines without text, and link
text does not count. Over a sliding window of lines, the summed text lengths
surge where the article begins and dive where it ends; all lines between are
the main text, links and short ones too. If links alone made the dive and the
element around the text goes on with words, so does the main text. Lines in an ``<article>`` or ``<main>`` get a small bonus, too
small to make a surge without text, so a long text elsewhere is found as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines in the sliding window, and the characters in it that make a surge.
WINDOW_LINES = 3
SURGE_CHARS = 80
#: Beside an article element, lines outside of it need a heading before or this length.
EDGE_CHARS = 25
#: What a line in an article element weighs besides its text.
ARTICLE_BONUS = 25
#: A block named like an aside is none if it has half of the page's text and this many
#: characters; with all of the text, those of a surge are enough.
LONG_CHARS = 400

#: What follows a tag's name. A quote opens a value only after an equals sign. A tag or value
#: that is never closed ends with the page, so no part of a page is read twice.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b{_ATTRIBUTES}(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_MARK = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]")
_NAME = re.compile(r"[a-z]+")
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Blocks that are parts of a text; others are too if they hold a single line.
_PARAGRAPHS = _HEADINGS | frozenset("blockquote dd dt figcaption figure li p pre".split())
#: Elements that never hold main text; a header within the article may.
_ASIDE = frozenset("head nav footer aside form button select menu dialog svg object".split())
#: Names in class, id or role that mark such an element, alone or joined (``cookie-banner``).
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup"
    " promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


class _Line(NamedTuple):
    text: str
    weight: int
    heading: bool
    article: bool
    #: Whether it has letters or digits outside of links.
    words: bool
    #: Where the element around it and its sibling paragraphs starts.
    holder: int


class _Open(NamedTuple):
    tag: str
    aside: bool
    article: bool
    #: Where the innermost element named like an aside starts; -1 outside of any.
    named: int
    #: Where the innermost block that can hold paragraphs starts, and the one around it.
    holder: int
    outer_holder: int


_ROOT = _Open("", False, False, -1, -1, -1)


def _is_aside(tag: str, article: bool) -> bool:
    return tag in _ASIDE or (tag == "header" and not article)


def _is_named_aside(tag: str, attributes: str) -> bool:
    if tag in ("body", "html", "article", "main") or not attributes:
        return False
    names = (_NAME.findall(name) for value in _MARK.findall(attributes) for name in value.lower().split())
    return any(parts and _ASIDE_NAMES.issuperset(parts) for parts in names)


def lines(page: str) -> list[_Line]:
    """The page's blocks with text, without those that never hold main text.

    Elements named like an aside are left out, unless most of the page is in them.
    """
    out, outer, chars = _lines(page, frozenset())
    total = sum(chars.values())
    for start in sorted(outer, reverse=True):
        chars[outer[start]] += chars[start]
    wrappers = frozenset(
        start
        for start in outer
        if 2 * chars[start] >= total and chars[start] >= (SURGE_CHARS if chars[start] == total else LONG_CHARS)
    )
    return _lines(page, wrappers)[0] if wrappers else out


def _lines(page: str, wrappers: frozenset[int]) -> tuple[list[_Line], dict[int, int], Counter[int]]:
    """The lines; for elements named like an aside, the one around each; and the unlinked characters in each.

    Elements are known by where they start. Those in ``wrappers`` count as any other.
    """
    out: list[_Line] = []
    outer: dict[int, int] = {}
    chars: Counter[int] = Counter()
    stack: list[_Open] = []
    parts: list[str] = []
    linked = 0
    heading = words = False
    single = False  # whether the innermost block has had no other block in it

    def close_line(whole_block: bool = False) -> None:
        nonlocal linked, heading, words
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = stack[-1] if stack else _ROOT
            holder = top.outer_holder if whole_block else top.holder
            out.append(_Line(text, max(0, len(text) - 2 * linked), heading, top.article, words, holder))
        parts.clear()
        linked, heading, words = 0, False, False

    def add_text(text: str) -> None:
        nonlocal linked, words
        top = stack[-1] if stack else _ROOT
        if top.aside:
            return
        in_link = any(o.tag == "a" for o in stack[-3:])
        if not in_link:
            chars[top.named] += len(text.strip())
        if top.named < 0:
            parts.append(text)
            linked += len(text) * in_link
            words = words or (not in_link and _WORD.search(html.unescape(text)) is not None)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add_text(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or (tag in _EMPTY and tag != "hr"):
            continue
        if tag in _BLOCKS:
            close_line(single and bool(token["end"]))
            single = not token["end"] and tag not in _PARAGRAPHS
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag != "hr" and not token["attributes"].endswith("/"):
            if tag in ("p", "li") and stack and stack[-1].tag == tag:
                stack.pop()
            top = stack[-1] if stack else _ROOT
            named = top.named
            if token.start() not in wrappers and _is_named_aside(tag, token["attributes"]):
                named = token.start()
                outer[named] = top.named
            aside = top.aside or _is_aside(tag, top.article)
            holders = top.holder, top.outer_holder
            if tag in _BLOCKS and tag not in _PARAGRAPHS:
                holders = token.start(), top.holder
            stack.append(_Open(tag, aside, top.article or tag in _ARTICLE, named, *holders))
            heading = heading or tag in _HEADINGS
    add_text(page[at:])
    close_line()
    return out, outer, chars


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by newlines; empty if there is none.

    Character references are decoded, and white space within a block is one space.
    """
    found = lines(page or "")
    weights = [line.weight + ARTICLE_BONUS * line.article for line in found]
    sums = [sum(weights[i : i + WINDOW_LINES]) for i in range(len(weights))]
    surge = min(SURGE_CHARS, max(sums, default=0))
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for i, line in enumerate(found):
        if line.words:
            first.setdefault(line.holder, i)
            last[line.holder] = i
    kept: list[str] = []
    at = done = 0
    while at < len(found):
        if not weights[at] or sums[at] < surge:
            at += 1
            continue
        end = at
        while end < len(found) and sums[end]:
            end += 1
        chars: Counter[int] = Counter()
        for line in found[at:end]:
            chars[line.holder] += line.weight
        holders = [holder for holder, n in chars.items() if n >= surge and holder in last]
        start = max(done, min([at, *(first[holder] for holder in holders)]))
        at = done = max([end, *(last[holder] + 1 for holder in holders)])
        kept += [line.text for line in _without_short_surroundings(found[start:done])]
    return "\n".join(kept)


def _without_short_surroundings(text: list[_Line]) -> list[_Line]:
    """``text`` without the lines around its article elements, on a side where all are short."""
    inside = [i for i, line in enumerate(text) if line.article]
    if not inside:
        return text
    before, after = text[: inside[0]], text[inside[-1] + 1 :]
    start = 0 if any(line.heading or line.weight >= EDGE_CHARS for line in before) else inside[0]
    end = len(text) if any(line.weight >= EDGE_CHARS for line in after) else inside[-1] + 1
    return text[start:end]


def extract_main_text(page: Column | str) -> Column:
    """A column with the main text of each HTML page; never null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(F.coalesce(F.col(page) if isinstance(page, str) else page, F.lit("")))
