"""Web pages as blocks of text, each with where it stands in the page.

A block is what a reader sees as one paragraph, heading, list item or cell:
the text between the starts and ends of elements that browsers set apart.
Broken pages are read as far as they go: tags may stay open, and a comment, tag
or script without an end takes the rest of the page.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

_TAG = re.compile(
    r"""<!--(?:.*?-->|.*)|<(?:[!?]|/(?![A-Za-z]))[^>]*+>?+
    |<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<more>(?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role|itemprop|style|hidden|aria-label)(?:\s*+=\s*+("[^"]*+|'[^']*+|[^\s"'>]++))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements whose content is no text of the page.
_UNSEEN = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "canvas", "object", "audio", "video", "math"}
_END_OF = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?+", re.I) for name in _UNSEEN}
# Elements that are set apart from the text around them.
_BLOCKS = set("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre search section select summary table
tbody td tfoot th thead tr ul
""".split())
_EMPTY = {"hr"}
# Starting one of these ends an open one of the same row.
_ENDS = {name: row.split() for row in ("li", "dt dd", "tr", "td th", "option", "thead tbody tfoot") for name in row.split()}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold one paragraph, item or cell of the element around them.
_SINGLE = HEADINGS | {"p", "li", "dt", "dd", "td", "th", "blockquote", "pre", "figcaption", "label", "button", "option", "summary"}

# What the names of elements, classes, ids and roles say about the text inside.
_MAIN_TAGS, _SIDE_TAGS = {"article", "main"}, {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select", "label", "search"}
_MAIN_WORDS = set("article articlebody body content entry main maincontent post story text".split())
_SIDE_WORDS = set("""
ad ads advert advertisement adverts alert banner bottom breadcrumb breadcrumbs consent contentinfo cookie cookies copyright
disclaimer footer gdpr header hidden latest links login masthead menu modal more nav navbar navigation newsletter none notice
notification overlay paywall popular popup privacy promo promoted promotion rail recommended recommendations register related
search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toc toolbar topbar trending
widget widgets
""".split())
_READER_WORDS = set("comment comments commentlist discussion disqus feedback replies reply respond responses reviews".split())


class Place(NamedTuple):
    """An open element: its group, its name, and what it and those around it are called."""

    group: int  # number of the element that holds this and the blocks beside it
    name: str
    hint: int  # 1: the nearest name that says anything says main text, -1: something else, 0: none does
    distance: int  # elements since that one
    main: int  # how many say main text, and how many something else
    side: int
    article: bool
    readers: bool


class Block(NamedTuple):
    text: str
    linked: int  # characters of the text that are links
    place: Place
    steps: int  # elements that end or start between this block and the one before


@lru_cache(maxsize=20_000)
def _names(attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element's attributes name main text, something else, or reader comments."""
    values = [m[1] or "hidden" for m in _NAMES.finditer(attributes)]
    found = {w.lower() for v in values for w in _WORD.findall(v)}
    return bool(found & _MAIN_WORDS), bool(found & _SIDE_WORDS), bool(found & _READER_WORDS)


def _inside(outer: Place, number: int, name: str, attributes: str) -> Place:
    main, side, readers = _names(attributes) if attributes else (False, False, False)
    side = side or readers or name in _SIDE_TAGS or (name == "header" and not outer.article)
    main = (main or name in _MAIN_TAGS) and not side
    hint, distance = (1 if main else -1, 0) if main or side else (outer.hint, outer.distance + 1)
    return Place(outer.group if name in _SINGLE else number, name, hint, distance, outer.main + main, outer.side + side, outer.article or name in _MAIN_TAGS,
                 outer.readers or readers)


def blocks_of(page: str) -> list[Block]:
    """All blocks with text in page order; character references are decoded, white space is one space."""
    stack, found, pieces = [Place(0, "", 0, 0, 0, 0, False, False)], [], []
    opened: dict[str, int] = {}
    number = linked = link_depth = at = 0
    before = lowest = 1  # size of the stack at the last block, and the least since

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text) if "&" in text else text
        pieces.append(text)
        if link_depth:
            linked += len(text)

    def finish() -> None:
        nonlocal linked, before, lowest
        text = " ".join("".join(pieces).split())
        if text:
            found.append(Block(text, min(linked, len(text)), stack[-1], before + len(stack) - 2 * lowest))
            before = lowest = len(stack)
        pieces.clear()
        linked = 0

    def close(name: str) -> None:
        nonlocal link_depth, lowest
        while opened.get(name):
            last = stack.pop().name
            opened[last] -= 1
            if last == name:
                break
        lowest = min(lowest, len(stack))
        if link_depth > len(stack):
            link_depth = 0

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            add(page[at:tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if name in _UNSEEN and not tag["end"]:
            end = _END_OF[name].search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            link_depth = 0 if tag["end"] else len(stack)
        elif name == "br":
            pieces.append(" ")
        elif name in _BLOCKS:
            finish()
            if tag["end"]:
                close(name)
                continue
            if stack[-1].name == "p" or stack[-1].name in _ENDS.get(name, ()):
                close(stack[-1].name)
            if name not in _EMPTY:
                number += 1
                stack.append(_inside(stack[-1], number, name, tag["more"]))
                opened[name] = opened.get(name, 0) + 1
    add(page[at:])
    finish()
    return found
