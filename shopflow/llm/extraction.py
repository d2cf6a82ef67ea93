"""Main text of web pages by a minimum cut.

A classifier says of each block of a page how likely it is main text, from its
length, its links and the names of the elements around it. Alone, it errs on
short paragraphs and on chatty notices. So the page is made a graph: each block
is tied to "main text" or "other" as strongly as the classifier is sure, and to
the blocks next to it, more strongly the closer they are in the page's tree. The
cheapest cut between the two ends, found by maximum flow, labels all blocks at
once.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.boosting import BoostedTrees
from shopflow.llm.examplepages import example_page
from shopflow.llm.textarrays import pieces
from shopflow.llm.webblocks import HEADINGS, Block, blocks_of

# How many made-up pages the classifier is fitted to, and its size.
EXAMPLE_PAGES, TREES = 1200, 40
# What it costs to label two blocks differently, in log-odds of the classifier: neighbours, and
# blocks that follow each other in one parent element.
NEIGHBOURS, SIBLINGS = 0.5, 1.0
# Capacities are whole numbers, in thousandths, so that flows end exactly.
UNIT = 1000

_STOPS = str.maketrans("", "", ".,;:!?…。、")


@dataclass
class Pages:
    """The blocks of several pages, with the number of each one's page and of the element that holds it."""

    blocks: list[Block]
    page: np.ndarray
    group: np.ndarray

    @classmethod
    def read(cls, pages: list[str | None]) -> Pages:
        read = [blocks_of(page or "") for page in pages]
        page = np.repeat(np.arange(len(read)), [len(r) for r in read])
        blocks = [b for r in read for b in r]
        keys = page << 32 | np.array([b.place.group for b in blocks], np.int64)
        return cls(blocks, page, np.unique(keys, return_inverse=True)[1])


def features(pages: Pages) -> np.ndarray:
    """One row of numbers per block."""
    blocks, page, group = pages.blocks, pages.page, pages.group
    own = np.array([(len(b.text), b.linked, b.text.count(" ") + 1, len(b.text) - len(b.text.translate(_STOPS)), b.place.name in HEADINGS,
                     b.place.name == "li", b.place.name in ("p", "blockquote", "pre"), b.place.hint, min(b.place.distance, 5),
                     b.place.main, b.place.side, b.place.article, b.place.readers, "©" in b.text, "|" in b.text) for b in blocks], float)
    size, linked, words, stops = own.T[:4]
    within, whole = np.bincount(group, size), np.bincount(page, size)
    log, inner = np.log1p(size), page[1:] == page[:-1]
    before, after = np.append(0, log[:-1] * inner), np.append(log[1:] * inner, 0)
    ahead = np.cumsum(size) - size - (np.cumsum(whole) - whole)[page]
    return np.column_stack([log, linked / size, np.log1p(words), stops / words, own[:, 4:], np.log1p(within[group]),
                            np.bincount(group, linked)[group] / within[group], before, after, ahead / whole[page], np.log1p(whole[page])])


@lru_cache(maxsize=1)
def classifier(pages: int = EXAMPLE_PAGES) -> BoostedTrees:
    """Trees that score blocks, fitted to made-up pages."""
    rng = random.Random(1)
    texts, wanted = zip(*[example_page(rng) for _ in range(pages)])
    read = Pages.read(list(texts))
    main = np.array([b.text in wanted[k] for b, k in zip(read.blocks, read.page)], float)
    return BoostedTrees.fit(features(read), main, trees=TREES)


def edges(pages: Pages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of blocks that hold together, and how strongly: neighbours, and the next of one element."""
    page, group = pages.page, pages.group
    steps, at = np.array([b.steps for b in pages.blocks[1:]], np.int64), np.flatnonzero(page[1:] == page[:-1])
    order = np.argsort(group, kind="stable")
    same = np.flatnonzero(group[order[1:]] == group[order[:-1]])
    first, second = np.append(at, order[same]), np.append(at + 1, order[same + 1])
    return first, second, np.append(UNIT * NEIGHBOURS / np.maximum(steps[at] - 1, 1), np.full(len(same), UNIT * SIBLINGS)).astype(np.int64)


def minimum_cut(ties: np.ndarray, first: np.ndarray, second: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Which nodes are on the first side of a cheapest cut, all numbers whole.

    A positive tie is the capacity from the first end to a node, a negative one
    that from the node to the second end. `strength` is the capacity between two
    nodes, both ways.

    A node whose tie outweighs all its edges stays with its end, whatever the
    others do; its edges then pull at its neighbours. That settles most nodes of
    most pages. Maximum flow decides the rest.
    """
    ties, n, open_ = ties.copy(), len(ties), np.ones(len(ties), bool)
    while len(first):
        pull = np.bincount(first, strength, n) + np.bincount(second, strength, n)
        settled = open_ & (np.abs(ties) >= pull)
        if not settled.any():
            break
        open_ &= ~settled
        for one, other in ((first, second), (second, first)):
            np.add.at(ties, other, np.where(settled[one] & open_[other], np.sign(ties[one]) * strength, 0))
        left = open_[first] & open_[second]
        first, second, strength = first[left], second[left], strength[left]
    side = ties > 0
    if len(first):
        rest = np.flatnonzero(open_)
        side[rest] = _by_flow(ties[rest].tolist(), *(np.searchsorted(rest, x).tolist() for x in (first, second)), strength.tolist())
    return side


def _by_flow(ties: list[int], first: list[int], second: list[int], strength: list[int]) -> list[bool]:
    """Push as much as possible from nodes tied to the first end to those tied to the second, along shortest paths.

    What can still be reached from the first end when nothing more fits is its side of the cut (Dinic's algorithm).
    """
    to, room, edges_of = [], [], [[] for _ in ties]
    for a, b, s in zip(first, second, strength):
        edges_of[a].append(len(to))
        edges_of[b].append(len(to) + 1)
        to += [b, a]
        room += [s, s]
    level, next_edge, seen = [-1] * len(ties), [0] * len(ties), [False] * len(ties)

    def together(start: int) -> list[int]:
        part, seen[start] = [start], True
        for a in part:
            for e in edges_of[a]:
                if not seen[to[e]]:
                    seen[to[e]] = True
                    part.append(to[e])
        return part

    def rank(part: list[int]) -> bool:
        """Steps from the first end to each node along edges with room; whether the second end is reached."""
        for a in part:
            level[a], next_edge[a] = (0 if ties[a] > 0 else -1), 0
        reached, open_end = [a for a in part if ties[a] > 0], False
        for a in reached:
            open_end |= ties[a] < 0
            for e in edges_of[a]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    reached.append(to[e])
        return open_end

    def push(start: int) -> None:
        path, a = [], start
        while ties[start] > 0:
            if ties[a] < 0:
                amount = min([ties[start], -ties[a], *(room[e] for e in path)])
                ties[start] -= amount
                ties[a] += amount
                for e in path:
                    room[e] -= amount
                    room[e ^ 1] += amount
                path, a = [], start
            elif next_edge[a] < len(edges_of[a]):
                e = edges_of[a][next_edge[a]]
                if room[e] and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    next_edge[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                next_edge[a] += 1
            else:
                return

    for start in range(len(ties)):
        if not seen[start]:
            part = together(start)
            while rank(part):
                for a in part:
                    if level[a] == 0:
                        push(a)
    return [x >= 0 for x in level]


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The blocks of main text of each page, an empty line between them."""
    read, texts = Pages.read(pages), [[] for _ in pages]
    if read.blocks:
        ties = np.rint(trees.score(features(read)) * UNIT).astype(np.int64)
        for k in np.flatnonzero(minimum_cut(ties, *edges(read))):
            texts[read.page[k]].append(read.blocks[k].text)
    return ["\n\n".join(t) for t in texts]


def extract_text(pages: DataFrame) -> DataFrame:
    """Pages (html, ...) with `text`, their main text, in place of `html`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles,
    markup and reader comments are left out. Character references are decoded,
    white space inside a block is one space, and blocks are joined by an empty
    line. A null, empty or unreadable page, or one without main text, has an
    empty text. Repeated rows give equal texts; an input column named text is replaced.
    """
    trees = classifier()

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [text for part in pieces(batch) for text in main_texts(part.to_pylist(), trees)]
            yield pa.array(texts, pa.string())

    others = [c for c in pages.columns if c.lower() not in ("html", "text")]
    return pages.select(*others, extract(F.col("html")).alias("text"))
