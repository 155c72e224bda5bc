"""Main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  The costs of a classifier, learned from labelled pages, tie every block to
content or to boilerplate; smoothness ties it to its neighbours on the page and in the document tree.  The cheapest cut through these
ties labels all blocks at once.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|</[^>]*>?""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PART = re.compile(r"[a-z]+")

#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
UNSEEN = frozenset("script style title textarea template noscript iframe svg math select option object canvas audio video".split())
#: Elements that end where another one of their kind begins.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: Elements that are one line of what holds them.
LINES = CLOSED_BY_NEXT | frozenset("h1 h2 h3 h4 h5 h6".split())

#: Strengths that are tried for the ties between blocks that follow each other, and between such under one parent.
NEXT_ON_PAGE, NEXT_IN_PARENT = (0.0, 0.1, 0.3, 0.6, 1.0), (0.0, 0.5, 1.0, 1.5, 2.5)


@dataclass
class Element:
    name: str
    signs: frozenset[str]
    parent: tuple


@dataclass
class Block:
    parent: tuple
    signs: frozenset[str]
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class Labeller:
    """Log-odds that each sign gives a block for being content, and the strengths of the two kinds of ties."""

    weights: dict[str, float]
    next_on_page: float = 0.0
    next_in_parent: float = 0.0


def element_signs(name: str, attributes: str, inside_article: bool) -> set[str]:
    """An element's name and the parts of its classes, ids and roles.  The header of an article holds its title, so
    it isn't a page's header; a name such as "with-sidebar" speaks of something else on the page."""
    if name in ("html", "body"):
        return set()
    signs = {"<article header" if name == "header" and inside_article else f"<{name}"}
    if attributes:
        for value in NAMED.findall(attributes):
            parts = set(PART.findall(value.lower()))
            if not parts & {"has", "with", "no"}:
                signs |= parts
    return signs


def page_blocks(html: str) -> list[Block]:
    """The page's blocks with text, in order, with the signs of the elements around them."""
    stack, blocks, block, at, links, numbers = [Element("", frozenset(), (0,))], [], None, 0, 0, 0

    def add(text: str) -> None:
        nonlocal block
        if block is None:
            if not text.strip():
                return
            block = Block(stack[-1].parent, stack[-1].signs)
            blocks.append(block)
        block.pieces.append(text)
        block.linked += len(text) if links else 0

    while tag := TAG.search(html, at):
        if tag.start() > at:
            add(unescape(html[at:tag.start()]))
        at = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                links = not closing
            elif name == "br":
                add(" ")
            continue
        block, links = None, False
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == name:
                    del stack[k:]
                    break
        elif name in UNSEEN:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html) if name in ("script", "style") else at
        elif name not in VOID:
            if name in CLOSED_BY_NEXT and stack[-1].name == name:
                stack.pop()
            numbers += 1
            inside = any(e.name in ("article", "main") for e in stack)
            signs, parent = element_signs(name, attributes, inside), (numbers,)
            if name in LINES:  # a paragraph or heading belongs with those of its parent that are named alike
                parent = (*stack[-1].parent, *sorted(signs - {f"<{name}"}))
            stack.append(Element(name, stack[-1].signs | signs, parent))
    if at < len(html):
        add(unescape(html[at:]))
    for b in blocks:
        b.text = " ".join("".join(b.pieces).split())
    return [b for b in blocks if b.text]


def text_signs(block: Block) -> list[str]:
    """A block's length, and the part of it in links."""
    linked = min(block.linked / len(block.text), 1.0)
    return [f"length {min(len(block.text).bit_length(), 9)}", f"links {round(3 * linked)}"]


def content_cost(block: Block, weights: dict[str, float]) -> float:
    """Log-odds that the block is content.  Elements around it that speak for the same label say the same thing, so only
    the strongest on each side counts: an advert in an article in a main part is still an advert."""
    around = [0.0, *(weights.get(sign, 0.0) for sign in block.signs)]
    return min(around) + max(around) + sum(weights.get(sign, 0.0) for sign in text_signs(block))


def minimum_cut(costs: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source.  A positive cost is a node's capacity from the source, a negative one
    that to the sink, and ties are capacities both ways."""
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), tie in ties.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + tie
    costs, settled = list(costs), [None] * len(costs)
    # A node whose own cost outweighs all its ties is settled; its ties then speak for its neighbours.
    waiting = deque(range(len(costs)))
    while waiting:
        k = waiting.popleft()
        if settled[k] is None and abs(costs[k]) >= sum(near[k].values()):
            settled[k] = costs[k] > 0
            for other, tie in near[k].items():
                costs[other] += tie if settled[k] else -tie
                del near[other][k]
                waiting.append(other)
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {k: dict(near[k]) for k in range(len(costs)) if settled[k] is None}
    if not room:
        return settled
    room |= {source: {}, sink: {}}
    for k in [k for k in room if k >= 0]:
        room[source][k], room[k][source] = max(costs[k], 0.0), 0.0
        room[k][sink], room[sink][k] = max(-costs[k], 0.0), 0.0
    while True:
        before, queue = {source: source}, deque([source])
        while queue and sink not in before:
            k = queue.popleft()
            for other, left in room[k].items():
                if left > 1e-9 and other not in before:
                    before[other] = k
                    queue.append(other)
        if sink not in before:
            return [k in before if label is None else label for k, label in enumerate(settled)]
        path, k = [], sink
        while k != source:
            path.append((before[k], k))
            k = before[k]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def label_blocks(blocks: list[Block], labeller: Labeller) -> list[bool]:
    """Which blocks the cheapest cut leaves with content."""
    last, ties = {}, {}
    for k, block in enumerate(blocks):
        if k:
            ties[k - 1, k] = labeller.next_on_page
        if block.parent in last:
            pair = last[block.parent], k
            ties[pair] = ties.get(pair, 0.0) + labeller.next_in_parent
        last[block.parent] = k
    return minimum_cut([content_cost(b, labeller.weights) for b in blocks], ties)


def main_text(html: str, labeller: Labeller) -> str:
    """The page's content, a block a line."""
    blocks = page_blocks(html)
    return "\n".join(b.text for b, keep in zip(blocks, label_blocks(blocks, labeller)) if keep)


def train_labeller(pages: list[tuple[str, str]], ridge: float = 0.03) -> Labeller:
    """Learn from pages with their main texts, a block a line.

    Two pages in three give the blocks' costs, by logistic regression; the ties are those that label the others best.
    """
    parsed = []
    for html, text in pages:
        blocks, lines = page_blocks(html), set(text.split("\n"))
        parsed.append((blocks, [b.text in lines for b in blocks]))
    rows = [([*b.signs, *text_signs(b)], label) for k, page in enumerate(parsed) if k % 3 for b, label in zip(*page)]
    places = {sign: k for k, sign in enumerate(sorted({sign for signs, _ in rows for sign in signs}))}
    x, y, w = np.zeros((len(rows), len(places))), np.array([label for _, label in rows], float), np.zeros(len(places))
    for row, (signs, _) in zip(x, rows):
        row[[places[sign] for sign in signs]] = 1
    for _ in range(20):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    weights = dict(zip(places, w.tolist()))

    def mistakes(labeller: Labeller) -> int:
        return sum(a != b for blocks, labels in parsed[::3] for a, b in zip(label_blocks(blocks, labeller), labels))

    return min((Labeller(weights, a, b) for a in NEXT_ON_PAGE for b in NEXT_IN_PARENT), key=mistakes)


def extract_main_text(html: Column, labeller: Labeller) -> Column:
    """The main text of a page: the article's blocks in page order, one per line, each with single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers' comments are left out.
    NULL, empty and broken pages give what text they hold, perhaps none.
    """

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", labeller) for page in pages], pa.string())

    return texts(html)
