"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into the text blocks between its block-level tags. Each block is described by
its word count and link density, those of the blocks before and after it, whether it is a
heading, and the kind of page section it lies in. A decision tree trained on a small table of labelled page fragments, made up for the purpose,
tells the article's blocks from menus, adverts, notices, forms and comments.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import with_fields

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD_START = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")

#: Elements whose content is never text of the page.
UNREAD = frozenset(
    "script style noscript template title textarea select option button iframe object svg math canvas audio video".split()
)
#: Elements within a line of text; every other element ends the block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold sections of a page.
SECTIONS = frozenset(
    "article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
#: Words in class, id and role values of sections that are not the article, whole or by their beginning.
ASIDE_WORDS = frozenset("ad ads gdpr menu menus modal legal login pager share shares sharing side social tags".split())
ASIDE_STEMS = tuple(
    "adbox adslot adsense adunit advert alert aside banner breadcrumb comment consent cookie copyright dialog discuss disqus"
    " footer form nav newsletter notice notif pagination popup promo recommend related repl respon sidebar signup"
    " sponsor subscri toolbar widget".split()
)
HEAD_STEMS = ("header", "masthead")
MAIN_WORDS = frozenset("article articlebody content entry main post story".split())
#: What a name says about something else than its element: "with-sidebar", "no-ads", "ad-free".
_BESIDE = re.compile(r"(?<![a-zA-Z])(?:with|without|has|had|no)[-_]+[a-zA-Z]+|[a-zA-Z]+[-_]+free(?![a-zA-Z])", re.IGNORECASE)
#: Least words without links of a block that may be an article's paragraph, where names mark the whole page as something else.
PROSE_WORDS = 12
#: Nested asides that are told apart; deeper ones count with the last of these.
ASIDE_DEPTH = 8

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "heading", "section")


@dataclass
class Block:
    """A run of text between block-level tags. section: 2 in the article, 0 in a menu or the like, else 1."""

    text: str
    words: int
    linked_words: int
    heading: bool
    section: int


@dataclass(frozen=True)
class Place:
    """Where text lies: `main` in an article element, `asides` the elements around it that are marked as something else.

    An aside is (number, mark), where `mark` is "form", "tag" or "name": what marked it.
    """

    main: bool = False
    asides: tuple[tuple[int, str], ...] = ()


def _place(tag: str, attributes: str, outer: Place, number: int) -> Place:
    """The place inside an element that opens in the place `outer`."""
    values = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if "=" in attributes else ""
    words = _WORD_START.split(_BESIDE.sub(" ", values.lower() if values.isupper() else values)) if values else ()
    named = {word.lower() for word in words if word} if tag != "body" else set()
    main = tag in ("article", "main") or bool(named & MAIN_WORDS)
    stems = ASIDE_STEMS if outer.main or main else ASIDE_STEMS + HEAD_STEMS
    by_tag = tag in ASIDE_TAGS or (tag == "header" and not outer.main)
    if by_tag or named & ASIDE_WORDS or any(word.startswith(stems) for word in named):
        mark = "form" if tag == "form" else "tag" if by_tag else "name"
        return Place(outer.main, (*outer.asides, (number, mark))[:ASIDE_DEPTH])
    return Place(outer.main or main, outer.asides)


def _sections(places: list[Place], prose: list[int], headed: set[int], frames: set[int]) -> list[int]:
    """Kind of section of each block, given its place and its words without links.

    The marks of `frames` say nothing about the text in them. `headed` are the asides that hold a
    main heading or an article element. If neither an article nor a paragraph lies outside all
    asides, then the form or headed element around most of the prose is a frame as well.
    """
    frames = set(frames)
    while True:
        around = [next((aside for aside in place.asides if aside[0] not in frames), None) for place in places]
        sections = [0 if aside else 1 + place.main for aside, place in zip(around, places, strict=True)]
        if any(kind == 2 or (kind and words >= PROSE_WORDS) for kind, words in zip(sections, prose, strict=True)):
            return sections
        held: dict[int, int] = {}
        for aside, words in zip(around, prose, strict=True):
            if aside and words >= PROSE_WORDS and (aside[1] == "form" or (aside[1] == "name" and aside[0] in headed)):
                held[aside[0]] = held.get(aside[0], 0) + words
        if not held:
            return sections
        frames.add(max(held, key=lambda number: (held[number], -number)))


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space made one space."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    places: list[Place] = []
    open_sections: list[tuple[str, Place]] = []
    headed: set[int] = set()
    frames: set[int] = set()
    place, in_link, heading = Place(), False, False

    def close() -> None:
        if pieces:
            words = "".join(pieces).split()
            if words:
                blocks.append(Block(" ".join(words), len(words), len("".join(linked).split()), heading, 1))
                places.append(place)
            pieces.clear()
            linked.clear()

    def read(start: int, end: int) -> None:
        if end > start:
            piece = page[start:end]
            piece = html.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            if in_link:
                linked.append(piece)

    at, size = 0, len(page)
    while at < size:
        tag = _TAG.search(page, at)
        if tag is None:
            break
        read(at, tag.start())
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in UNREAD:
            pieces.append(" ")
            if not tag[1] and not tag[3].endswith("/>"):
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else size
        elif name == "a":
            in_link = not tag[1]
            if linked:
                linked.append(" ")
        elif name == "br":
            pieces.append(" ")
        elif name not in INLINE:
            close()
            in_link = in_link and name not in SECTIONS
            heading = name in HEADINGS and not tag[1]
            if name in ("h1", "article", "main") and not tag[1]:
                headed.update(number for number, _ in place.asides)
                if name != "h1" and all(mark == "form" for _, mark in place.asides):
                    frames.update(number for number, _ in place.asides)
            if name in SECTIONS:
                if not tag[1]:
                    open_sections.append((name, place))
                    place = _place(name, tag[3], place, at)
                elif any(opened == name for opened, _ in open_sections):
                    while open_sections:
                        opened, place = open_sections.pop()
                        if opened == name:
                            break
    read(at, size)
    close()
    prose = [b.words - b.linked_words for b in blocks]
    for block, section in zip(blocks, _sections(places, prose, headed, frames), strict=True):
        block.section = section
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row of FEATURES per block; -1 stands for the unknown beyond the page's ends."""
    own = np.array([(b.words, b.linked_words / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.full((1, 2), -1.0)
    place = np.array([(b.heading, b.section) for b in blocks], float).reshape(-1, 2)
    return np.c_[own, np.r_[edge, own[:-1]], np.r_[own[1:], edge], place][: len(blocks)]


@dataclass(frozen=True)
class Tree:
    """A decision tree in arrays: rows with feature value <= limit go to `low`, the others to `high`."""

    feature: np.ndarray
    limit: np.ndarray
    low: np.ndarray
    high: np.ndarray
    main: np.ndarray

    def classify(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), int)
        while len(inner := np.flatnonzero(self.feature[node] >= 0)):
            at = node[inner]
            below = x[inner, self.feature[at]] <= self.limit[at]
            node[inner] = np.where(below, self.low[at], self.high[at])
        return self.main[node]


def _best_split(x: np.ndarray, y: np.ndarray, least: int) -> tuple[float, int, float]:
    """Lowest Gini impurity over all features and limits: (impurity, feature, limit)."""
    best = (np.inf, -1, 0.0)
    for k in range(x.shape[1]):
        order = np.argsort(x[:, k], kind="stable")
        v, t = x[order, k], np.cumsum(y[order])
        n = np.arange(1, len(y))
        left, right = t[:-1], t[-1] - t[:-1]
        impurity = left * (n - left) / n + right * (len(y) - n - right) / (len(y) - n)
        allowed = (v[1:] > v[:-1]) & (n >= least) & (len(y) - n >= least)
        if allowed.any():
            i = int(np.argmin(np.where(allowed, impurity, np.inf)))
            best = min(best, (float(impurity[i]), k, float(v[i] + v[i + 1]) / 2))
    return best


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 2) -> Tree:
    """Grow a tree by Gini impurity down to `depth` levels and `least` rows a leaf."""
    nodes: list[list] = []

    def grow(rows: np.ndarray, level: int) -> int:
        at, share = len(nodes), float(y[rows].mean())
        nodes.append([-1, 0.0, 0, 0, share > 0.5])
        if level and 0 < share < 1:
            impurity, k, limit = _best_split(x[rows], y[rows], least)
            if k >= 0 and impurity < len(rows) * share * (1 - share) - 1e-9:
                below = x[rows, k] <= limit
                nodes[at][:4] = [k, limit, grow(rows[below], level - 1), grow(rows[~below], level - 1)]
        return at

    grow(np.arange(len(y)), depth)
    return Tree(*(np.array(column) for column in zip(*nodes, strict=True)))


def labelled_blocks(table: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a table of page fragments.

    Lines hold page, label and HTML, parted by tabs; the fragments of a page follow each
    other and together make its HTML. Label 1 marks article text. Each page also counts without
    what precedes its article, what follows it, and both, for articles that start or end a page.
    """
    pages: dict[str, list[tuple[int, str]]] = {}
    for line in table.splitlines()[1:]:
        page, label, fragment = line.split("\t")
        pages.setdefault(page, []).append((int(label), fragment))
    x, y = [], []
    for fragments in pages.values():
        blocks, labels, whole = [], [], ""
        for label, fragment in fragments:
            whole += fragment
            labels += [label] * (len(text_blocks(whole)) - len(labels))
        blocks = text_blocks(whole)
        first, last = labels.index(1), len(labels) - labels[::-1].index(1)
        for start, end in ((0, len(labels)), (first, len(labels)), (0, last), (first, last)):
            x.append(features(blocks[start:end]))
            y += labels[start:end]
    return np.concatenate(x), np.array(y, float)


@cache
def default_tree() -> Tree:
    """The tree trained on the labelled page fragments that come with the library."""
    return fit_tree(*labelled_blocks(resources.files("tidemark.llm").joinpath("labelled_pages.tsv").read_text("utf-8")))


def main_text(page: str | None, tree: Tree) -> str:
    """The article's blocks in page order, one per line."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return "\n".join(b.text for b, main in zip(blocks, tree.classify(features(blocks)), strict=True) if main)


def extract_main_text(pages: DataFrame, page: str = "html", tree: Tree | None = None) -> DataFrame:
    """Each page with `text`, its main text, and `n_chars`, the text's length in code points.

    Whole pages are read. White space within a block becomes one space, and blocks are joined
    by a line feed. A page that is null, empty or without article text has an empty text.
    Repeated pages are extracted each for itself. Columns named text or n_chars are replaced.
    """
    chosen = tree or default_tree()

    @F.pandas_udf("text string, n_chars long")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(p, chosen) for p in batch]
            yield pd.DataFrame({"text": texts, "n_chars": [len(t) for t in texts]})

    return with_fields(pages, extract.asNondeterministic()(F.col(page)), ["text", "n_chars"])
