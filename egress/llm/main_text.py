"""Extract the main text of web pages as the best-scoring stretch of their words and tags.

A page is read as one sequence of words and tags. Words score positive, tags
negative, and the contiguous stretch with the greatest sum is the main text.
The weights come from labelled pages: those that mark their text themselves,
with an ``article`` or ``main`` element, show which elements hold text and which
tags stand around it. Elements that are clutter by their name or by what their
class, id or role says neither score nor appear in the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from egress.llm.frames import map_texts
from egress.session import ship_package

# Words that a tag seen only around articles weighs as much as.
TAG_WORDS = 20.0
# Made-up sightings of every word and tag, and the share of them outside articles: they decide until pages do.
SEEN = 20.0
WORDS_OUTSIDE, TEXT_TAGS_OUTSIDE, OTHER_TAGS_OUTSIDE = 0.05, 0.002, 0.15

# Elements that mark a page's own text.
MARKS = frozenset({"article", "main"})
# Elements whose content is text that is never parsed for tags.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
# Elements that have no content and no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold running text or structure it.
TEXT = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Other elements that start a new block of text.
BOX = frozenset(
    "address article aside body caption center details dialog div fieldset footer form head header html legend main menu "
    "nav optgroup option search section summary table tbody td tfoot th thead tr".split()
)
BLOCK = TEXT | BOX
# Elements that never belong to the main text, and words that say so in a class, id or role.
CLUTTER = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noembed noframes noscript object script "
    "search select style svg template textarea title video xmp".split()
)
CLUTTER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr header login "
    "masthead menu menubar modal nav navbar navigation newsletter notice notification overlay pager pagination popup "
    "promo promotion promotions related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar".split()
)
# First words of class names that only say what a page has or lacks.
ABOUT = frozenset({"has", "is", "no", "with", "without"})
# Elements that end an open one of the same kind, up to the element that holds them.
ENDS = {
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^>])*+)>|<[!?/][^>]*(?:>|\Z)""", re.DOTALL
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in RAW}


def _says_clutter(attributes: str) -> bool:
    for quoted, single, bare in _NAMED.findall(attributes):
        for name in (quoted or single or bare).split():
            words = [w.lower() for w in _PARTS.findall(name)]
            if words and words[0] not in ABOUT and not CLUTTER_WORDS.isdisjoint((words[0], words[-1])):
                return True
    return False


@dataclass
class Items:
    """The words and tags of a page in order, clutter left out."""

    # What an item is: an element's name for the words in it, or ``<name`` for a tag.
    kinds: list[str] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    marked: list[bool] = field(default_factory=list)

    def add(self, kind: str, text: str | None, block: int, marked: bool) -> None:
        self.kinds.append(kind)
        self.texts.append(text)
        self.blocks.append(block)
        self.marked.append(marked)


class _Open:
    """The elements that are open at one place of a page."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.clutter: list[bool] = []
        self.holder: list[str] = []  # the innermost element that is not inline
        self.marks: list[int] = []

    def push(self, name: str, attributes: str) -> None:
        self._end_open(name)
        before = bool(self.clutter) and self.clutter[-1]
        marks = self.marks[-1] if self.marks else 0
        says = name not in ("body", "html") and bool(attributes) and _says_clutter(attributes)
        own = name in CLUTTER or says or (name == "header" and not marks)
        # An article is not clutter just because an element around it has an odd class.
        self.clutter.append(own if name in MARKS else own or before)
        self.marks.append(marks + (name in MARKS))
        self.holder.append(self.holder[-1] if name in INLINE and self.holder else name)
        self.names.append(name)

    def _end_open(self, name: str) -> None:
        ended, within = ENDS.get(name, (frozenset(), frozenset()))
        for at in range(len(self.names) - 1, -1, -1):
            other = self.names[at]
            if other in ended or (other == "p" and name in BLOCK):
                self._cut(at)
            elif other in within or (not ended and other not in INLINE):
                break

    def pop(self, name: str) -> None:
        for at in range(len(self.names) - 1, -1, -1):
            if self.names[at] == name:
                self._cut(at)
                break
            if name in INLINE and self.names[at] not in INLINE:
                break  # a stray end tag ends no block

    def _cut(self, at: int) -> None:
        for part in (self.names, self.clutter, self.holder, self.marks):
            del part[at:]


def read_page(html: str) -> Items:
    """The words and tags of a page, each with its block's number and whether the page marks it as its text."""
    items, open_, block, at = Items(), _Open(), 0, 0

    def text(piece: str) -> None:
        if piece and not (open_.clutter and open_.clutter[-1]):
            items.add(open_.holder[-1] if open_.holder else "body", unescape(piece), block, bool(open_.marks and open_.marks[-1]))

    while tag := _TAG.search(html, at):
        text(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCK:
            block += 1
        marked = bool(open_.marks and open_.marks[-1])
        clutter = bool(open_.clutter and open_.clutter[-1])
        if tag[1]:
            open_.pop(name)
        elif name not in VOID:
            open_.push(name, tag[3])
            clutter = open_.clutter[-1]
        if name == "br":
            text(" ")
        if not clutter:
            kind = name if name in BLOCK or name in INLINE else "other"
            items.add(f"<{kind}", None, block, marked and name not in MARKS)
        if not tag[1] and name in RAW:
            end = _RAW_END[name].search(html, at)
            at = end.start() if end else len(html)
    text(html[at:])
    return items


def _outside(kind: str) -> float:
    if not kind.startswith("<"):
        return WORDS_OUTSIDE
    return TEXT_TAGS_OUTSIDE if kind[1:] in TEXT or kind[1:] in INLINE else OTHER_TAGS_OUTSIDE


def weigh(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """The weight of every kind of word and tag, from how often articles hold it and how often it stands outside."""
    weights = {}
    for kind in BLOCK | INLINE | {"other"}:
        for k in (kind, f"<{kind}"):
            inside, outside = counts.get(k, (0, 0))
            share = (outside + SEEN * _outside(k)) / (inside + outside + SEEN)
            weights[k] = -TAG_WORDS * share if k.startswith("<") else 1 - share
    return weights


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the contiguous stretch with the greatest sum; of equal ones the first. Empty if none is positive."""
    best, found, total, begin = 0.0, (0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, at
        total += score
        if total > best:
            best, found = total, (begin, at + 1)
    return found


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text of a page: its blocks, each on one line, or an empty text."""
    items = read_page(html or "")
    default = weights["other"]
    scores = [
        weights.get(k, default) * (1 if t is None else len(t.split())) for k, t in zip(items.kinds, items.texts)
    ]
    begin, end = best_stretch(scores)
    blocks: dict[int, list[str]] = {}
    for text, block in zip(items.texts[begin:end], items.blocks[begin:end]):
        if text is not None:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


COUNTS = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("inside", T.LongType()), T.StructField("outside", T.LongType())]
)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for html in batch.column(0).to_pylist():
            items = read_page(html or "")
            if any(items.marked):
                for kind, text, marked in zip(items.kinds, items.texts, items.marked):
                    (inside if marked else outside)[kind] += 1 if text is None else len(text.split())
    kinds = sorted(set(inside) | set(outside))
    yield pa.RecordBatch.from_arrays(
        [pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside))],
        names=COUNTS.names,
    )


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights from all pages that mark their text; without such pages those that the settings above give."""
    ship_package(pages.sparkSession)
    counts = pages.select("html").mapInArrow(_count, COUNTS).groupBy("kind").agg(F.sum("inside"), F.sum("outside"))
    # One row for each known kind of element and tag.
    return weigh({kind: (inside, outside) for kind, inside, outside in counts.collect()})


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None, into: str = "content") -> DataFrame:
    """Add ``into``, a struct of ``text`` and ``n_chars``, to every row of ``pages``.

    The weights are learned from ``pages`` unless given. Character references
    are decoded, white space within a block becomes one space and blocks are
    joined by line feeds. A null or empty page, and one without words outside its
    clutter, has an empty text. Repeated pages have the same text.
    """
    weights = learn_weights(pages) if weights is None else weights
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def texts(batch: list[str | None]) -> list[pa.Array]:
        found = [main_text(html, weights).encode("utf-8", "replace").decode() for html in batch]
        return [pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]

    return map_texts(pages, texts, schema, into, text="html")
