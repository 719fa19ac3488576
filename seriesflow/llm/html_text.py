"""Main text of web pages, by rules over blocks in two passes.

A page is cut into blocks at its block elements. The first pass decides clear cases: parts
that the page itself marks as menus, notices and the like are left out, unless they hold
most of its text, and long blocks are judged by how many stop words they hold and how much
of them is links. What stays open,
mostly short blocks, gets the label of the nearest decided neighbour in the second pass; the
edges of an article count as neighbours that belong to the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import slices

SHORT_CHARS = 70
TEXT_STOP_WORDS = 0.25
LINK_SHARE = 0.5

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they this to
was we were which will with you
aber als am auf aus bei bin das dem den der des die du ein eine einen einer er es für hat ich im ist mit nicht noch nur
oder sich sie sind so und von war wie wir zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que qui
sa se ses son sont sur un une vous
al como con del el ella ellos era esta este fue ha hay la las lo los más me mi muy no o para pero por se ser si sin su
sus también tiene una y ya
""".split())

#: Elements that end one block and begin another.
BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul
""".split())
#: Elements whose content isn't text of the page.
UNREAD = frozenset("audio button canvas iframe math noscript object script select style svg template textarea "
                   "title video".split())
#: Those that hold plain characters, so that without an end tag they take in the rest of the page.
PLAIN = frozenset("script style textarea title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in the class, id or role of others, that mark what isn't the main text.
ASIDE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
ASIDE_WORDS = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer
footer gdpr login menu modal nav navbar navigation newsletter notice notices notification popup promo promoted related
respond search share sharing sidebar signup social sponsor sponsored subscribe widget
""".split())
#: Words that make a class name tell what a page has or lacks, not what the element is.
STATES = frozenset("closed disabled enabled has no off on open with without".split())
#: Aside parts that may turn out to hold the article: forms, and elements that only their names mark.
#: Those named after comments, menus or footers stay aside, however long they are.
STAY_ASIDE = frozenset("comment comments footer menu nav navbar navigation respond".split())
#: The same as ASIDE_WORDS, but only outside of an article.
HEADER_WORDS = frozenset("header masthead topbar".split())

# Each kind ends with the page at the latest, so that no search runs over the same text again.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
                     r"<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_ASIDE, _ARTICLE, _PAGE = "aside", "article", "page"


@dataclass(eq=False)
class Part:
    """A part of a page: what its markup says, whether that is an open case, its text, and what it turns out to be."""

    kind: str
    around: Part | None = None
    open_case: bool = False
    chars: int = 0
    region: str = _PAGE


@dataclass
class Block:
    """Text between two block boundaries, the part of the page it lies in, and its links."""

    text: str
    part: Part
    link_chars: int

    @property
    def region(self) -> str:
        return self.part.region


def part_of(tag: str, attributes: str, around: Part) -> Part:
    """The part of the page that an element begins or goes on with."""
    if around.kind == _ASIDE and not around.open_case or tag in ("html", "head", "body"):
        return around
    names = [set(re.findall("[a-z]+", name)) for found in _NAMES.findall(attributes) for name in "".join(found).lower().split()]
    words = {w for name in names if not name & STATES for w in name}
    if tag in ASIDE_ELEMENTS or words & ASIDE_WORDS:
        return Part(_ASIDE, around, tag not in ASIDE_ELEMENTS - {"form"} and not words & STAY_ASIDE)
    if around.kind == _PAGE and (tag == "header" or words & HEADER_WORDS):
        return Part(_ASIDE, around)
    return Part(_ARTICLE, around) if tag in ("article", "main") or "main" in words else around


def blocks(html: str) -> list[Block]:
    """The blocks of a page that hold text, in order, once it is settled what each part of the page is."""
    parts = [Part(_PAGE)]
    found = list(cut(html, parts))
    for part in reversed(parts[1:]):  # a part comes after the one around it
        part.around.chars += part.chars
    for part in parts[1:]:
        aside = part.kind == _ASIDE and not (part.open_case and part.chars > parts[0].chars / 2)
        if part.around.region == _ASIDE or aside:
            part.region = _ASIDE
        else:
            part.region = _ARTICLE if part.kind == _ARTICLE else part.around.region
    return found


def cut(html: str, made: list[Part]) -> Iterator[Block]:
    """Cuts a page at its block elements, in one pass, and adds its parts to ``made``, which holds the page."""
    opened: list[tuple[str, Part]] = []
    depth_of: Counter[str] = Counter()
    never_closed: set[str] = set()
    parts: list[str] = []
    links = at = 0
    region = made[0]

    def finished() -> Iterator[Block]:
        nonlocal parts, links
        text = " ".join("".join(parts).split())
        if text:
            region.chars += len(text)
            yield Block(text, region, links)
        parts, links = [], 0

    while at < len(html):
        found = _MARKUP.search(html, at)
        text = unescape(html[at:found.start() if found else len(html)])
        parts.append(text)
        if any(tag == "a" for tag, _ in opened[-4:]):
            links += len(text.strip())
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in UNREAD and not closing:
            if not attributes.endswith("/"):
                end = None if tag in never_closed else re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(html, at)
                if not end:
                    never_closed.add(tag)
                at = end.end() if end else len(html) if tag in PLAIN else at
            continue
        if tag in BLOCKS:
            yield from finished()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if closing:
            while depth_of[tag]:
                last, _ = opened.pop()
                depth_of[last] -= 1
                if last == tag:
                    break
        elif tag not in EMPTY and not attributes.endswith("/"):
            part = part_of(tag, attributes, region)
            if part is not region:
                made.append(part)
            opened.append((tag, part))
            depth_of[tag] += 1
        region = opened[-1][1] if opened else made[0]
    yield from finished()


def decided(block: Block) -> bool | None:
    """Whether a block belongs to the main text; None if its own form doesn't tell."""
    if block.region == _ASIDE:
        return False
    if block.link_chars > LINK_SHARE * len(block.text):
        return None if block.region == _ARTICLE else False
    if len(block.text) < SHORT_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    if sum(w in STOP_WORDS for w in words) >= TEXT_STOP_WORDS * max(1, len(words)):
        return True
    return None if block.region == _ARTICLE else False


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty for null and for pages without any."""
    found = blocks(html or "")
    labels = [decided(block) for block in found]
    # Distance to the nearest decided block before and after, and its label.
    near: list[list[tuple[int, bool]]] = [[] for _ in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last, region = None, None
        for steps, k in enumerate(order):
            if found[k].region == _ARTICLE and region != _ARTICLE:
                last = (steps - 1, True)
            region = found[k].region
            if labels[k] is not None:
                last = (steps, labels[k])
            elif last:
                near[k].append((steps - last[0], last[1]))
    kept = [label if label is not None else bool(n) and min(n, key=lambda x: (x[0], not x[1]))[1]
            for label, n in zip(labels, near)]
    return "\n".join(block.text for block, keep in zip(found, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page; other columns are not read.

    Repeated rows stay repeated.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (pages.selectExpr("cast(page_id as bigint) page_id", "url", "html")
            .mapInArrow(extract, "page_id bigint, url string, text string"))
