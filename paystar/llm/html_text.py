"""Main text of web pages.

A page is read as a stream of parser events and cut into lines, one for each
block of text. Lines in menus, adverts, forms and the like are set aside, unless
such an element is wrapped around the whole page. Of the rest, each has a ratio of text to tags; the ratios are smoothed with a Gaussian
along the page, and a threshold finds lines that are content for sure. The article
around them, or else the smallest part of the page that holds them all, is then
kept whole, with its tables, lists and other short lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paystar.llm.shingles import small_batches
from paystar.tables import read_table

#: Elements without content of their own, so without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose text runs on within a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)

#: Elements that never hold main text.
HIDDEN_TAGS = frozenset(
    "head title script style noscript template button select option textarea iframe object svg canvas audio video".split()
)

#: Elements that may stand in a page's head; any other one ends it.
HEAD_TAGS = frozenset("title base link meta style script noscript template".split())

#: Elements for menus, page frames and fields.
CLUTTER_TAGS = frozenset("nav header footer aside menu dialog form".split())

#: Classes, ids and roles that mark menus, adverts, notices, comments and the like.
CLUTTER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social comment comments "
    "disqus reply replies respond cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup "
    "login search pagination pager toolbar skip complementary contentinfo".split()
)

#: Last words with which a clutter name still names clutter (comment-list, ad-slot), and first ones that only tell of it (has-sidebar).
HOLDERS = frozenset("area bar block box button buttons container content form group inner item items links list panel section slot unit wrap wrapper".split())
TELLING = frozenset("has have with without no is not".split())

#: Elements that a new one ends if they are still open; every new block ends an open paragraph.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Elements that part a page into regions.
REGIONS = frozenset("article main section div td body ul ol table".split())

#: Width of the smoothing in lines, and the threshold as a share of the mean smoothed ratio.
SIGMA = 1.0
THRESHOLD = 0.5

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_clutter(name: str) -> bool:
    """Whether a class, id or role such as ``sidebar``, ``main-nav`` or ``adSlot`` marks clutter."""
    words = [w.lower() for w in _NAME.findall(name)]
    if len(words) < 2:
        return bool(words) and words[0] in CLUTTER_NAMES
    return words[0] not in TELLING and (words[-1] in CLUTTER_NAMES or (words[0] in CLUTTER_NAMES and words[-1] in HOLDERS))


class _Open(NamedTuple):
    """An open element: whether its text is hidden, and as clutter only; its region; what stood before it."""

    tag: str
    hidden: bool
    never: bool
    region: int
    number: int
    characters: int
    blocks: int


class _Lines(HTMLParser):
    """Collects ``lines`` as (text, tags, region, characters in links) outside clutter.

    ``parents`` has the region around each region, ``articles`` the innermost article around it (0: none).
    Elements are numbered by their start tags; those in ``wrappers`` aren't clutter, whatever their name.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.lines: list[tuple[str, int, int, int]] = []
        self.parents, self.articles = [0], [0]
        self.open = [_Open("", False, False, 0, 0, 0, 0)]
        self.names: Counter[str] = Counter()
        self.text: list[str] = []
        self.tags = self.linked = self.number = self.characters = self.blocks = self.shown = 0
        self.clutter: dict[int, int] = {}

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1].region, self.linked))
        self.text, self.tags, self.linked = [], 0, 0

    def end_elements(self, first: int) -> None:
        """End the open elements from place ``first`` on; note how much text clutter with paragraphs held."""
        for element in self.open[first:]:
            self.names[element.tag] -= 1
            if element.number and self.blocks > element.blocks:
                self.clutter[element.number] = self.characters - element.characters
        del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_line()
            if self.names["head"] and tag not in HEAD_TAGS:
                self.end_elements(next(i for i, element in enumerate(self.open) if element.tag == "head"))
            while self.open[-1].tag == "p" or self.open[-1].tag in ENDED_BY.get(tag, ()):
                self.end_elements(len(self.open) - 1)
        self.tags += 1
        self.number += 1
        if tag in VOID:
            return
        around, number, region = self.open[-1], 0, self.open[-1].region
        never = around.never or tag in HIDDEN_TAGS
        if not never and tag not in ("html", "body", "article", "main"):
            marks = (k in ("hidden", "aria-hidden") and v != "false" or k in ("class", "id", "role") and any(map(_names_clutter, (v or "").split())) for k, v in attrs)
            number = self.number if tag in CLUTTER_TAGS or any(marks) else 0
        hidden = around.hidden or never or (number > 0 and number not in self.wrappers)
        if tag in REGIONS:
            self.parents.append(region)
            region = len(self.parents) - 1
            self.articles.append(region if tag in ("article", "main") else self.articles[self.parents[region]])
        self.names[tag] += 1
        self.open.append(_Open(tag, hidden, never, region, number, self.characters, self.blocks))
        self.blocks += tag in ("p", "article", "main", "h1")

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if not self.names[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.end_elements(i)
                break
            if self.open[i].tag in REGIONS and tag not in REGIONS | HIDDEN_TAGS | CLUTTER_TAGS:
                break  # a stray end tag doesn't close the region around it

    def handle_data(self, data: str) -> None:
        size = 0 if self.open[-1].never else len("".join(data.split()))
        self.characters += size
        if not self.open[-1].hidden:
            self.shown += size
            self.text.append(data)
            self.linked += size if self.names["a"] > 0 else 0


def _lines_of(html: str) -> _Lines:
    """A page's lines. Clutter that holds most of the text, while hardly any stands elsewhere, is the page's wrapper."""
    wrappers: frozenset[int] = frozenset()
    while True:
        page = _Lines(wrappers)
        page.feed(html)
        page.close()
        page.end_line()
        page.end_elements(1)
        large = frozenset(n for n, size in page.clutter.items() if 2 * size > page.characters and 10 * page.shown < size)
        if wrappers or not large:
            return page
        wrappers = large


def _kept_regions(page: _Lines, content: set[int]) -> set[int]:
    """The regions of ``content`` and all others in the articles around them, or in the smallest region around them all.

    Without an article, parts of that region that consist of links only are menus and stay out.
    """
    parents = page.parents
    articles = {page.articles[r] for r in content} - {0}
    held, plain = [int(r in content) for r in range(len(parents))], [0] * len(parents)
    for text, _, region, linked in page.lines:
        plain[region] += len(text.replace(" ", "")) - linked
    for r in range(len(parents) - 1, 0, -1):  # a region's number is above that of the one around it
        held[parents[r]] += held[r]
        plain[parents[r]] += plain[r]
    top = max(r for r, n in enumerate(held) if n == len(content))
    kept = set(articles) if articles else {top}
    for r in range(1, len(parents)):
        if parents[r] in kept and (articles or parents[r] != top or held[r] or plain[r] > 0):
            kept.add(r)
    return kept | content


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block; '' if there is none."""
    parser = _lines_of(html or "")
    if not parser.lines:
        return ""
    ratio = np.array([len(text) / (1 + tags) for text, tags, *_ in parser.lines])
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratio, 3), weights / weights.sum(), "valid")
    dense = [line for line, s in zip(parser.lines, smooth) if s >= THRESHOLD * smooth.mean()]
    # Smoothing lifts the last entry of a menu above the text; links alone don't make a region content.
    content = {region for text, _, region, linked in dense if linked < len(text.replace(" ", ""))} or {line[2] for line in dense}
    kept = _kept_regions(parser, content)
    return "\n".join(text for text, _, region, _ in parser.lines if region in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html"):
        texts = [main_text(h) for h in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page (``page_id``, ``url``, ``html``)."""
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page; NULL or empty pages have '', repeated rows repeat, an empty table gives no rows."""
    return extract_pages(read_table(spark, base_dir, "pages"))
