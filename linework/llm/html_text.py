"""Main text of web pages by a consensus on where each host keeps its articles.

Every page proposes the container that looks most like an article: much text, few links. Containers are
named by their path of container tags and classes with digits left out, and the pages of a host vote
for a path. A second pass takes the text from the winning path, or from the page's own best
container where the page lacks that path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from linework.llm.tables import broadcast_if_small, read_table, save, slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page.
UNREAD = frozenset("script style noscript template title select textarea iframe svg canvas object audio video".split())
# Elements that lie around an article, unless they hold it.
DROPPED = frozenset("head nav header footer aside form button dialog menu".split())
# Classes, ids and roles that mark such parts. Only whole names count: a "content-sidebar-wrap" is no sidebar.
# Parts with these names, and forms, also serve as wrappers of the whole page.
WRAPPER_NAMES = frozenset(
    "form search login sidebar widget hidden header masthead banner social related recommended promo promotion notice alert "
    "popup modal signup subscribe newsletter share sharing complementary".split()
)
DROPPED_NAMES = WRAPPER_NAMES | frozenset(
    "ad ads advert adverts advertisement advertising ad-container ad-slot ad-wrapper sponsor sponsored nav navbar navigation "
    "main-navigation site-navigation menu nav-menu breadcrumb breadcrumbs aside widget-area footer site-footer site-header comment "
    "comments comment-list comment-respond comments-area comments-section disqus disqus_thread reply replies cookie cookies "
    "cookie-banner cookie-bar cookie-consent cookie-notice consent gdpr related-articles related-posts share-buttons "
    "social-links social-share newsletter-signup pagination pager contentinfo".split()
)
# Words that mark such a part wherever they stand in a name, as in "user-comments", unless another says that the
# part only wraps it or has room for it.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments disqus replies sidebar nav navbar "
    "navigation menu breadcrumb breadcrumbs cookie cookies gdpr consent newsletter signup related recommended share sharing social".split()
)
WRAPPER_WORDS = frozenset("has with no without wrap wrapper layout main page content article post entry body".split())
NAME_PARTS = re.compile(r"[-_]+")
# Elements whose id names a part of the page; elsewhere, as on headings and sections, it names a topic.
NAMED_BY_ID = frozenset("div ul ol table td".split())
CONTAINERS = frozenset("body main article section div td".split())
BLOCKS = CONTAINERS | frozenset(
    "html p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre figure figcaption "
    "address details summary fieldset hr center".split()
)
# An opening tag that ends an open element of these kinds.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
# An article element counts as much as this many times its text elsewhere.
ARTICLE_WEIGHT = 3.0
WHITE_SPACE = re.compile(r"\s+")
DIGITS = re.compile(r"\d+")


@dataclass(eq=False)
class Element:
    """An element, the blocks that lie inside, and how many letters these have."""

    tag: str
    # The containers around the element and itself, with their classes, as one hash of fixed length.
    path: str
    depth: int
    unread: bool = False
    first: int = 0
    end: int = 0
    letters: int = 0
    linked: int = 0
    # The innermost marked part around the element, or the element itself if it is one.
    part: Part | None = None


@dataclass(eq=False)
class Part(Element):
    """An element marked as lying around the article."""

    outer: Part | None = None
    wrapper: bool = False
    holds_main: bool = False
    dropped: bool = True


@dataclass
class Page:
    """The text blocks of a page and the containers they lie in."""

    blocks: list[str] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)


@lru_cache(100_000)
def _is_dropped(name: str) -> bool:
    """Whether a class, id or role marks a part that lies around an article."""
    words = NAME_PARTS.split(name)
    return name in DROPPED_NAMES or (len(words) > 1 and not DROPPED_WORDS.isdisjoint(words) and WRAPPER_WORDS.isdisjoint(words))


def _around(part: Part | None) -> Iterator[Part]:
    """``part`` and the marked parts it lies in."""
    while part:
        yield part
        part = part.outer


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open: list[Element] = []
        self._containers: list[Element] = []
        self._parts: list[Part] = []
        self._text: list[str] = []
        self._letters = self._linked = self._links = 0
        self._open_tags: Counter[str] = Counter()
        # Each block with its letters, those in links, and the marked part it lies in.
        self._blocks: list[tuple[str, int, int, Part | None]] = []

    def _end_block(self) -> None:
        text = WHITE_SPACE.sub(" ", "".join(self._text)).strip()
        self._text.clear()
        if text:
            self._blocks.append((text, self._letters, self._linked, self._open[-1].part if self._open else None))
        self._letters = self._linked = 0

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in BLOCKS or element.tag in UNREAD or element.part is element:
                self._end_block()
            element.end = len(self._blocks)
            self._links -= element.tag == "a"
            self._open_tags[element.tag] -= 1
            self._open.pop()

    def _close_implied(self, tag: str) -> None:
        kinds = CLOSES.get(tag) or ({"p"} if tag in BLOCKS else None)
        if kinds:
            for depth in range(len(self._open) - 1, -1, -1):
                open_tag = self._open[depth].tag
                if open_tag in kinds:
                    self._close(depth)
                    return
                if open_tag in CONTAINERS or open_tag in ("ul", "ol", "dl", "table") or open_tag in DROPPED or open_tag in UNREAD:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        if tag in VOID:
            self._text.append(" ")
            if tag == "hr":
                self._end_block()
            return
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        classes = named.get("class", "").split()
        roles = named.get("role", "").split()
        names = {*classes, *roles}
        if tag in NAMED_BY_ID and "section" not in classes:
            names.add(named.get("id", "").strip())
        is_main = tag == "main" or "main" in roles
        marks = frozenset() if is_main or tag in ("html", "body", "article") else {n for n in names if _is_dropped(n)}
        marked = tag in DROPPED or "hidden" in named or bool(marks)
        if tag in BLOCKS or tag in UNREAD or marked:
            self._end_block()
        above = self._open[-1] if self._open else Element("", "", 0)
        path, depth = above.path, above.depth
        if tag in CONTAINERS:
            path = xxh3_64_hexdigest(f"{path}>{DIGITS.sub('', '.'.join([tag, *sorted(classes)]))}")
            depth += 1
        place = (tag, path, depth, above.unread or tag in UNREAD, len(self._blocks))
        if marked:
            wrapper = (tag == "form" or tag not in DROPPED) and marks <= WRAPPER_NAMES
            element = Part(*place, outer=above.part, wrapper=wrapper)
            element.part = element
            self._parts.append(element)
        else:
            element = Element(*place, part=above.part)
            if is_main:
                for part in _around(above.part):
                    part.holds_main = True
        self._open.append(element)
        self._open_tags[tag] += 1
        self._links += tag == "a"
        if tag in CONTAINERS and not element.unread:
            self._containers.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth].tag == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].unread):
            self._text.append(data)
            letters = len(data.strip())
            self._letters += letters
            self._linked += letters * (self._links > 0)

    def _count(self, elements: Iterable[Element]) -> tuple[int, int]:
        """Sets the letters of ``elements`` from the blocks that are not dropped; returns the page's."""
        letters, linked = [0], [0]
        for _, n, in_links, part in self._blocks:
            kept = not (part and part.dropped)
            letters.append(letters[-1] + n * kept)
            linked.append(linked[-1] + in_links * kept)
        for element in elements:
            element.letters = letters[element.end] - letters[element.first]
            element.linked = linked[element.end] - linked[element.first]
        return letters[-1], linked[-1]

    def _drop_parts(self) -> None:
        """Drops the marked parts, but none that holds the page's main element, its article or most of its text.

        Menus, footers, discussions and notices often outgrow a short article, so these
        hold the page's text only if next to nothing lies outside.
        """
        for part in self._parts:
            part.dropped = False
        letters, linked = self._count([*self._parts, *self._containers])
        articles = [c for c in self._containers if c.tag == "article" and c.letters and c.part is not c]
        for part in self._parts:
            if part.tag == "form":
                most = 2 * part.letters > letters
            else:
                most = part.letters - part.linked > (0.5 if part.wrapper else 0.9) * (letters - linked)
            part.dropped = not (part.holds_main or most) or bool(part.outer and part.outer.dropped)
        if articles and all(a.part and a.part.dropped for a in articles):
            largest = max(articles, key=lambda a: a.letters)
            size = largest.letters
            around = [p for p in _around(largest.part) if p.dropped]
            if all(p.wrapper for p in around) and ARTICLE_WEIGHT * size >= self._count([])[0]:
                for part in around:
                    part.dropped = False

    def finish(self) -> Page:
        self.close()
        self._end_block()
        self._close(0)
        if self._parts:
            self._drop_parts()
        containers = [c for c in self._containers if not (c.part and c.part.dropped)]
        self._count(containers)
        place = [0]
        for *_, part in self._blocks:
            place.append(place[-1] + (not (part and part.dropped)))
        for container in containers:
            container.first, container.end = place[container.first], place[container.end]
        return Page([text for text, *_, part in self._blocks if not (part and part.dropped)], containers)


def read_page(source: str | None) -> Page:
    """The blocks and containers of a page; a null page has none."""
    reader = _Reader()
    reader.feed(source or "")
    return reader.finish()


def _weight(container: Element) -> float:
    return {"article": ARTICLE_WEIGHT, "main": 2.0, "body": 0.5}.get(container.tag, 1.0)


def score(container: Element) -> float:
    """The container's letters, those in links at half their number, weighted by how it is tagged."""
    return _weight(container) * (container.letters - container.linked / 2)


def prose_score(container: Element) -> float:
    """As :func:`score`, but links count against the container, so that lists of links around an article lower it."""
    return _weight(container) * (container.letters - 2 * container.linked)


def best_container(page: Page) -> Element | None:
    """The container that most likely is the article; None if no container has letters.

    That is the one with the best prose score, unless it is a minor part of the container with
    the best score: then the article itself consists of links to a large part, as glossaries
    and reference lists do. Of equals the innermost wins.
    """
    filled = [c for c in page.containers if c.letters]
    if not filled:
        return None
    prose = max(filled, key=lambda c: (prose_score(c), c.depth))
    whole = max(filled, key=lambda c: (score(c), c.depth))
    within_article = whole.tag == "article" and whole.first <= prose.first and prose.end <= whole.end
    minor = 2 * (prose.letters - prose.linked) <= whole.letters - whole.linked or 5 * score(prose) < score(whole)
    return whole if within_article or minor else prose


def main_text(page: Page, path: str | None) -> str:
    """The blocks inside the containers at ``path``, one on each line.

    Where these hold less than half of the letters of the page's own best container, the page is laid
    out in another way, and that container is taken instead. A page without text in containers is taken whole.
    """
    best = best_container(page)
    if best is None:
        return "\n".join(page.blocks)
    chosen = [c for c in page.containers if c.path == path and c.letters]
    if 2 * sum(c.letters for c in chosen) < best.letters:
        chosen = [best]
    lines, reached = [], 0
    for container in chosen:
        lines += page.blocks[max(container.first, reached) : container.end]
        reached = max(reached, container.end)
    return "\n".join(lines)


def host_of(url: str) -> Column:
    """The host in a URL, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the path that most pages of the host propose, of equals the first."""

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            best = [best_container(read_page(p)) for p in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "path": [b.path if b else None for b in best]})

    proposals = pages.select(host_of("url").alias("host"), "html").mapInPandas(propose, "host STRING, path STRING")
    votes = proposals.where("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("votes"))
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), F.col("path"))).alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every row of ``pages``.

    Text blocks are joined by line feeds; white space inside a block is one space. Null and
    empty pages have empty text. Pages without a host in their URL vote together.
    """
    paths = broadcast_if_small(save(vote_on_paths(pages), "host-paths"), 100_000)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            texts = [main_text(read_page(p), path) for p, path in zip(batch["html"], batch["path"])]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    joined = pages.select("page_id", "url", "html", host_of("url").alias("host")).join(paths, "host", "left")
    page_id = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "path").mapInPandas(
        extract, f"page_id {page_id}, url STRING, text STRING, n_chars BIGINT"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`extract_text` of the pages table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
