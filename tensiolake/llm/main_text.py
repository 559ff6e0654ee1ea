"""The main text of web pages: the article without menus, adverts and other page furniture.

The standard library's HTML parser reports a page's tags and text in order. They become a tree of elements and lines, one line
for each block of text. Elements that hold other things by their tag or their class, id or role are left
out, but a mark that only hints at that does not count on a box around the article. Where an ``article`` or ``main`` is marked, its lines
make the text. Elsewhere a line's ratio of text to tags is smoothed over its neighbours with Gaussian weights, and lines above
a threshold count as content. The smallest element that holds nearly all of them is the article's core, and the smallest one around it with a
heading is the article.

All steps take time in proportion to the page, also if tags are never closed.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

#: Elements without end tags.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
NO_TEXT = set("script style noscript template title select textarea iframe object svg canvas datalist".split())
#: Elements whose content is other than the article, and names (class, id or role) that say the same.
OTHER = set("nav footer aside button dialog menu".split())
OTHER_NAMES = set("ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-unit ad-wrapper breadcrumb breadcrumbs comment "
                  "comments comment-list comments-area complementary consent contentinfo cookie cookies cookie-banner cookie-bar cookie-consent "
                  "cookie-notice disqus disqus-thread footer gdpr main-menu main-nav main-navigation menu nav navbar nav-bar nav-menu navigation "
                  "page-footer replies site-footer site-nav site-navigation toolbar".split())
#: The same for elements and names that some pages also give to boxes around the article.
BOXES = set("head header form".split())
BOX_NAMES = set("banner left-sidebar masthead modal newsletter newsletter-signup notice notices paywall popup promo promotion related related-articles "
                "related-posts right-sidebar search search-box search-form share share-buttons sharing sidebar side-bar sidebar-left sidebar-right "
                "site-header social social-links social-share sponsor sponsored subscribe widget".split())
#: Words that say the same as part of a name, outside marked articles and as a hint only.
HINTS = set("ad ads advert adverts bottom breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer footer legal menu nav navbar "
            "newsletter notice notices promo related replies share sharing sidebar social sponsored subscribe topbar".split())
#: Elements whose id names a part of the page; elsewhere it is a link target, often made from a heading.
NAMED = ("div", "ul", "ol", "table", "section")
SEEN, BOX, HIDDEN, SILENT = 0, 1, 2, 3
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr img".split())
#: Elements that a start tag closes if they were left open, and those beyond which it doesn't look.
CLOSES = ({"li": ({"li"}, {"ul", "ol", "menu"})} | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})) | dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))
          | {"tr": ({"tr"}, {"table"})} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})))
ARTICLE = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PAGE = ("", "html", "body")
HELD = 0.9
SPREAD = 1.5
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*$")


class Element(NamedTuple):
    """An element of the tree; those inside have larger numbers."""

    name: str
    parent: int
    mark: int  # what its own tag and names say: SEEN, BOX (a hint), HIDDEN or SILENT (never text)
    block: int  # the innermost element around its text that is no inline element or paragraph
    within: bool  # inside an article
    linked: bool
    heading: bool


class Tree(HTMLParser):
    """Collects a page's elements, and its lines as (number of tags, parts), each part an element and its text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, SEEN, 0, False, False, False)]
        self.open = [0]
        self.names: Counter[str] = Counter()  # of open elements
        self.lines: list[tuple[int, list[tuple[int, str]]]] = []
        self.parts: list[tuple[int, str]] = []
        self.tags = 0

    def end_line(self):
        if self.parts:
            self.lines.append((self.tags, self.parts))
            self.parts = []
        self.tags = 0

    def _leave(self, k: int):
        for number in self.open[k:]:
            self.names[self.elements[number].name] -= 1
        del self.open[k:]

    def _close(self, names: set[str], within) -> None:
        """Leave the innermost open element of ``names``, unless one for which ``within`` holds is met before."""
        if any(map(self.names.get, names)):
            for k in range(len(self.open) - 1, 0, -1):
                name = self.elements[self.open[k]].name
                if name in names:
                    return self._leave(k)
                if within(name):
                    return None
        return None

    def _mark(self, tag, attrs, within: bool) -> int:
        if tag in NO_TEXT:
            return SILENT
        if tag in OTHER:
            return HIDDEN
        if not attrs:
            return BOX if tag in BOXES and not (tag == "header" and within) else SEEN
        given = {k: v.lower().replace("_", "-").split() for k, v in attrs if k in ("class", "id", "role") and v}
        if tag not in NAMED or (within and (tag == "section" or "section" in given.get("class", ()))):
            given.pop("id", None)
        names = {name for some in given.values() for name in some}
        if tag in ("html", "body", "main"):
            return SEEN
        if tag == "article":
            return HIDDEN if {"comment", "comments"} & names else SEEN
        if not OTHER_NAMES.isdisjoint(names) or any(k == "hidden" for k, _ in attrs):
            return HIDDEN
        hinted = not BOX_NAMES.isdisjoint(names) or (not within and any(not HINTS.isdisjoint(name.split("-")) for name in names))
        return BOX if hinted or (tag in BOXES and not (tag == "header" and within)) else SEEN

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            self._close({"p"}, lambda name: name not in INLINE)  # a block ends a paragraph left open
            if tag in CLOSES:
                same, around = CLOSES[tag]
                self._close(same, around.__contains__)
        self.tags += 1
        if tag in VOID:
            return
        number, parent = len(self.elements), self.open[-1]
        above = self.elements[parent]
        self.elements.append(Element(
            tag, parent, self._mark(tag, attrs, above.within), above.block if tag in INLINE or tag == "p" else number, above.within or tag in ARTICLE,
            above.linked or (tag == "a" and any(k == "href" for k, _ in attrs)), above.heading or tag in HEADINGS))
        self.open.append(number)
        self.names[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        self._close({tag}, lambda name: tag in INLINE and name not in INLINE and name != "p")

    def handle_data(self, data):
        self.parts.append((self.open[-1], data))


def _sums(elements: list[Element], own: list[int]) -> list[int]:
    """For each element, the sum of ``own`` over it and all inside."""
    total = list(own)
    for number in range(len(elements) - 1, 0, -1):
        total[elements[number].parent] += total[number]
    return total


def _inside(elements: list[Element], chosen: int) -> list[bool]:
    found = [False] * len(elements)
    for number, element in enumerate(elements):
        found[number] = number == chosen or (number > 0 and found[element.parent])
    return found


def visible(tree: Tree) -> list[bool]:
    """Which elements are no furniture. A marked box is none if it holds ``main``, the page's only articles, or most of the text."""
    elements, own = tree.elements, [0] * len(tree.elements)
    worst = [SEEN] * len(elements)
    for number, element in enumerate(elements):
        worst[number] = max(worst[element.parent], element.mark)
    for _, parts in tree.lines:
        for number, text in parts:
            own[number] += len(text.strip()) if worst[number] < HIDDEN else 0
    held = _sums(elements, own)
    marked = any(e.name in ARTICLE and worst[n] == SEEN for n, e in enumerate(elements))
    kept = {n for n, e in enumerate(elements) if e.mark == BOX and 2 * held[n] > held[0] and (e.within or not marked)}
    walked: set[int] = set()
    for number, element in enumerate(elements):
        if element.name == "main" or (element.name == "article" and not marked and worst[number] == BOX):
            above = element.parent
            while above and above not in walked:
                walked.add(above)
                if elements[above].mark < SILENT:
                    kept.add(above)
                above = elements[above].parent
    seen = [True] * len(elements)
    for number, element in enumerate(elements):
        seen[number] = seen[element.parent] and (element.mark == SEEN or number in kept)
    return seen


def content_lines(texts: list[str], tags: list[int]) -> np.ndarray:
    """Which lines lie in stretches with much text for few tags."""
    ratio = np.array([len(text) / max(1, n) for text, n in zip(texts, tags, strict=True)])
    reach = np.arange(-4, 5)
    weights = np.exp(-(reach / SPREAD) ** 2 / 2)
    near = np.convolve(ratio, weights)[4:-4] / np.convolve(np.ones(len(ratio)), weights)[4:-4]
    return near >= min(near.std(), near.max())


def main_text(html: str) -> str:
    """The text of a page's article; empty if the page has none."""
    tree = Tree()
    tree.feed(UNFINISHED_TAG.sub("", html))
    tree.close()
    tree.end_line()
    elements, seen = tree.elements, visible(tree)
    texts, tags, blocks, headed, menu = [], [], [], [], []
    for n_tags, parts in tree.lines:
        parts = [(number, text) for number, text in parts if seen[number]]
        text = " ".join("".join(text for _, text in parts).split())
        if text:
            texts.append(text)
            tags.append(n_tags)
            blocks.append(elements[parts[0][0]].block)
            headed.append(any(elements[number].heading for number, _ in parts))
            menu.append(not headed[-1] and not any(not elements[number].linked and any(map(str.isalnum, text)) for number, text in parts))
    if not texts:
        return ""

    def lengths(chosen):
        own = [0] * len(elements)
        for block, text, some in zip(blocks, texts, chosen, strict=True):
            own[block] += len(text) if some else 0
        return _sums(elements, own)

    def joined(chosen):
        return " ".join(text for text, some in zip(texts, chosen, strict=True) if some)

    held = lengths([True] * len(texts))
    articles = {name: max((n for n, e in enumerate(elements) if e.name == name and held[n]), key=lambda n: (held[n], -n), default=None) for name in ARTICLE}
    article, main = articles["article"], articles["main"]
    if article is None or (main is not None and 2 * held[article] < held[main]):
        article = main
    if article is not None:
        inside = _inside(elements, article)
        return joined(inside[block] for block in blocks)

    content = content_lines(texts, tags)
    held = lengths(content)
    core = max(n for n, size in enumerate(held) if size >= HELD * held[0])  # numbers grow inward
    own = [0] * len(elements)
    for block, head in zip(blocks, headed, strict=True):
        own[block] += head
    headings = _sums(elements, own)
    while elements[core].name not in PAGE and not headings[core] and elements[elements[core].parent].name not in PAGE:
        core = elements[core].parent
    inside = _inside(elements, core)
    if elements[core].name not in PAGE and headings[core]:
        return joined(inside[block] for block in blocks)
    # nothing but the page holds both heading and text: the ratio alone tells
    return joined((some or head or (inside[block] and elements[core].name not in PAGE)) and not links
                  for some, head, block, links in zip(content, headed, blocks, menu, strict=True))


@pandas_udf(StringType())
def article_text(html: pd.Series) -> pd.Series:
    """Main text of each page; null pages count as empty."""
    return html.fillna("").map(main_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every page.

    ``pages`` needs page_id, url and html; other columns are ignored. A page that is null, empty or
    without article text gets an empty text. Repeated rows give repeated result rows.
    """
    found = pages.select("page_id", "url", article_text("html").alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
