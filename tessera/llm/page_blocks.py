"""Cut a page's HTML into flat blocks of text, with what the markup says about each."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that start a block of their own; all others run on within the text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN_ELEMENTS = frozenset("applet audio button canvas datalist iframe math noscript object option script select style svg template textarea title video".split())
#: Elements and names (of classes, ids and roles) for what stands around an article.
SIDE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related reply respond share sharing sidebar signup social sponsored subscribe toolbar widget".split()
)
MAIN_ELEMENTS = frozenset(("article", "main"))
#: An element of these holds the page or the article itself, so its names say nothing about a part of it.
WHOLE_ELEMENTS = MAIN_ELEMENTS | {"body", "html"}


class Block(NamedTuple):
    """A block's text, its words, those of them in links, and whether it stands in an article or beside one."""

    text: str
    words: int
    linked: int
    in_main: bool
    beside: bool


class _Open(NamedTuple):
    tag: str
    hidden: bool = False
    linked: bool = False
    in_main: bool = False
    beside: bool = False


class _Splitter(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[_Open] = [_Open("")]
        self.count: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_ELEMENTS:
            self.end_block()
            if self.open[-1].tag == "p":  # a paragraph ends where the next block starts
                self.close_element("p")
        if tag in EMPTY_ELEMENTS:
            self.parts.append(" " if tag == "br" else "")
        elif tag in BLOCK_ELEMENTS or tag in HIDDEN_ELEMENTS or tag == "a":
            if tag in ("a", "li", "option") and self.open[-1].tag == tag:
                self.close_element(tag)
            up = self.open[-1]
            beside = tag in SIDE_ELEMENTS or tag == "header" and not up.in_main or tag not in WHOLE_ELEMENTS and _names_a_side(attrs)
            self.open.append(_Open(tag, up.hidden or tag in HIDDEN_ELEMENTS, up.linked or tag == "a", up.in_main or tag in MAIN_ELEMENTS, up.beside or beside))
            self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCK_ELEMENTS:
            self.end_block()
        if self.count[tag]:
            self.close_element(tag)

    def handle_data(self, data):
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.open[-1].linked:
                self.linked += _size(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def close_element(self, tag):
        """Close the innermost open element ``tag`` and all that was left open in it."""
        while (done := self.open.pop().tag) != tag:
            self.count[done] -= 1
        self.count[tag] -= 1

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            words, here = _size(text), self.open[-1]
            self.blocks.append(Block(text, words, min(self.linked, words), here.in_main, here.beside))
        self.parts, self.linked = [], 0


def _size(text: str) -> int:
    """Words, or an eighth of the signs for scripts that put no spaces between words."""
    return max(len(text.split()), len(text) // 8)


def _names_a_side(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            for word in value.lower().split():
                parts = re.split(r"[-_]+", word)
                if not SIDE_NAMES.isdisjoint(parts) and parts[0] not in ("has", "no", "with"):
                    return True
    return False


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order: character references decoded, each run of white space one space, ends trimmed.

    Scripts, styles, form fields, comments and the title in the page's head are not text. A line break within a block is
    white space. Markup may be broken or end anywhere; null and empty pages have no blocks.
    """
    splitter = _Splitter()
    splitter.feed(html or "")
    splitter.close()
    splitter.end_block()
    return splitter.blocks
