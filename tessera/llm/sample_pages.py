"""A small table of labelled text blocks from pages made by rule, to train the search for main text.

Each layout is a page in which ``T9-40`` stands for 9 to 40 words of the article and ``O1-3`` for 1 to 3 words of anything
else. The layouts range from pages that mark their parts to ones whose markup tells nothing.
"""

from __future__ import annotations

import random
import re

from tessera.llm.page_blocks import Block, page_blocks

_LINKS = "<ul>" + "<li><a href='#'>O1-3</a></li>" * 5 + "</ul>"
_TEXT = "<h1>T3-15</h1><p>T8-90</p><p>T2-120</p><p>T1-40</p><p>T20-150</p><h2>T1-7</h2><p>T10-90</p><p>T15-60 <a href='#'>T1-4</a> T1-30</p><p>T1-90</p>"
_LIST = "<ul><li>T3-20</li><li>T3-25</li><li>T2-9</li></ul>"
_OUTRO = "<p>O3-9</p><p><a href='#'>O1-2</a> | <a href='#'>O1-3</a></p>"
LAYOUTS = (
    f"<nav>{_LINKS}</nav><div class='ad'>O3-30</div><article>{_TEXT}</article><footer>O3-20</footer>",
    f"<header><p>O2-12</p>{_LINKS}</header><main>{_TEXT}{_LIST}</main><aside><p>O10-60</p>{_LINKS}</aside><footer>{_OUTRO}</footer>",
    f"<div id='menu'>{_LINKS}</div><div>{_TEXT}</div><div class='comments'><p>O5-60</p><p>O2-90</p></div><div id='footer'>{_OUTRO}</div>",
    f"<article><header>{_TEXT}</header><div class='share'>O2-4</div><p>T20-80</p>{_LIST}<div class='related'>{_LINKS}</div></article>{_OUTRO}",
    f"<div>{_LINKS}</div><div>O2-5</div><div>{_TEXT}</div><div>{_LINKS}</div><div>{_OUTRO}</div>",
    f"<table><tr><td>{_LINKS}</td><td>{_TEXT}{_LIST}<p>T9-60</p></td></tr><tr><td>O3-8</td></tr></table>",
    f"<div class='cookie-notice'><p>O12-50</p></div>{_LINKS}{_TEXT}<form><p>O2-20</p></form>{_LINKS}",
    f"<nav>{_LINKS}</nav><article>T1-30</article><footer>O2-9</footer>",
    "<article><p>T1-60</p></article>",
)


def labelled_pages(copies: int = 40, seed: int = 7) -> list[list[tuple[Block, bool]]]:
    """Pages as lists of (block, whether it is main text): every layout ``copies`` times, with other lengths each time."""
    dice = random.Random(seed)

    def words(found: re.Match) -> str:
        word = "text" if found[1] == "T" else "other"
        return " ".join([word] * dice.randint(int(found[2]), int(found[3])))

    pages = [page_blocks(re.sub(r"\b([TO])(\d+)-(\d+)\b", words, layout)) for _ in range(copies) for layout in LAYOUTS]
    return [[(block, block.text.startswith("text")) for block in page] for page in pages]
