"""Main text of small made-up pages."""

import re
from html import unescape

from tessera.llm.inputs import read_table
from tessera.llm.main_text import extract_main_text, fit_main_text_tree, main_text_job

MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
PAGES = {
    None: "",
    "": "",
    "no markup at all <": None,
    f"<html><head><title>No text</title><script>var t='</p>';</script></head><body>{MENU}<div class='ad'>Buy now, buy cheap, buy here.</div>"
    "<article><h1>A &amp; B</h1><p>One  two\n three<br>four &eacute;&#x41;.<p><b>Five <i>six</b></i></p><div class='comments'><p>First!</p></div></article>"
    "<footer>&copy; us</footer>": "A & B\n\nOne two three four éA.\n\nFive six",
    f"{MENU}<article><p>{'long ' * 300_000}</p></article>": ("long " * 300_000).strip(),
    MENU: "",
    "<article><p>Cut off in the mid": "Cut off in the mid",
}


def test_main_text(spark):
    df = spark.createDataFrame([(i, html, 5) for i, html in enumerate(PAGES)] * 2, "page_id bigint, html string, n_chars int")
    got = extract_main_text(df, fit_main_text_tree(spark)).collect()
    assert len(got) == 2 * len(PAGES)
    for row in got:
        want = list(PAGES.values())[row.page_id]
        assert row.n_chars == len(row.text) and (want is None or row.text == want)
    assert extract_main_text(df.limit(0), fit_main_text_tree(spark)).count() == 0


def test_articles_of_whole_pages(spark, sf001):
    html = {r.page_id: r.html for r in read_table(spark, sf001, "pages").collect()}
    got = main_text_job(spark, sf001).collect()
    assert len(got) == len(html)
    for row in got:
        words = re.sub(r"<!--.*?-->|<[^>]*>", " ", html[row.page_id].split("<article>")[1].split("</article>")[0])
        assert row.text.split() == unescape(words).split()
