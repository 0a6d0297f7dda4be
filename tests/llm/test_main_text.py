"""Main text of made-up pages with the furniture that real ones have."""

import pytest

from quarry.llm.main_text import extract_main_text, main_text

LONG = "This is one of the paragraphs that hold the text of the page, and it is long enough to be known as such"
OTHER = "We think that this is the best of all offers in the shop, and you will be happy with it for a long time"

MARKED = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{margin:0}}</style></head><body class="with-sidebar">
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice"><p>{OTHER}</p></div><div class="ad">{OTHER}</div>
<article><header><h1>A &amp; B</h1></header><p>Short.</p><p><b>{LONG}<br>
&nbsp;after   a break<p>1 &lt; 2 <!-- not <p>this</p> --> and <a href="x>y">a link</a></p>
<script>var t = "</p><p>no</p>";</script><aside>{OTHER}</aside><div class="share"><a href="#">Share</a></div><p>End.</p></article>
<section id="comments"><article class="comment"><p>{OTHER}</p></article></section>
<form><label>Name</label><button>Send</button></form><footer>&copy; us</footer>"""

UNMARKED = f"""<div id="top"><a href="/">Home</a> <a href="/b">News</a></div>
<div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><p>End.</p></div>
<div class="sidebarRight"><p>{OTHER}</p></div><div><a href="#">Terms</a></div><div>Copyright</div>"""


@pytest.mark.parametrize("html,text", [
    (MARKED, f"A & B\nShort.\n{LONG} after a break\n1 < 2 and a link\nEnd."),
    (UNMARKED, f"Title\n{LONG}\nShort.\n{LONG}\nEnd."),
    ("", ""),
    (" \n ", ""),
    ("plain text &amp; no markup, 1 < 2", "plain text & no markup, 1 < 2"),
    ("<nav>Menu</nav><footer>End</footer>", ""),
    ("<p>Only a few words</p>", "Only a few words"),
    ("<form id=page><div class='ads layout'><main><p>Inside</p></main></div></form>", "Inside"),
    ("<article><p>cut in a ref&am", "cut in a ref&am"),
    ("<article><p>cut</p><a href='never ends", "cut"),
    ("<p>中文没有空格，也没有停用词。</p>", "中文没有空格，也没有停用词。"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_odd_markup_takes_linear_time():
    for html in ("<div>" * 200_000, "</div>" * 200_000, "<!--" * 200_000, "<p a='" * 200_000, "<script>" * 200_000, "<" * 500_000):
        main_text(html)
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000).count("\n") == 19_999


def test_pages_as_a_table(spark):
    rows = [(1, None, "u", "x"), (2, "", None, "x"), (3, MARKED, "u", None), (3, MARKED, "u", None), (None, "<p>text</p>", "u", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string, doc_id string")
    got = extract_main_text(pages)
    assert got.columns == ["doc_id", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, ""), (2, ""), (3, main_text(MARKED)), (3, main_text(MARKED)), (None, "text")], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
