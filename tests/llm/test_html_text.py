"""The article of a made-up web page, without what surrounds it."""

import time

import pytest
from pyspark.sql import functions as F

from climetric.llm import html_text

SENTENCE = "The lake froze early, the snow came late, and the people of the valley waited &amp; watched"
PAGE = f"""<html><head><title>T</title><style>p {{ color: red }}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News, sport, weather</a></li></ul></nav>
<div id="main"><h1>A   cold
winter</h1><p>{SENTENCE} one.</p><p>{SENTENCE} <b>two</b>.</p><script>var a = "<p>no</p>";</script><p>{SENTENCE} three&#33;</p></div>
<div class="sidebar"><p><a href="/c">More stories, more links, more pages</a></p></div>
<footer><p>Imprint, contact, terms</p></footer></body></html>"""


def test_the_article_is_kept_and_the_rest_goes(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav><a>Home</a></nav>")], "page_id long, html string")
    found = dict(pages.select("page_id", html_text.extracted_text(F.col("html"))).collect())
    said = SENTENCE.replace("&amp;", "&")
    assert found[1].split("\n") == ["A cold winter", f"{said} one.", f"{said} two.", f"{said} three!"]
    assert found[2] == found[3] == found[4] == ""


def paragraphs(name: str, count: int) -> str:
    return "".join(f"<p>{SENTENCE} {name} {i}.</p>" for i in range(count))


@pytest.mark.parametrize(
    "page",
    [
        "<article><section><div>{a}</div></section><section><div>{b}</div></section><section><p>{end}</p></section></article>",
        "<article><section>{a}{b}</section><section><h2>End</h2><p>{end}</p></section></article>",
        "<div><div><div>{a}</div></div><ul><li><a href='/'>Elsewhere</a></li></ul><div><div>{b}</div></div><div><p>{end}</p></div></div>",
        "<section>{a}{b}</section><section><p>{end}</p></section>",
    ],
)
def test_all_parts_of_an_article_are_kept(page):
    html = page.format(a=paragraphs("first", 10), b=paragraphs("second", 8), end="So it ended.")
    found = html_text.main_text(f"<nav><a href='/'>Home</a></nav>{html}<footer>Imprint</footer>").split("\n")
    assert [sum(name in line for line in found) for name in ("first", "second", "So it ended.")] == [10, 8, 1]
    assert not {"Home", "Elsewhere", "Imprint"} & set(found)


FRAME = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>{page}<footer><p>Imprint and terms</p></footer>"
COMMENTS = "<div class='comments'><h3>Replies</h3><article>" + "<p>A reader thinks that this is wrong, and says so at length.</p>" * 20 + "</article></div>"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='wrapper has-sidebar'><article>{a}</article><div class='sidebar'><p>More stories, more pages</p></div></div>",
        "<article class='with-comments'>{a}</article>" + COMMENTS,
        "<article class='comments-open'>{a}<section id='comments'><p>A reader thinks that this is wrong, and says so.</p></section></article>",
        "<div class='page modal-open'><article>{a}</article></div>",
        "<form action='/'><article>{a}</article><input name='state'></form>",
        "<form action='/'><div>{a}</div><p class='notice'>We use cookies, and more of them</p></form>",
        "<div class='sidebar-layout'><div>{a}</div></div>",
        "<div>{a}</div><div id='comment-list'>" + "<p>A reader thinks that this is wrong, and says so at length.</p>" * 8 + "</div>",
        "<header><h1>Never closed</h1><main>{a}</main>",
        "<div><div>{a}</div></div>",
    ],
)
def test_names_on_frames_do_not_hide_the_article(page):
    text = html_text.main_text(FRAME.format(page=page.format(a=paragraphs("first", 8)))).split("\n")
    assert sum("first" in line for line in text) == 8
    assert not [line for line in text if "reader" in line or "More" in line or "cookies" in line or "Imprint" in line]


def test_a_paragraph_goes_only_if_it_is_named_an_aside():
    html = f"<article>{paragraphs('first', 3)}<p class='notice-period'>Three months from the end.</p><p class='notice'>Log in to read on, please.</p></article>"
    text = html_text.main_text(html)
    assert "Three months" in text and "Log in" not in text


@pytest.mark.parametrize("tag", ["div", "b", "div class=menu", "p", "li"])
def test_deep_pages_take_time_in_proportion(tag):
    html = "".join(f"<{tag}>{SENTENCE} number {i}.</i>" for i in range(20_000))
    start = time.process_time()
    text = html_text.main_text(html)
    assert time.process_time() - start < 20
    assert "number 0." in text and ("number 19999." in text or "menu" in tag)


def test_an_article_can_lie_around_its_best_part():
    html = f"<div>{paragraphs('outer', 5)}<div>{paragraphs('inner', 6)}</div></div><div><p>Write to us, or call us.</p></div>"
    text = html_text.main_text(html)
    assert text.count("outer") == 5 and text.count("inner") == 6
