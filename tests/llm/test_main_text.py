import html
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from tensiolake.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header class="top"><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies, lots of them, on every page of this made-up site.</div>
%s
<div id="comments"><p>First! This reader comment is made up and rather long, longer than some of the text.</p></div>
<aside>More to read</aside><form><label>Mail</label></form><footer>&copy; nobody</footer></body></html>"""


def plain(page):
    """Article element without tags, as a check that knows the pages' layout."""
    inner = re.search(r"<article>(.*?)(</article>|$)", page, re.S).group(1)
    inner = re.sub(r"</?(h1|p|br)>", " ", inner)
    return " ".join(html.unescape(re.sub(r"<[^>]*>", "", inner)).split())


def test_whole_articles_of_raw_pages(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    wanted = {r.page_id: plain(r.html) for r in pages.collect()}
    found = main_text.extract_main_text(pages).collect()
    assert {r.page_id: r.text for r in found} == wanted
    assert all(r.n_chars == len(r.text) for r in found)


def test_article_in_plain_boxes():
    body = "<div class='page'><h1>Head&nbsp;line</h1><div><p>One <b>bo</b>ld\n text of some length, and more.<p>Two &amp; three." \
           "<p>Yes.</p></div><div class='ads'>Buy</div></div>"
    assert main_text.main_text(PAGE % body) == "Head line One bold text of some length, and more. Two & three. Yes."
    article = "<article><header><h1>Title</h1></header><section><p>" + "Long text. " * 30 + "</p></section><p>End</p></article>"
    assert main_text.main_text(PAGE % article) == "Title " + "Long text. " * 30 + "End"


def test_long_body_keeps_what_stands_around_it():
    long = "Long text. " * 500
    post = f"<div class='post'><h1><a href='/1'>Title</a></h1><p>Intro</p><div><p>{long}</p><p>{long}</p></div><div>Note</div></div>"
    menu = "<div><ul><li><a href='/'>Home</a> | <a href='/b'>Blog</a></li><li><a href='/c'>Contact</a></li></ul></div>"
    assert main_text.main_text(PAGE % (menu + post)) == f"Title Intro {long}{long}Note"


def test_boxes_around_the_article_are_no_furniture():
    text = "<h1>Title</h1><p>" + "Some text. " * 20 + "</p><section id='related-work'><h2 id='search'>Search</h2><p>Found.</p></section>" \
           "<section id='notices'><p>End.</p></section>"
    wanted = "Title " + "Some text. " * 20 + "Search Found. End."
    for inner in (f"<main>{text}</main>", f"<article>{text}</article>"):
        for box in ("<div class='content-sidebar-wrap'>%s</div>", "<div class='no-sidebar'>%s</div>", "<div class='sidebar'>%s</div>",
                    "<form action='/'><div id='search'>%s</div></form>", "<span class='widget'>%s</span>"):
            assert main_text.main_text(PAGE % (box % inner)) == wanted
    assert main_text.main_text(PAGE % "<form><div class='widget'><p>%s</p></div></form>" % ("Plain. " * 50)) == ("Plain. " * 50).strip()
    related = "<div class='related'><article>" + "Another page. " * 90 + "</article></div>"
    assert main_text.main_text(PAGE % f"<article>{text}</article>{related}") == wanted


COMMENTS = "<div class='%s'><h3>Replies</h3><p>" + "A made-up reader has much to say here. " * 12 + "</p></div>"


def test_a_marked_article_is_all_there_is():
    """Also a short one, followed by long comments and notes under names that no list holds."""
    for tag in ("article", "main"):
        page = f"<div class='xyz'>Sign up for news today and every day.</div><{tag}><h1>Title</h1><p>Short text.</p></{tag}>" + COMMENTS % "talkback"
        assert main_text.main_text(PAGE % page) == "Title Short text."
    inner = "<article><h1>Title</h1><p>Text.</p><div class='comments'><article class='comment'>No.</article></div></article>"
    assert main_text.main_text(PAGE % f"<main>{inner}<div>More</div></main>") == "Title Text."


def test_the_ratio_finds_an_unmarked_article():
    text = "<h1>Title</h1><p>" + "Some text that goes on. " * 30 + "</p><p>End.</p>"
    wanted = "Title " + "Some text that goes on. " * 30 + "End."
    links = "".join(f"<div><a href='/{n}'>Topic {n}</a></div>" for n in range(9))
    for around in (f"<div class='zone1'>{links}</div><div class='text'>%s</div><div class='zone2'>(c) Nobody</div>",
                   "<div class='wrap'><div class='topbar'>Site</div><div><div>%s</div></div><div class='bottom'>(c) Nobody</div></div>"):
        for name in ("post-comments", "user-comments", "comments-box"):
            assert main_text.main_text(PAGE % (around % text + COMMENTS % name)) == wanted


def test_text_at_the_end_stays():
    assert main_text.main_text("<p>2 < 3 <") == "2 < 3 <"
    assert main_text.main_text("<p>text <a hre") == "text"


@pytest.mark.parametrize("part", ["<li>item", "<tr><td>cell<td>cell", "<div>box", "<b>bold", "<p>par", "<dd>x<b>", "<div><article>x", "</i>x<i>"])
def test_unclosed_tags_take_time_in_proportion(part):
    def seconds(size):
        start = time.process_time()
        assert main_text.main_text(part * (size // len(part)))
        return time.process_time() - start

    seconds(20_000)
    assert seconds(400_000) < 20 * max(seconds(50_000), 0.02)  # the square would be 64 times


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (None, "u", "<p>a &lt; b</p>"), (4, "u", "just text é"), (5, "u", "<nav>x</nav>"),
            (6, "u", "<p>" + "word " * 200_000), (6, "u", "<p>x</p"), (7, "u", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = [(r.page_id, r.text) for r in main_text.extract_main_text(pages).collect()]
    assert found == [(1, ""), (2, ""), (3, ""), (None, "a < b"), (4, "just text é"), (5, ""), (6, ("word " * 200_000).strip()),
                     (6, "x"), (7, "deep")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
