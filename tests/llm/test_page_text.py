import html
import re

from pyspark.sql import functions as F

from pvcohort.llm.page_text import extracted_text, learn_tag_costs, main_text, page_texts
from pvcohort.sources.tables import read_table


def marked_article(page):
    """Lines of the element that these pages name article, taken by simple patterns."""
    inner = re.search(r"<article>(.*?)</article>", page, re.S)[1]
    lines = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", x)).split()) for x in re.split(r"</?(?:p|h1|li|ul|div)\b[^>]*>", inner.replace("<br>", " ")))
    return "\n".join(x for x in lines if x)


def test_texts_of_all_pages(spark, sf01):
    pages = {r.page_id: r.html for r in read_table(spark, sf01, "pages").collect()}
    got = {r.page_id: r for r in page_texts(spark, sf01).collect()}
    assert len(got) == len(pages)
    wrong = [i for i, p in pages.items() if got[i].text != marked_article(p)]
    assert not wrong, (len(wrong), pages[wrong[0]][:3000], got[wrong[0]].text[:1500])
    assert all(r.n_chars == len(r.text) for r in got.values())


# A page made up for the test.
PAGE = """<html><head><title>No</title></head><body><header><a href=/>Site name</a> slogan of the site</header>
<ul class="main-menu"><li><a href=/a>One</a><li><a href=/b>Two</a></ul>
<div id="cookieNotice">We use cookies to make this site better for you and for us.</div>
<div class=content><h2>The  title</h2><p>First &amp; longest paragraph of the text, with a <a href="x">link</a> and <b>bold</b>ness.
<p title="a > b">Second paragraph,<br>which goes on.</p><div class="ad-box"><div>Buy this now</div> and that</div>
<script>var s = "<p>not text</p>";</script><ul><li>An item of a list in the text</li></ul><p>The end.</p></div>
<form><input name=q> Search for it</form><section class="comments"><p>I do not agree with any of this, says a reader.</p></section>
<aside>More to read on other pages</aside><footer>All rights reserved"""


def test_page_without_a_marked_article(spark, sf01):
    costs = learn_tag_costs(read_table(spark, sf01, "pages"))
    for c in (costs, {}):
        assert main_text(PAGE, c) == ("The title\nFirst & longest paragraph of the text, with a link and boldness.\n"
                                      "Second paragraph, which goes on.\nAn item of a list in the text\nThe end.")


def test_names_that_tell_what_stands_beside_the_text():
    body = "<p>" + "Many words of the main text. " * 20 + "</p>"
    for name in ("content has-sidebar", "with-comments", "sidebar-right", "page sidebar"):
        page = f"<body><div class=menu>One Two</div><div class='{name}'>{body}<div class=sidebar>More to read</div></div>"
        assert main_text(page, {}) == ("Many words of the main text. " * 20).strip(), name
    for name in ("related-work", "search-results"):
        page = f"<article>{body}<section class={name}><p>Others found this.</p></section><div class=related-posts>More</div></article>"
        assert main_text(page, {}).endswith("\nOthers found this."), name


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "just words"), (4, "<nav>Menu</nav>"), (5, "<p" * 2000), (6, "a < b and \"c\" > d"),
            (7, "<div class='x>" + "<p>word</p>" * 20_000), (8, "<article><p>Hi")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", extracted_text(F.col("html"), learn_tag_costs(pages)).alias("text")).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 6, 8)] == ["", "", "just words", "", 'a < b and "c" > d', "Hi"]
    assert got[7].count("word") == 20_000
    assert learn_tag_costs(pages.limit(0)) == {}


def test_tag_costs_do_not_depend_on_pages_without_a_marked_article(spark):
    marked = spark.range(40).selectExpr("concat('<div>Menu</div><article><p>Text ', id, '</article>') AS html")
    others = spark.range(4000).selectExpr("concat('<p>Text ', id) AS html")
    assert learn_tag_costs(marked.unionByName(others), sample=40) == learn_tag_costs(marked, sample=40)


def test_self_closing_and_folded_elements():
    page = "<article><p>One <svg class='i'/>two.</p><svg viewBox='0'><path/><text>icon</text></svg><details><summary>More</summary>Words here</details><p>End</p></article>"
    assert main_text(page, {}) == "One two.\nMore\nWords here\nEnd"
