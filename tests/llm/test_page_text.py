"""Main text of made-up pages, written out by hand."""

from pyspark.sql import functions as F

from tatami.llm.page_text import extract_text, learn_scores, main_text

WORDS = "The council met on Monday and agreed, after long talks, to repair the old bridge by spring."
PAGE = f"""<!DOCTYPE html><html><head><title>Bridge</title><style>p{{margin:0}}</style><script>var t="</p><p>not text";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News and much more</a></li></ul></nav><!-- <p>{WORDS}</p> -->
<div class="ad">Buy now</div><article><h1>Bridge &amp;  road</h1><p><b>{WORDS}<br><p>{WORDS} <i>Costs</i>:
 &euro;5&nbsp;m</p><div class="share-box">Share this</div><ul><li>one<li>two</ul><p>End.</p></article>
<section id="comments"><p>{WORDS}</p><p>{WORDS}</p></section><footer>&copy; us &middot; {WORDS}</footer></body></html>"""
TEXT = f"Bridge & road\n{WORDS}\n{WORDS} Costs: €5 m\none\ntwo\nEnd."


def test_article_without_the_rest():
    scores = learn_scores([PAGE, None, "", "<p>no article"])
    assert scores[0] > 0 > scores[1] and main_text(PAGE, scores) == TEXT


def test_page_without_article_element():
    page = PAGE.replace("<article>", "<div id=main-text>").replace("</article>", "</div>")
    assert main_text(page, learn_scores([PAGE])) == TEXT and main_text(page, learn_scores([])) == TEXT


def test_whole_article_around_the_best_run():
    aside = f"<aside>{'<p>Read this too</p>' * 40}</aside>"
    parts = f"<h1>Short headline</h1><div class=content><section><p>{WORDS}</p></section>{aside}<section><p>{WORDS * 3}</p></section></div>"
    menu = "<div><ul>" + "<li><a href=/x>One more page</a></li>" * 20 + "</ul></div>"
    want = f"Short headline\n{WORDS}\n{WORDS * 3}"
    for name in ("article", "main"):
        assert main_text(f"<body>{menu}<{name}>{parts}</{name}></body>", (1.0, -3.0)) == want
    plain = f"<h1>Short headline</h1><div class=content><p>{WORDS}</p><p>{WORDS * 3}</p></div>"
    assert main_text(f"<body>{menu}<div>{plain}</div></body>", (1.0, -3.0)) == want


def test_class_names_about_the_layout_leave_nothing_out():
    for names in ("single no-sidebar", "page has-sidebar", "post ad-free", "menu sidebar"):
        assert main_text(PAGE.replace("<body", f"<body class='{names}'", 1), (1.0, -3.0)) == TEXT
    for names, kept in (("wide with-sidebar", True), ("left-sidebar", False)):
        assert (WORDS in main_text(f"<div class='{names}'><p>{WORDS}</p></div>", (1.0, -3.0))) == kept


def test_line_breaks_part_words_and_ties_go_to_the_first_run():
    assert main_text(f"<article><p>x<br>y<br/>{WORDS}</p></article>", (1.0, -3.0)) == f"x y {WORDS}"
    tied = f"<section><p>first {WORDS}</p></section>{'<nav></nav>' * 200}<section><p>other {WORDS}</p></section>"
    assert main_text(tied, (1.0, -3.0)).startswith("first")


def test_odd_pages(spark):
    odd = {1: None, 2: "", 3: "just words", 4: "<p>", 5: "<div><p>a &lt;b&gt; c", 6: "<nav>menu only</nav>", 7: "a < b and <b>c</b>", 8: PAGE,
           9: "<p>" + WORDS * 2000}
    pages = spark.createDataFrame([(i, f"u{i}", x) for i, x in odd.items()], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages.withColumn("text", F.lit(1))).collect()}
    assert got == {1: "", 2: "", 3: "just words", 4: "", 5: "a <b> c", 6: "", 7: "a < b and c", 8: TEXT, 9: WORDS * 2000}
    assert extract_text(pages.limit(0)).count() == 0
