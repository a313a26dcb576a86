"""Main text of labelled pages that training has not seen, and of odd markup."""

from __future__ import annotations

import re
import tracemalloc
from html import unescape

from tracewise.llm.html_text import blocks_of, main_text, page_texts, train_main_text_model
from tracewise.llm.labelled_pages import labelled_page


def test_unseen_pages():
    model, right, total = train_main_text_model(), 0, 0
    for seed in range(10_000, 10_200):
        html, article = labelled_page(seed)
        blocks = blocks_of(html)
        right += sum((b.text in article) == label for b, label in zip(blocks, model.labels(blocks)))
        total += len(blocks)
    assert right > 0.98 * total


def test_blocks():
    html = """<!DOCTYPE html><title>no</title><style>p{}</style><script>var t="</p><p>no</p>";</script>
      <p>a&amp;b &eacute; &#x41;&copy x&nbsp;y<br>z<b> bold <p>next <!-- <p>no</p> --> <i>one</i>
      <ul><li>1<li>2 <a href="x>y">link</a></ul>tail < 3 <P>last &am"""
    assert [b.text for b in blocks_of(html)] == ["a&b é A© x y z bold", "next one", "1", "2 link", "tail < 3", "last &am"]
    assert blocks_of("") == [] and blocks_of("<p>a<script>b") == blocks_of("<p>a<!-- b") == blocks_of("<p>a<div cl")


def test_head_without_an_end():
    html = "<head><title>no</title><body><article><header><h1>River rises</h1></header><p>It rose.</article>"
    assert [b.text for b in blocks_of(html)] == ["River rises", "It rose."]


def test_all_names_of_an_element_count():
    block, = blocks_of(f"<div class='{'flex wide ' * 40}' id=comments>First!</div>")
    assert block.element.marks == ("in:div", "named:flex", "named:wide", "named:comments")


def test_layouts_by_hand():
    prose = "The river rose again this morning, and the old bridge was closed to all traffic until noon."
    html = f"""<body><div class="cookie-notice">We use cookies.</div><header><a href=/>Home</a></header>
      <nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav>
      <main><h1>River rises</h1><p>{prose}</p><div class="ad">Buy boats now.</div><p>{prose} More rain is expected.</p></main>
      <aside><h3>Related</h3><a href=/c>Older floods</a></aside>
      <section id="comments"><p>First! What a mess.</p></section><form><input><button>Send</button></form>
      <footer>&copy; 2020 The Paper</footer>"""
    assert train_main_text_model().main_text(html) == f"River rises\n{prose}\n{prose} More rain is expected."


def test_names_of_outer_elements_do_not_hide_the_article():
    prose = "<p>The river rose again this morning, and the old bridge was closed to all traffic until noon.</p>"
    for html in (f'<body class="with-sidebar comments-open"><article>{prose}</article></body>',
                 f'<body><div class="site has-header has-footer"><div class="content">{prose}</div></div></body>'):
        assert train_main_text_model().main_text(html) == prose[3:-4]


def test_nested_elements_take_memory_in_proportion():
    peaks = []
    for depth in (25_000, 100_000):
        tracemalloc.start()
        assert len(blocks_of("<div>x" * depth)) == depth
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 5 * peaks[0]
    assert isinstance(train_main_text_model().main_text("<div>x" * 100_000), str)


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "<nav>a</nav>", "x"), (None, "<p>" * 50_000, "x"),
                                   (4, "<article><p>" + "word. " * 300_000, "x")], "page_id int, html string, text string")
    got = pages.select("page_id", main_text(spark, "html").alias("t")).collect()
    assert sorted(len(r.t) for r in got) == [0, 0, 0, 0, 1_799_999]
    assert pages.limit(0).select(main_text(spark, "html")).count() == 0


def test_whole_table(spark, tables):
    """In the bundled pages, the article is what stands in its element."""
    html = {r.page_id: r.html for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    for r in page_texts(spark, tables).collect():
        inside = re.search("<article>(.*)</article>", html[r.page_id], re.S)[1].replace("<br>", " ")
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", inside)]
        assert r.text == "\n".join(filter(None, blocks)) and r.n_chars == len(r.text)
