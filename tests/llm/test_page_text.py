"""Main text of made-up pages: known parts, malformed markup and boilerplate that only statistics show."""

from __future__ import annotations

import math
import random
from collections import Counter

from tokenscope.llm.page_blocks import page_blocks
from tokenscope.llm.page_text import _PAGE_TYPE, LEAST_IMPORTANCE, extract_main_text, page_summary, unimportant_nodes


def texts(page):
    return [b.text for b in page_blocks(page)]


def test_known_parts_go_and_articles_stay():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
    <script>var x = "</p><p>no";</script><nav><ul><li><a href="/">Menu</a></ul></nav><div class='cookie-notice'><p>Cookies</div><!-- <p>no</p> -->
    <article><header><h1>A &amp; B&nbsp;</h1></header><p>One <b>bo</b>ld<br>line &lt;b&gt;<p>Two\n\t words</article>
    <form><p>Mail</form><section id="userComments"><p>Reader</section><footer>&copy;</footer></body></html>"""
    assert texts(page) == ["A & B", "One bold line <b>", "Two words"]


def test_frames_around_an_article_stay():
    article = "<article><h1>T</h1><p>Text</p><div class=share>Share</div></article>"
    for frame in ("<div class='layout has-sidebar'>{}</div>", "<form id=aspnetForm>{}</form>", "<div class=right-sidebar><div id=search-page>{}</div></div>"):
        assert texts(frame.format(f"<div class=cookie-bar>Cookies</div>{article}<nav>Menu</nav>")) == ["T", "Text"]
    for part in ("<aside>{}</aside>", "<ol class=comment-list><li>{}</ol>", "<div class=sidebar>{}</div>"):
        assert texts(f"<p>Own</p>{part.format(article)}") == ["Own"]
    assert texts("<form><h1>T</h1><p>Text</form>") == ["T", "Text"]
    assert texts("<form><p>Mail</form><div class=has-sidebar>Text</div>") == ["Text"]


def test_malformed_pages():
    assert texts(None) == texts("") == texts("<p> <br></p>") == []
    assert texts("plain < 3 text") == ["plain < 3 text"]
    assert texts("<p><b>open<p>next</b></p></article>tail<script>never closed <p>x") == ["open", "next", "tail"]
    assert texts("<P CLASS=lead>a</P><ul><li>b<li>c</ul><td>d<!-- open <p>e") == ["a", "b", "c", "d"]
    assert texts('<a title="x > y">in</a> <img alt="<p>">out') == ["in out"]


def test_repeated_branches_go_and_copies_count_once(spark):
    def page(i):
        return f"<div class=x1><p>Call us today</p></div><div class=x2><a href=/>link {i}</a></div><div class=x3><p>Story {i}</p>" + "<p>More</p>" * (i % 3) + "</div>"

    rows = [(i, f"http://a.org/{i}", page(i), "own") for i in range(12)] + [(99, "http://a.org/99", page(5), "own")] * 40
    rows += [(100, "http://b.org/", page(1), "own"), (101, None, None, "own"), (None, "odd", "<p>x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "url", "host", "text"] and out.count() == len(rows)
    got = {r.page_id: r.text for r in out.collect()}
    for i in range(12):
        assert got[i] == "\n".join([f"Story {i}"] + ["More"] * (i % 3))
    assert got[99] == got[5]
    assert got[100] == "Call us today\nlink 1\nStory 1\nMore"  # a single page shows no pattern
    assert (got[101], got[None]) == ("", "x")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_articles_stay_whole_whatever_their_names_and_neighbours(spark):
    def page(i):
        return f"""<div class=x0>Call us today</div><article id=post-{i}><h1>Title {i}</h1><blockquote>The same saying</blockquote><p>Story {i}</p><div class=ad-box>Buy {i}</div>
            <section id=search-results class=login-guide><h2 id=related>Found</h2></section><div class="cookie-notice">Cookies</div>
            <ul class=books><li><a href=/>Book {i}</a></ul><section class=post-comments>Reader</section></article>"""

    hosts = {"a": 9, "b": 4, "c": 2, "d": 1}
    rows = [(f"{host}{i}", f"http://{host}.org/", page(i)) for host, n in hosts.items() for i in range(n)]
    got = {r.page: r.text for r in extract_main_text(spark.createDataFrame(rows, "page string, url string, html string")).collect()}
    for name, text in got.items():
        i = name[1:]
        assert text.removeprefix("Call us today\n") == f"Title {i}\nThe same saying\nStory {i}\nFound\nBook {i}"
        assert text.startswith("Call") == (name == "d0")  # a notice shows as one as soon as another page has it


def test_a_page_is_never_left_without_its_text(spark):
    rows = [(i, "http://a.org/", f"<div class=x><a href=/>Link {i}</a></div>") for i in range(6)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Link {i}" for i in range(6)}


def test_branches_are_judged_by_the_entropies_of_their_shapes_and_contents(spark):
    rng = random.Random(4)
    pages = [tuple(tuple(rng.choice("abcdef"[:k]) for _ in range(rng.choice((1, 1, 1, k)))) for k in (1, 2, 3, 6)) for _ in range(60)]
    pages += [(("a",), ("a",), ("a",), (f"own {i}",)) for i in range(40)]
    source = ["".join(f"<div class=x{n}>{''.join(f'<p>{t}</p>' for t in texts)}</div>" for n, texts in enumerate(page)) for page in pages]
    summaries = [page_summary(page_blocks(x)) for x in source]
    frame = spark.createDataFrame([("h", s) for s in summaries], f"host string, page {_PAGE_TYPE}")
    got = {r.node for r in unimportant_nodes(frame).collect()}

    def entropy(values):
        counts = Counter(values).values()
        return -sum(n / len(values) * math.log(n / len(values)) for n in counts) / math.log(len(values))

    different = sorted(set(pages))
    low = {n for n in range(4) if (entropy([len(p[n]) for p in different]) + entropy([tuple(sorted(p[n])) for p in different])) / 2 < LEAST_IMPORTANCE}
    assert 0 < len(low) < 4
    outer = {n: next(b.branch.above.node for b in page_blocks(source[0]) if b.branch.above.node == page_blocks(f"<div class=x{n}><p>t")[0].branch.above.node) for n in range(4)}
    assert {n for n in range(4) if outer[n] in got} == low


def test_deep_pages_take_time_in_proportion():
    for page in ("<div>word" * 100_000, "<form><div class=share>" * 50_000 + "<article>word", "<b>" * 50_000 + "</i>" * 50_000 + "word"):
        summary = page_summary(page_blocks(page))
        assert summary["blocks"][-1]["text"] == "word" and len(summary["nodes"]) <= 100_000
