"""Main text of web pages. All pages here are made up for the tests."""

import itertools
import random

import numpy as np

from shopflow.llm import extraction
from shopflow.llm.examplepages import example_page
from shopflow.llm.webblocks import blocks_of

LINE = "A long enough sentence about the river, its bridges and the people who cross them every morning."
BLOG = f"""<!DOCTYPE html><title>The river</title><style>p {{}}</style><body class="single"><header id="masthead"><a href="/">My site</a>
<nav><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></nav></header><div id="content"><div class="post"><h1 class="entry-title">The
 river</h1><div class="entry-content"><p>{LINE} {LINE}<p>Short.<p>Fish &amp; chips&nbsp;&lt;3<div class="ad">Buy now, it is cheap.</div>
<script>var t = "</p>";</script><p>{LINE} {LINE}</div></div><div id="comments"><h3>2 comments</h3><p>{LINE}</p><p>I agree.</p></div></div>
<div id="sidebar"><ul><li><a href="1">One thing</a></ul></div><footer>&copy; Me. {LINE}</footer>"""


def plain_cost(ties, edges, side):
    return sum(abs(t) for t, s in zip(ties, side) if (t > 0) != s and t) + sum(w for a, b, w in edges if side[a] != side[b])


def test_cut_is_a_cheapest_one():
    rng = random.Random(2)
    for _ in range(800):
        n = rng.randint(1, 8)
        ties = [rng.randint(-20, 20) for _ in range(n)]
        edges = [(a, b, rng.randint(1, 15)) for a, b in (rng.choices(range(n), k=2) for _ in range(rng.randint(0, 13))) if a != b]
        arrays = np.array(edges, np.int64).reshape(-1, 3).T
        side = extraction.minimum_cut(np.array(ties), *arrays)
        assert plain_cost(ties, edges, side) == min(plain_cost(ties, edges, s) for s in itertools.product((False, True), repeat=n))


def test_blocks_of_broken_pages():
    def texts(page):
        return [b.text for b in blocks_of(page)]

    assert texts("a <b>b</b>c<br>d &lt;x&gt; 1 < 2 <p>x<li>one<li>two<table><tr><td>1<td>2</table><!-- <p>no --> end") == [
        "a bc d <x> 1 < 2", "x", "one", "two", "1", "2", "end"]
    assert texts("<p title='>'>a</p><script>x</script ><p>b<!-- never ends <p>c") == ["a", "b"]
    assert texts("<p>a<script>never ends <p>b") == texts("<p>a<p class=\"b") == ["a"]
    assert texts("<div>" * 50_000 + "deep") == ["deep"]


def test_held_out_pages():
    rng = random.Random(77)
    pages = [example_page(rng) for _ in range(300)]
    read = extraction.Pages.read([page for page, _ in pages])
    main = {(k, text) for k, (page, wanted) in enumerate(pages) for text in wanted}
    got = extraction.main_texts([page for page, _ in pages], extraction.classifier())
    found = {(k, text) for k, page in enumerate(got) for text in page.split("\n\n") if text}
    assert len(found ^ main) < 0.03 * len(read.blocks)


def test_pages_with_odd_rows(spark):
    pages = [(1, BLOG), (1, BLOG), (2, None), (3, ""), (4, "<p"), (5, f"<article><h1>T</h1>{'<p>' + LINE} " * 1 + f"<p>{'long ' * 300_000}"),
             (None, f"<nav>Home</nav><main><h2>A list</h2><p>{LINE}<ul><li>One<li>Two</ul></main>")]
    table = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, html string, text string, url string")
    got = extraction.extract_text(table)
    assert got.columns == ["page_id", "url", "text"]
    blog = f"The river\n\n{LINE} {LINE}\n\nShort.\n\nFish & chips <3\n\n{LINE} {LINE}"
    want = [(1, blog), (1, blog), (2, ""), (3, ""), (4, ""), (5, f"T\n\n{LINE}\n\n{('long ' * 300_000).strip()}"),
            (None, f"A list\n\n{LINE}\n\nOne\n\nTwo")]
    assert sorted((r.page_id or 0, r.text) for r in got.collect()) == sorted((i or 0, t) for i, t in want)
    assert extraction.extract_text(table.limit(0)).count() == 0
