"""Main texts of pages made up for the tests."""

import numpy as np

from shelfwise.llm.page_text import RUN, main_texts, marked_text, page_blocks, suffix_ranks

MARKED = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <article>no -->
<div class="ad">Buy &lt;this&gt;</div><div id="cookie-notice"><p>We use cookies</div>
<article class="post"><header><h1>A  title</h1></header><p><b>First &amp; <i>be</i>st,<br>line<p>Second&nbsp;one &copy; 1 < 2
<aside>Read also</aside><form><label>Mail</label></form><ul><li>item</li></ul><div class="comments"><p>Nice!</p></div>
<p class="share">Share<p>Last</article><div class="sidebar">More</div><footer>&copy; us</footer></body></html>"""


def test_marked_articles_lose_only_what_is_not_main_text():
    assert marked_text(page_blocks(MARKED)) == "A title\nFirst & best, line\nSecond one © 1 < 2\nitem\nLast"
    assert marked_text(page_blocks("<main><p>a<nav>b</nav>c</main>d")) == "a\nc"
    assert marked_text(page_blocks("<p>plain</p>")) is None


def test_suffix_ranks_follow_the_order_of_their_first_tokens():
    tokens = np.random.default_rng(5).integers(0, 3, 300)
    starts = [tuple(tokens[i:i + RUN]) for i in range(len(tokens))]
    order = {s: i for i, s in enumerate(sorted(set(starts)))}
    assert suffix_ranks(tokens).tolist() == [order[s] for s in starts]


def test_unmarked_pages_keep_their_unique_runs(spark):
    menu, end = "<div><span>Home</span> <span>News of the day</span> <span>Contact</span></div>", "<div>All rights are kept by us</div>"
    pages = [(i, f"http://h.example/{i}", f"{menu}<div><p>Story {i} tells of thing {i * 7}</p><p>It took {i} days</p></div>{end}", "x")
             for i in range(6)]
    alone = (7, "http://other.example/", f"{menu}<p>A story</p>", "x")
    odd = [(8, None, None, "x"), (None, "no address", "", "x"), (9, "http://h.example/", "<nav>only a menu</nav>", "x"),
           (10, "http://h.example/", MARKED, "x"), (10, "http://h.example/", MARKED, "x"),
           (11, "http://h.example/", "<article><p>" + "long " * 50_000, "x")]
    docs = spark.createDataFrame([*pages, alone, *odd], "page_id long, url string, html string, text string")
    rows = main_texts(docs).collect()
    got = {r.page_id: r.text for r in rows}
    assert len(rows) == 13 and all(r.n_chars == len(r.text) for r in rows)
    for i in range(6):
        assert got[i] == f"Story {i} tells of thing {i * 7}\nIt took {i} days"
    assert got[7] == "Home News of the day Contact\nA story"
    assert got[8] == got[None] == got[9] == "" and got[10].startswith("A title\n") and len(got[11]) == 249_999
    assert main_texts(docs.limit(0)).collect() == []
