"""Main-text extraction on made-up pages whose article is known."""

from __future__ import annotations

import html
import random

import pytest

from lakeloom.llm.main_text import extract_main_text, label_counts, learn_weights, main_text
from lakeloom.llm.page_layouts import LABELLED_PAGES
from lakeloom.llm.page_reader import CLOSE, OPEN, read_page

WEIGHTS = learn_weights()
# Made up: everything around the article that must not be read.
BEFORE = [
    '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">Blog and more</a></li></ul></nav>',
    '<header class="masthead"><p>The daily paper of the town</p></header>',
    '<div class="cookie-consent">We would like to set cookies <button>Fine</button></div>',
    '<script>if (1 < 2) document.write("<p>no text</p>")</script><style>p > a {margin: 0}</style><!-- <p>hidden</p> -->',
    '<div id="top-ad">Buy two, get three</div>',
]
AFTER = [
    '<section id="comments"><article class="comment"><p>I do not agree with this at all, dear writers.</p></article></section>',
    '<aside class="sidebar"><h3>Most read</h3><p>Ten things about tides</p></aside>',
    '<form action="/s"><label>Your name please</label><input name=n></form>',
    "<footer>&copy; The daily paper</footer>",
    '<div class="newsletter">Get our letter every week</div>',
]
INNER = ['<div class="ad">An advert in the middle</div>', '<aside class="related">Read this too</aside>', "<script>track()</script>", ""]


def page(rng: random.Random) -> tuple[str, str]:
    words = lambda most: " ".join(rng.choice(["tide", "a&b", "<sea>", "été", "x", "“quoted”", "1,5"]) for _ in range(rng.randint(1, most)))
    blocks, parts = [words(5)], []
    for _ in range(rng.randint(1, 9)):
        blocks.append(words(30))
    for i, block in enumerate(blocks):
        text = html.escape(block).replace(" ", rng.choice([" ", "\n  ", "<b> </b>", "&#32;", "<br>"]), 3)
        parts.append(f"<h1>{text}</h1>" if i == 0 else rng.choice([f"<p>{text}</p>", f"<p><b>{text}", f"<ul><li>{text}</ul>", f"<div>{text}</div>"]))
        parts.append(rng.choice(INNER) if 0 < i else "")
    around = rng.choice(['<article class="post">{}</article>', "<main>{}</main>", '<div class="entry-content">{}</div>'])
    pick = lambda some: "".join(rng.sample(some, rng.randint(1, len(some))))
    return f"<html><head><title>No text</title></head><body>{pick(BEFORE)}{around.format(''.join(parts))}{pick(AFTER)}", "\n".join(blocks)


def test_articles_of_made_up_pages_come_back_whole():
    rng = random.Random(8)
    pages = [page(rng) for _ in range(300)]
    wrong = [(p, t, main_text(p, WEIGHTS)) for p, t in pages if main_text(p, WEIGHTS) != t]
    assert not wrong, (len(wrong), wrong[0])


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup &amp; two  blanks", "no markup & two blanks"),
        ("<p>a < b and 3 > 2<p>next", "a < b and 3 > 2\nnext"),
        ("<article><p title=\"a > b\" class='x'>shown</p><p>cut off <a href=", "shown\ncut off"),
        ("<article>one<!-- two -- > three --> four<!-->five</article>", "one fourfive"),
        ("<article><script>never closed <p>gone</p></article>", ""),
        ("<nav>only a menu</nav>", ""),
        ("<article>" + "<div>" * 5000 + "deep" + "</b></i>" * 5000, "deep"),
        ("<article>&nbsp;&#x41;&eacute;&lt;p&gt;&notanentity;</article>", "Aé<p>¬anentity;"),
    ],
)
def test_odd_pages(source, text):
    assert main_text(source, WEIGHTS) == text


def test_events_are_nested():
    for source in [*LABELLED_PAGES, "</p><b><p>x</b></p></div><table><tr><td>1<td>2<tr><td>3</table>", "<li><p>a<li>b</ul>"]:
        stack = []
        for kind, value, _ in read_page(source):
            if kind == OPEN:
                stack.append(value)
            elif kind == CLOSE:
                assert stack.pop() == value
        assert not stack


def test_weights_follow_labels():
    assert WEIGHTS["nav element"] < 0 < WEIGHTS["article element"] and WEIGHTS["comment"] < 0
    assert all(w < 0 for name, w in WEIGHTS.items() if name.startswith("<"))
    seen, inside = label_counts('<body><div class="zz">out</div><article><p class="yy">in</p></article>', False)
    assert (seen["zz"], inside["zz"], inside["yy"]) == (1, 0, 1)
    assert label_counts("<article>1</article><article>2</article>", False)[0] == {}


def test_names_are_learnt_from_the_table(spark):
    # Made up: this site calls its adverts "zq", which no labelled layout does.
    body = '<div class="zq">{}</div><article><h1>Title {}</h1><p>Text {}.</p></article>'
    rows = [(i, "old", body.format("call us", i, i) if i % 9 else None) for i in range(60)]
    rows += [(99, "old", '<p class="zq">call us</p><p>No article element here.</p>')]
    out = extract_main_text(spark.createDataFrame(rows, "page_id int, text string, html string"))
    got = {r.page_id: r.text for r in out.collect()}
    assert out.columns == ["page_id", "text", "html"] and got[9] == "" and got[99] == "No article element here."
    assert extract_main_text(out.limit(0)).count() == 0
