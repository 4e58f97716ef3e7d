"""Main texts of made-up pages, with and without markup that names its parts."""

from __future__ import annotations

import random

import pytest

from termsim.llm.page_text import main_texts, page_blocks

SCHEMA = "page_id long, url string, html string, text string, site string"


def text_of(html):
    return "\n".join(b["text"] for b in page_blocks(html)[0])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><h1>A &amp; B</h1><p>one\n\t two<br>three<p><b>four</article>", "A & B\none two three\nfour"),
        ("<nav>x</nav><main><header><h1>T</h1></header><p>a</p><aside>b</aside></main><footer>c</footer>", "T\na"),
        ('<div class="post-content"><p>a <span class="ad">buy</span> b</p><div id="comments"><p>me too</div></div>', "a b"),
        ('<body class="has-sidebar"><div class="siteHeader">x</div><article>a<ul><li>b<li>c</ul>d</article>', "a\nb\nc\nd"),
        ('<form id="page"><input><article>kept<form>Name <input></form></article></form>', "kept"),
        ("<article>a<script>var t='</p>';</script><style>p{}</style><!-- <p>no --><p hidden>no</p>&lt;b&gt;</article>", "a\n<b>"),
        ('<section class="comments"><article>first!</article></section><article>a &copy; 5 < 6 &euro;</article>', "a © 5 < 6 €"),
        ("<article><table><tr><td>1<td>2<tr><td>3</table><blockquote>q</blockquote> tail", "1\n2\n3\nq\ntail"),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href='", "cut off"),
        ("", ""),
        (None, ""),
    ],
)
def test_blocks_of_a_page(html, text):
    assert text_of(html) == text


def test_site_style_tree_finds_text_without_named_parts(spark):
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choices(["ala", "bor", "cet", "dun", "eph"], k=12))
    rows, expected = [], {}
    for i in range(40):
        story = [prose() for _ in range(draw.randint(1, 9))]
        body = "".join(f"<p>{s}</p>" for s in story)
        html = (
            "<body><div class='a'><div>Home</div><div>About us</div></div>"
            f"<div class='b{i}'>{body}</div><div class='c'><p>{prose()}</p></div><div class='d'>All rights reserved</div>"
        )
        rows.append((i, f"https://one.example/{i}", html, "x", "y"))
        expected[i] = "\n".join(story)
    found = main_texts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.page_id: r.text for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found)


def test_repeated_boxes_go_but_copied_articles_stay(spark):
    page = "<article><h1>News</h1><p>{}</p><div class='box'>Follow us today</div></article>"
    rows = [(i, f"http://a.example/{i}", page.format(f"story {i}"), None, None) for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", page.format("the same story"), None, None) for i in range(30)]
    rows += [(200, None, None, None, None), (201, "no host", page.format("é" * 70_000), None, None), (201, "no host", "", None, None)]
    found = {}
    for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.page_id, []).append((r.text, r.n_chars))
    assert all(found[i][0][0] == f"News\nstory {i}" for i in range(30))
    assert {found[100 + i][0][0] for i in range(30)} == {"News\nthe same story\nFollow us today"}
    assert found[200] == [("", 0)] and sorted(n for _, n in found[201]) == [0, 70_021]
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0
