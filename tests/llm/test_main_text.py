"""Main text of pages; all pages are made up for the tests."""

import random

import pytest

from serieslake.llm import main_text

SCHEMA = "page_id bigint, url string, html string, host string, template string"
WORDS = "river stone market letter garden window harbour lantern meadow copper".split()


def sentence(rng):
    return " ".join(rng.choices(WORDS, k=9)).capitalize() + "."


def plain_site(rng, i):
    """A page without semantic elements, as a site's template makes it, and its text."""
    title, first, second = (sentence(rng) for _ in range(3))
    related = "".join(f"<div><a href='/{i}/{k}'>{sentence(rng)}</a></div>" for k in range(3))
    html = (
        f"<html><body><table><tr><td>The Daily Lantern</td></tr></table><div id=text><h2>{title}</h2><p>{first}<p>{second}</div>"
        f"<div id=more>{related}</div><div id=end>All rights reserved.</div></body></html>"
    )
    return html, f"{title} {first} {second}"


def extracted(spark, rows):
    frame = spark.createDataFrame([(i, url, html, "x", None) for i, (url, html) in enumerate(rows)], SCHEMA)
    return [r.text for r in sorted(main_text.extract(frame.repartition(3)).collect())]


def test_template_is_learnt_from_pages_of_one_host(spark):
    rng = random.Random(3)
    pages = [plain_site(rng, i) for i in range(12)]
    got = extracted(spark, [(f"http://lantern.example/{i}", html) for i, (html, _) in enumerate(pages)])
    assert got == [text for _, text in pages]


def test_copies_of_one_page_are_no_template(spark):
    article = "<article><h1>One title</h1><p>The same words.</p></article>"
    rows = [(f"http://copies.example/{i}", f"<nav>menu {i}</nav>{article}<footer>{i}</footer>") for i in range(9)]
    assert extracted(spark, rows) == ["One title The same words."] * 9


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        ("<p>a&nbsp;b &lt;i&gt;\n\t c<b>d</b><br>e<p>f", "a b <i> cd e f"),
        ("<body class='header'><header>Site</header><article><header><h1>T</h1></header>x<div class='comments'>no</div></article>", "T x"),
        ("<script>var t='</p><p>no';</script><style>p{}</style><form>no</form><aside>no</aside><!-- no --><p>yes", "yes"),
        ("<div class='cookie-notice'>no</div><div class=ad>no</div><ul class='nav'><li>no</ul><main>in<section>side</section></main>out", "in side"),
        ("<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>", "one two 3 4"),
        ("<article><p>cut off <a hre", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article><p>" + "long " * 100_000, ("long " * 100_000).strip()),
        ("</p></div>a < b & c", "a < b & c"),
    ],
)
def test_odd_pages(html, text):
    blocks = main_text.Page(html or "").main_blocks()
    assert " ".join(text for _, text, _ in blocks) == text


def test_simple_tree_matching_keeps_order_and_parents():
    shape = "\n".join(["0 page", "1 div", "2 h1", "2 p", "1 ul", "2 li"])
    wrapper = "\n".join(["0 page", "1 nav", "1 ul", "2 li", "1 div", "2 p", "2 h1", "2 p"])
    pairs = main_text.align(shape, wrapper)
    assert pairs == {0: 0, 1: 4, 2: 6, 3: 7} and main_text.align(wrapper, wrapper)[5] == 5


def test_pages_without_host_and_no_pages(spark):
    assert extracted(spark, [(None, "<p>a"), ("no address", "<p>b"), ("http://h/", None), ("http://h/", "<p>c"), ("http://h/", "<p>c")]) == ["a", "b", "", "c", "c"]
    assert main_text.extract(spark.createDataFrame([], SCHEMA)).collect() == []
