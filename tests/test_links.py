"""Link extraction against Python's HTML parser, and listing names."""

from __future__ import annotations

import html
from collections import Counter
from html.entities import html5
from html.parser import HTMLParser

from pyspark.sql import functions as F

from serieslake.functions.html import unescape_html
from serieslake.plans import sync
from serieslake.sources.tables import read_source

# A made-up listing page with the usual oddities.
LISTING = """<A HREF="/pub/time.series/">up</A>
<a href="/other/">[To Parent Directory]</a>
<a href="/pub/time.series/pr/">self</a>
<a href="?C=N">sort</a> <a href="/">root</a> <a>no href</a>
<A HREF="/pub/time.series/pr/pr.series">pr.series</A>
<a href='pr.series'>duplicate</a>
<a class="f" href=pr.measure><b>pr.measure</b></a>
<a href="archive/">archive</a>
<a href="a.txt?v=1&amp;x=2">a</a>
<!-- <a href="hidden.txt">hidden</a> -->
<script>var s = '<a href="script.txt">x</a>';</script>
"""


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links = []
        self._open = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            if self._open is not None:
                self.links.append(tuple(self._open))
            href = dict(attrs).get("href") or ""
            self._open = [href, ""]

    def handle_endtag(self, tag):
        if tag == "a" and self._open is not None:
            self.links.append(tuple(self._open))
            self._open = None

    def handle_data(self, data):
        if self._open is not None:
            self._open[1] += data

    def close(self):
        super().close()
        if self._open is not None:
            self.links.append(tuple(self._open))
            self._open = None


def parsed_links(page: str) -> list[tuple[str, str]]:
    p = Anchors()
    p.feed(page)
    p.close()
    return p.links


def pages_df(spark, page):
    return spark.createDataFrame(
        [(1, "https://example.org/pub/time.series/pr/", 200, page)],
        "page_id long, page_url string, http_status int, html string",
    ).withColumn("fetched_at", F.current_timestamp())


def test_links_match_html_parser(spark):
    got = [(r["href"], r["text"]) for r in sync.extract_links(pages_df(spark, LISTING)).collect()]
    assert Counter(got) == Counter(parsed_links(LISTING))


def test_listing_items(spark):
    links = sync.extract_links(pages_df(spark, LISTING))
    names = sorted(r["name"] for r in sync.listing_items(links).collect())
    assert names == ["a.txt?v=1&x=2", "archive", "pr.measure", "pr.series"]
    assert sorted(r["name"] for r in sync.page_items(pages_df(spark, LISTING)).collect()) == names


def test_truncated_page(spark):
    page = '<a href="one.txt">one</a><a href="two.txt">tw'
    got = [(r["href"], r["text"]) for r in sync.extract_links(pages_df(spark, page)).collect()]
    assert got == [("one.txt", "one"), ("two.txt", "tw")]


REFERENCES = [
    "a&lowbar;b&period;txt", "x&comma;y", "a&amp", "a&#38", "&#38;&#x26;&#X26;&#0038;", "&notit; &notin; &not; &notin", "&copy2020&copy;",
    "&apos;&quot;&lt;&gt;&AMP&LT", "&#128;&#x99;&#129;", "&#0;&#xD800;&#x110000;&#99999999999999999999;&#xfffffffffffffffffff;", "&#11;&#1;a&#127;&#xfdd0;&#x1ffff;",
    "&#13;&#10;&#9;", "&unknown; & &; &# &#x &#; &#xg; &&amp;", "&fjlig;&NotEqualTilde;&CounterClockwiseContourIntegral;", "&#x1F642;&#128578 é&eacute;&eacute", "&amp;amp;", "",
]


def test_every_kind_of_character_reference(spark):
    rows = spark.createDataFrame([(t,) for t in REFERENCES] + [(None,)], "t string")
    got = [r[0] for r in rows.select(unescape_html(F.col("t"))).collect()]
    assert got == [html.unescape(t) for t in REFERENCES] + [None]


def test_all_names_and_numbers_of_references(spark):
    texts = [f"&{name}{end}" for name in html5 for end in ("", "x", ";z")]
    texts += [f"&#{n}{end}" for n in [*range(0, 700), *range(0xD7F0, 0xE010), *range(0xFD00, 0x10010), 0x10FFFF] for end in (";", "g")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").repartition(4)
    wrong = [(r[0], r[1]) for r in rows.select("t", unescape_html(F.col("t"))).collect() if r[1] != html.unescape(r[0])]
    assert not wrong, wrong[:20]


def test_references_in_links(spark):
    page = '<a href="a&lowbar;b&period;txt?x&#61;1&amp">a&comma;&nbsp;b&#33</a>'
    assert [(r["href"], r["text"]) for r in sync.extract_links(pages_df(spark, page)).collect()] == [("a_b.txt?x=1&", "a,\xa0b!")]
    assert [r["name"] for r in sync.page_items(pages_df(spark, page)).collect()] == ["a_b.txt?x=1&"]


def test_sample_pages_match_html_parser(spark, odd_dir):
    pages = read_source(spark, odd_dir, "listing_pages")
    got = Counter((r["page_id"], r["href"], r["text"]) for r in sync.extract_links(pages).collect())
    want = Counter()
    for r in pages.filter("http_status = 200").collect():
        for href, text in parsed_links(r["html"]):
            want[(r["page_id"], href, text)] += 1
    assert got == want
