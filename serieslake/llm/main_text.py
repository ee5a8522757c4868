"""The main text of web pages, by wrapper induction.

Pages of one host are made from the same few templates.  A page's shape is its
tree of block elements, in which neighbours of one kind are taken together.  The most
common shape of a host is its wrapper; every other shape of the host is aligned
with it by simple tree matching, so that the texts of all its pages fall into
the wrapper's slots.  Slots whose text never changes belong to the template;
those that vary hold content, unless their element is a menu, notice or the like.

Spark counts shapes and slots over all pages, so a host of any size is spread
over all tasks; only different shapes are aligned, not pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.url_filter import host
from serieslake.llm.words import slices
from serieslake.sources.tables import scratch_path

#: A slot with one text on at least so many pages with different contents is part of the template.
LEAST_PAGES = 3

#: Elements inside a line of text; all others begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
    "q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group ends.
ENDS = {tag: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for tag in group}
#: Elements that hold none of the page's main text.
ASIDE = frozenset(
    "head title script style noscript template svg math iframe object nav footer aside form button select textarea menu dialog".split()
)
#: Words in a class or id that say the same of any element.
ASIDE_NAMES = frozenset(
    "ad ads adslot advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login "
    "comment comments discussion disqus respond replies share sharing social related recommended pagination pager".split()
)
#: Elements that hold the article where a page has them, the best first.
MAIN = ("article", "main")
#: Elements nested deeper than this count as part of the one that holds them.
DEEPEST = 200
_NAME = re.compile(r"[a-z]+")
_UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class Element:
    """All elements of one kind with the same parent."""

    __slots__ = ("label", "depth", "aside", "main", "parts", "slot")

    def __init__(self, label: str, depth: int, aside: bool, main: int):
        self.label, self.depth, self.aside, self.main = label, depth, aside, main
        self.parts: dict[str, Element] = {}
        self.slot = 0


class Page(HTMLParser):
    """The elements and texts of a page, whatever is left open or cut off."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("page", 0, False, len(MAIN))
        self.open: list[tuple[str, Element]] = [("page", self.root)]
        self.blocks: list[tuple[Element, str, bool]] = []  # element, text, and whether all of it is links
        self.pieces: list[str] = []
        self.in_link, self.unlinked = False, False
        self.feed(_UNFINISHED_TAG.sub("", html))
        self.close()
        self.end_block()
        self.shape = "\n".join(self._lines())

    def _lines(self) -> Iterator[str]:
        waiting, slot = [self.root], 0
        while waiting:
            element = waiting.pop()
            element.slot, slot = slot, slot + 1
            yield f"{element.depth} {element.label}"
            waiting += reversed(element.parts.values())

    def main_blocks(self) -> list[tuple[Element, str, bool]]:
        """The texts outside menus and the like, and inside the article if there is one."""
        blocks = [block for block in self.blocks if not block[0].aside]
        best = min((element.main for element, _, _ in blocks), default=0)
        return [block for block in blocks if block[0].main == best]

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append((self.open[-1][1], text, not self.unlinked))
        self.pieces, self.unlinked = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.in_link |= tag == "a"
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        self.in_link = False
        if self.open[-1][0] == "p" or self.open[-1][0] in ENDS.get(tag, ()):
            self.open.pop()
        above = self.open[-1][1]
        if above.depth == DEEPEST:
            self.open.append((tag, above))
            return
        names = sorted(set(_NAME.findall(" ".join(value or "" for name, value in attrs if name in ("class", "id")).lower())))
        label = ".".join([tag, *names])
        if label not in above.parts:
            # a header inside the article is its title
            aside = tag in ASIDE or (tag == "header" and above.main == len(MAIN)) or not ASIDE_NAMES.isdisjoint(names)
            main = MAIN.index(tag) if tag in MAIN else len(MAIN)
            whole = tag in ("html", "body")
            above.parts[label] = Element(label, above.depth + 1, above.aside or (aside and not whole), min(above.main, main))
        self.open.append((tag, above.parts[label]))

    def handle_endtag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if tag in INLINE or tag in VOID:
            return
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
        if at:
            self.end_block()
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        self.unlinked |= not self.in_link and not data.isspace()


def _tree(shape: str) -> tuple[str, int, list]:
    """A shape's root as label, slot and parts."""
    path = []
    for slot, line in enumerate(shape.split("\n")):
        depth, label = line.split(" ", 1)
        del path[int(depth) :]
        path.append((label, slot, []))
        if len(path) > 1:
            path[-2][2].append(path[-1])
    return path[0]


def _match(a: tuple, b: tuple) -> list[tuple[int, int]]:
    """Simple tree matching: the most pairs of equal elements that keep parents and order."""
    if a[0] != b[0]:
        return []
    best = [[] for _ in range(len(b[2]) + 1)]
    for part in a[2]:
        row = [[]]
        for i, other in enumerate(b[2]):
            row.append(max(best[i] + _match(part, other), best[i + 1], row[i], key=len))
        best = row
    return [(a[1], b[1]), *best[-1]]


@lru_cache(4096)
def align(shape: str, wrapper: str) -> dict[int, int]:
    """The wrapper's slot for each slot of a shape that has one."""
    return {i: i for i in range(shape.count("\n") + 1)} if shape == wrapper else dict(_match(_tree(shape), _tree(wrapper)))


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every slot of every page a digest of its text, and of what else the page says."""
    for batch in slices(batches, "html"):
        rows = []
        for site, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page, slots = Page(html), {}
            for element, text, linked in page.main_blocks():
                texts, links = slots.setdefault(element.slot, ([], []))
                texts.append(text)
                links.append(linked and element.main == len(MAIN))
            least = {slot: min(map(_number, texts)) for slot, (texts, _) in slots.items()}
            for slot, (texts, links) in slots.items():
                others = min((digest for other, digest in least.items() if other != slot), default=None)
                rows.append((site, page.shape, slot, _number("\n".join(texts)), others, all(links)))
        types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["host", "shape", "slot", "digest", "others", "linked"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the wrapper's slot in the place of each shape's own one; rows without one are left out."""
    for batch in batches:
        shapes, wrappers, slots = (batch.column(c).to_pylist() for c in ("shape", "wrapper", "slot"))
        own = [align(shape, wrapper).get(slot) for shape, wrapper, slot in zip(shapes, wrappers, slots)]
        batch = batch.set_column(batch.schema.get_field_index("slot"), "slot", pa.array(own, pa.int32()))
        yield batch.filter(pa.array([slot is not None for slot in own], pa.bool_()))


def induce_wrappers(pages: DataFrame, folder: str) -> DataFrame:
    """Each host's ``wrapper`` and the ``template`` slots in it that hold no content.

    ``pages`` has ``host`` and ``html``.  A slot is template if its text is the same
    on all pages of the host, at least ``LEAST_PAGES`` of them, that otherwise
    differ: copies of one page tell nothing.  So is a slot outside the article
    that holds only links on most pages.
    """
    spark = pages.sparkSession
    seen = pages.mapInArrow(_observed, "host string, shape string, slot int, digest bigint, others bigint, linked boolean")
    seen.groupBy("host", "shape", "slot").agg(
        F.count("*").alias("pages"),
        F.min("digest").alias("low"),
        F.max("digest").alias("high"),
        F.hll_sketch_agg("others", F.lit(10)).alias("others"),
        F.count_if("linked").alias("linked"),
    ).write.parquet(f"{folder}/slots")
    slots = spark.read.parquet(f"{folder}/slots")
    common = slots.groupBy("host", "shape").agg(F.max("pages").alias("pages"))
    wrappers = common.groupBy("host").agg(F.max(F.struct("pages", "shape"))["shape"].alias("wrapper"))
    kinds = slots.join(wrappers, "host")
    same = kinds.mapInArrow(_aligned, kinds.schema).groupBy("host", "wrapper", "slot").agg(
        F.sum("pages").alias("pages"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.hll_sketch_estimate(F.hll_union_agg("others")).alias("others"),
        F.sum("linked").alias("linked"),
    )
    constant = (F.col("low") == F.col("high")) & (F.col("others") >= F.greatest(F.lit(LEAST_PAGES), F.col("pages") / 2))
    template = F.when(constant | (F.col("linked") * 2 > F.col("pages")), F.col("slot"))
    return same.groupBy("host", "wrapper").agg(F.collect_set(template).alias("template"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = []
        for html, wrapper, template in zip(*(batch.column(c).to_pylist() for c in ("html", "wrapper", "template"))):
            page = Page(html)
            places = align(page.shape, wrapper) if template else {}
            texts.append(" ".join(text for element, text, _ in page.main_blocks() if places.get(element.slot) not in (template or ())))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    ``pages`` has ``page_id, url, html``.  Texts of block elements follow in page
    order, joined by one space; white space inside them is one space and
    character references are decoded.  A null or empty page, or one without main
    text, gives an empty text.  Pages whose address has no host are read without
    a wrapper.  Repeated rows are read each; an empty table gives no rows; other
    columns are not read.
    """
    spark, folder = pages.sparkSession, scratch_path(pages.sparkSession, "main-text")
    rows = pages.select(
        pages["page_id"].cast("bigint"), pages["url"], F.coalesce(pages["html"], F.lit("")).alias("html"), host(pages["url"]).alias("host")
    )
    induce_wrappers(rows.where("host != ''").select("host", "html"), folder).write.parquet(f"{folder}/wrappers")
    wrappers = spark.read.parquet(f"{folder}/wrappers")
    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper", "template").mapInArrow(
        _extracted, "page_id bigint, url string, text string"
    )
