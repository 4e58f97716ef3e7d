"""Take the main text out of web pages by merging the pages of each site.

Every page is read as a tree of styled elements. A style node is the path of
tags, classes and ids that leads to an element, so elements with the same place
in a site's layout fall on one node, and merging the pages of a host gives the
site's style tree. Two entropies say how important a node is:

* content: how much the text in it differs from page to page, compared with how
  much whole pages differ;
* presentation: how much the arrangement of the elements in it differs.

Text that every page repeats, in boxes that always look the same, scores low
and is removed from each page. Markup that names its purpose is taken at its
word: menus, headers, footers, sidebars, notices, adverts, forms and reader
comments are cut off before merging; text inside the named main part goes only
if nearly all pages repeat it, and its headings stay. Where no part is named,
the most important branches of the page are its text.

What is left is one line per block, with character references decoded and
white space reduced to single spaces.

Defined cases: null and empty pages have the empty text. Pages without a host
form a site together. Repeated rows each give a row. Nodes on few pages of a
site are not judged. An empty table gives an empty result; other columns are
not read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsim.llm.url_rules import url_host
from termsim.sources.shared import stored

MIN_PAGES = 10
REPEATED = 0.1
NEAR_BEST = 0.7

# Elements that never hold text for readers, and those without an end tag.
UNREAD = {
    "script", "style", "title", "noscript", "template", "svg", "iframe", "object", "canvas", "audio", "video",
    "select", "button", "textarea", "label", "datalist",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "html", "legend", "li",
    "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead",
    "tr", "ul",
}
# A start tag ends an open element of the same group, up to the nearest enclosing container.
ENDED_BY_NEXT = {
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS | {"p"}), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}

# Words in tags, classes, ids and roles that tell what an element is for.
MAIN_NAMES = {"article", "main", "content", "post", "entry", "story"}
HEADER_NAMES = {"header", "masthead", "banner"}
SIDE_NAMES = {
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar",
    "footer", "sidebar", "aside", "complementary", "contentinfo", "widget", "related", "share", "sharing", "social",
    "cookie", "cookies", "consent", "gdpr", "notice", "notification", "alert", "popup", "modal", "overlay",
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "sponsor", "promo", "promotion",
    "form", "search", "login", "signup", "newsletter", "subscribe", "subscription",
    "comment", "comments", "commentlist", "disqus", "respond", "reply", "replies", "discussion",
}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A page may end in the middle of a tag.
CUT_OFF_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
# "has-sidebar" speaks of the page around an element, not of the element.
LAYOUT_NOTE = re.compile(r"\b(?:has|with|no|without)-[\w-]+")

SIDE, OTHER, MAIN = 0, 1, 2


class PageBlocks(HTMLParser):
    """Cuts a page into blocks of text, each with its style node, parent node and part of the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements: tag, style node, part, and whether it is a heading of the main part.
        self.open = [("", 0, OTHER, False)]
        self.count: dict[str, int] = defaultdict(int)
        self.pieces: list[str] = []
        self.blocks: list[tuple[int, int, int, bool, str]] = []
        self.layout: dict[int, int] = {}

    def flush(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            self.pieces.clear()
            # Text is only gathered outside side parts, so it belongs to the nearest such element.
            _, node, part, heading = next(o for o in reversed(self.open) if o[2] != SIDE)
            if text:
                parent = next((o[1] for o in reversed(self.open) if o[1] != node), 0)
                self.blocks.append((node, parent, part, heading, text))

    def close_to(self, tags: set[str]) -> None:
        while True:
            self.flush()
            tag = self.open.pop()[0]
            self.count[tag] -= 1
            if tag in tags:
                return

    def part_of(self, tag: str, names: dict[str, str | None]) -> int:
        part, around = self.open[-1][2], self.open[-1][0]
        if tag in UNREAD or "hidden" in names or "display:none" in (names.get("style") or "").replace(" ", ""):
            return SIDE
        if part == SIDE and not (around == "form" and tag in ("article", "main")):
            return SIDE
        if tag in ("html", "body"):
            return part
        said = " ".join(names.get(k) or "" for k in ("class", "id", "role", "itemprop"))
        words = {w.lower() for w in NAME_WORD.findall(LAYOUT_NOTE.sub("", said))} | {tag}
        if words & SIDE_NAMES or (part != MAIN and words & HEADER_NAMES and not words & MAIN_NAMES):
            return SIDE
        return MAIN if words & MAIN_NAMES else part

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        if tag == "br":
            self.pieces.append(" ")
        elif block:
            self.flush()
        if tag in VOID:
            return
        if not attrs and not block and tag not in UNREAD:
            return
        ended = ENDED_BY_NEXT.get(tag)
        if ended and any(self.count[t] > 0 for t in ended):
            for other, *_ in reversed(self.open):
                if other in ended:
                    self.close_to({other})
                    break
                if other in BLOCKS:
                    break
        names = dict(attrs)
        part = self.part_of(tag, names)
        _, node, _, heading = self.open[-1]
        if part != SIDE and block:
            style = f"{tag} {names.get('class') or ''} {names.get('id') or ''}"
            style = re.sub(r"\d+", "", style).encode("utf-8", "replace")
            self.layout[node] = crc32(style, self.layout.get(node, 0))
            node = crc32(style, node)
            heading = part == MAIN and tag in HEADINGS
        self.open.append((tag, node, part, heading))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] > 0:
            if tag in BLOCKS:
                self.close_to({tag})
            elif self.open[-1][0] == tag:
                self.open.pop()
                self.count[tag] -= 1
        elif tag == "p":
            self.flush()

    def handle_data(self, data: str) -> None:
        if self.open[-1][2] != SIDE:
            self.pieces.append(data)


PARSED = (
    "page long, url string, site string,"
    " blocks array<struct<node: long, parent: long, main: boolean, heading: boolean, text: string>>,"
    " seen array<struct<node: long, variant: long>>"
)

BLOCK_TYPE = pa.list_(
    pa.struct(
        [("node", pa.int64()), ("parent", pa.int64()), ("main", pa.bool_()), ("heading", pa.bool_()), ("text", pa.string())]
    )
)
SEEN_TYPE = pa.list_(pa.struct([("node", pa.int64()), ("variant", pa.int64())]))


def page_blocks(html: str | None) -> tuple[list[dict], list[dict]]:
    """Blocks of a page's named main part, else of all unnamed parts, and what its style nodes look like.

    Content nodes are numbered from 0 up, presentation nodes from -1 down; node
    0 stands for the whole page.
    """
    if not html:
        return [], []
    reader = PageBlocks()
    reader.feed(CUT_OFF_TAG.sub("", html))
    reader.close()
    reader.flush()
    found = [b for b in reader.blocks if b[2] == MAIN] or reader.blocks
    texts: dict[int, int] = defaultdict(int)
    for node, _, _, _, text in found:
        data = text.encode("utf-8", "replace")
        texts[node] = crc32(data, texts[node])
        texts[0] = crc32(data, texts[0])
    layouts = {-1 - parent: reader.layout.get(parent, 0) for _, parent, *_ in found}
    blocks = [dict(node=n, parent=p, main=part == MAIN, heading=h, text=t) for n, p, part, h, t in found]
    return blocks, [dict(node=n, variant=v) for n, v in {**texts, **layouts}.items()]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A few pages at a time, so that memory holds the parsed blocks of few pages only.
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            parsed = [page_blocks(html.as_py()) for html in part.column(3)]
            yield pa.RecordBatch.from_arrays(
                [
                    *[part.column(i) for i in range(3)],
                    pa.array([blocks for blocks, _ in parsed], BLOCK_TYPE),
                    pa.array([seen for _, seen in parsed], SEEN_TYPE),
                ],
                names=["page", "url", "site", "blocks", "seen"],
            )


def style_importance(parsed: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site, node, importance`` of the style nodes found on at least ``min_pages`` pages of a site.

    A node's entropy over its variants is compared with that of the whole pages
    it is on. Where all pages are copies there is nothing to compare: it counts
    as important.
    """
    variants = parsed.select("site", F.explode("seen").alias("seen")).groupBy("site", "seen").agg(
        F.count("*").alias("n")
    )
    nodes = variants.groupBy("site", F.col("seen.node").alias("node")).agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn")
    )
    entropy = F.greatest(F.log("pages") - F.col("nlogn") / F.col("pages"), F.lit(0.0))
    nodes = nodes.where(F.col("pages") >= min_pages).select("site", "node", entropy.alias("entropy"))
    whole = nodes.where("node = 0").select("site", F.col("entropy").alias("whole"))
    share = F.when(F.col("whole") > 1e-9, F.least(F.col("entropy") / F.col("whole"), F.lit(1.0))).otherwise(1.0)
    return nodes.where("node <> 0").join(whole, "site").select("site", "node", share.alias("importance"))


def main_texts(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return id, URL, ``text`` and ``n_chars`` (code points) of every page."""
    parsed = stored(
        pages.select(
            F.col(id_col).cast("long").alias("page"),
            F.col(url_col).alias("url"),
            url_host(F.col(url_col)).alias("site"),
            html_col,
        ).mapInArrow(_parse, PARSED),
        "page-blocks",
    )
    sites = stored(
        style_importance(parsed, min_pages)
        .groupBy("site")
        .agg(F.map_from_entries(F.collect_list(F.struct("node", "importance"))).alias("tree")),
        "style-trees",
    )

    def importance(node: Column) -> Column:
        return F.coalesce(F.try_element_at("tree", node), F.lit(1.0))

    def weight(block: Column) -> Column:
        repeated = (importance(block["node"]) < REPEATED) & ~block["heading"]
        among_others = (importance(block["node"]) + importance(-1 - block["parent"])) / 2
        return F.when(block["main"], F.when(repeated, 0.0).otherwise(1.0)).otherwise(among_others)

    weighed = F.transform("blocks", lambda b: F.struct(weight(b).alias("weight"), b["text"].alias("text")))
    best = F.array_max(F.col("weighed.weight"))
    kept = F.filter("weighed", lambda b: (b["weight"] > 0) & (b["weight"] >= F.col("best") * NEAR_BEST))
    return (
        parsed.join(sites, "site", "left")
        .select("page", "url", weighed.alias("weighed"))
        .select("page", "url", "weighed", best.alias("best"))
        .select(
            F.col("page").alias(id_col),
            F.col("url").alias(url_col),
            F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"),
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the main text out of all pages."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
