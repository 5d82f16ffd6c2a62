"""Main text of web pages, found with a style tree of each site.

The pages of a host are merged into a tree of styles: a node is a path of tags
and classes, or of tags and positions where there are no classes.  A node matters
if its content or its inner markup varies from page to page; a menu or notice
that most pages repeat carries next to no information.  Branches of low importance
are removed from each page, and so is what the markup itself declares to be no
part of the text.  Where a page marks its article, only that is read, and all of
it: a heading such as "Ingredients" may well be on every page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.common import free_name, stored, table

#: A branch is removed if it says no more different things than this share of the pages that have it.
#: One that never changes is therefore known after four pages.
LEAST_IMPORTANCE = 0.25

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = set("head script style noscript template button select textarea iframe svg canvas object audio video dialog".split())
NO_TEXT = set("nav header footer aside form menu".split())
#: Of these, what may wrap a whole page.
WRAPPERS = {"form", "header"}
NO_TEXT_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
NO_TEXT_NAME = re.compile(
    r"(?:^|\s)(?:(?:(?:site|page|main|top|bottom|left|right|cookie|social)[_-])?(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|header|footer|share|social|related|comments?|disqus|replies|pagination)"
    r"(?:[_-](?:notice|banner|bar|box|links|list|menu|buttons|section|slot|unit|posts|articles))?"
    r"|(?:post|entry|article|user|reader)[_-]comments?)(?:$|\s)",
    re.I,
)
#: Without a class of their own these stay or go with what they are in.
FLOW = set("address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre tbody td tfoot th thead tr".split())
#: Tags that end an open element without its end tag.
CLOSED_BY = {
    "p": set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}
#: Elements that keep what is inside them from closing what is outside.
SCOPES = set("body table td th ul ol dl div article section main nav aside header footer form select".split())
SPACE = re.compile(r"\s+")

#: What an element's markup says of its text: it counts, it doesn't unless the element wraps the article or
#: (``WRAPPER`` only) most of the text, or it never does.
TEXT, NO_PART, WRAPPER, NEVER = range(4)
#: Digests are combined in order, as the digits of a number to this base.
BASE, MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


class Page(HTMLParser):
    """The elements and text blocks of a page as one numbered tree, each after
    its parent.  All later steps are single passes over the numbers, so the
    work grows with the page's length however deeply it is nested."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.text, self.standing, self.article = [0], [""], [TEXT], [False]
        self.path: list[int] = [0]  # digest of the styles from the outside in
        self.judged = [False]  # whether the element is a node of the style tree
        self.open: list[tuple[str, int]] = []
        self.opened: Counter[str] = Counter()
        self.places: Counter[int] = Counter()
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def add(self, text: str, standing: int, article: bool, path: int, judged: bool) -> int:
        self.parent.append(self.open[-1][1] if self.open else 0)
        self.text.append(text)
        self.standing.append(standing)
        self.article.append(article)
        self.path.append(path)
        self.judged.append(judged)
        return len(self.parent) - 1

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.words)).strip()
        self.words = []
        if text:
            self.add(text, TEXT, False, 0, False)

    def end_elements(self, first: int) -> None:
        self.opened.subtract(tag for tag, _ in self.open[first:])
        del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            for i in reversed(range(len(self.open))):
                if tag in CLOSED_BY.get(self.open[i][0], ()):
                    self.end_elements(i)
                    break
                if self.open[i][0] in SCOPES:
                    break
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        own = dict(attrs)
        names = own.get("class") or ""
        article = tag in ("article", "main") or own.get("role") in ("article", "main")
        standing = TEXT
        if tag in NEVER_TEXT or "hidden" in own:
            standing = NEVER
        elif tag in NO_TEXT - WRAPPERS:
            standing = NO_PART
        elif tag in NO_TEXT or own.get("role") in NO_TEXT_ROLES or not article and tag != "body" and NO_TEXT_NAME.search(f"{names} {own.get('id') or ''}"):
            standing = WRAPPER
        path = self.path[self.open[-1][1]] if self.open else 0
        judged = tag not in INLINE and (tag not in FLOW or bool(names.strip()))
        if judged:
            path = xxhash.xxh64_intdigest(f"{tag}.{' '.join(sorted(names.split()))}", path)
            if not names.strip():
                self.places[path] += 1
                path = (path + self.places[path] * BASE) & MASK
        self.open.append((tag, self.add("", standing, article and tag not in INLINE, path, judged)))
        self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        for i in reversed(range(len(self.open))):
            if self.open[i][0] == tag:
                if tag not in INLINE:
                    self.end_block()
                self.end_elements(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        self.words.append(data)

    def inherited(self, own: list[bool]) -> list[bool]:
        """Per number, whether it or anything around it has the property ``own``."""
        found = own[:]
        for i, parent in enumerate(self.parent):
            found[i] = found[i] or found[parent]
        return found


def in_main_part(page: Page, never: list[bool], in_article: list[bool]) -> list[bool]:
    """What the markup doesn't rule out.  An element around the article, or around
    most of the text if no article is marked, rules out nothing."""
    parent, blocks = page.parent, [i for i, text in enumerate(page.text) if text and not never[i]]
    limits = [s in (NO_PART, WRAPPER) for s in page.standing]
    ruled_out = page.inherited(limits)
    if not any(in_article[i] and not ruled_out[i] for i in blocks):
        size, depth = [0] * len(parent), [0] * len(parent)
        for i in blocks:
            size[i] = len(page.text[i])
        for i in range(len(parent) - 1, 0, -1):
            size[parent[i]] += size[i]
        for i in range(1, len(parent)):
            depth[i] = depth[parent[i]] + limits[i]
        articles = [i for i, marked in enumerate(page.article) if marked and size[i]]
        if articles:
            around = min(articles, key=lambda a: (depth[parent[a]], -size[a]))
            while around := parent[around]:
                limits[around] = False
        else:
            limits = [x and not (page.standing[i] == WRAPPER and 2 * size[i] > size[0]) for i, x in enumerate(limits)]
        ruled_out = page.inherited(limits)
    return [not x for x in ruled_out]


def branches(html: str | None) -> tuple[int, dict[int, tuple[int, int]]]:
    """A digest of the page's text, and by style path digests of what its branches outside the article say and of their markup."""
    page = Page(html or "")
    never, in_article = page.inherited([s == NEVER for s in page.standing]), page.inherited(page.article)
    content, markup = [0] * len(page.parent), [0] * len(page.parent)
    nodes: dict[int, tuple[int, int]] = {}
    for i in range(len(page.parent) - 1, -1, -1):
        if never[i]:
            continue
        if page.text[i]:
            content[i] = xxhash.xxh64_intdigest(page.text[i])
        if not content[i]:
            continue
        if page.judged[i] and not in_article[i]:
            before = nodes.get(page.path[i], (0, 0))
            nodes[page.path[i]] = ((before[0] * BASE + content[i]) & MASK, (before[1] * BASE + markup[i] + 1) & MASK)
        if i:
            above = page.parent[i]
            content[above] = (content[above] * BASE + content[i]) & MASK
            markup[above] = (markup[above] * BASE + markup[i] + page.path[i] + 1) & MASK
    return content[0], nodes


def page_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signed = lambda x: x - (1 << 63)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            rows = []
            for site, html in zip(part["site"].to_pylist(), part["html"]):
                page, nodes = branches(html.as_py())
                rows += [(site, signed(page), signed(node), signed(content), signed(markup)) for node, (content, markup) in nodes.items()]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["site", "page", "node", "content", "markup"])


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """(site, nodes): the style paths of each site whose content and markup hardly vary, given (site, html).

    Importance is the exponential of the entropy, that is the number of different
    things said if all were equally frequent, as a share of the pages.  Pages with
    the same text count once.
    """
    seen = pages.mapInArrow(page_branches, "site string, page long, node long, content long, markup long").dropDuplicates(["site", "page", "node"])
    facets = F.inline(F.array(*(F.struct(F.lit(i).alias("facet"), F.col(c).alias("value")) for i, c in enumerate(("content", "markup")))))
    counts = seen.select("site", "node", facets).groupBy("site", "node", "facet", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.groupBy("site", "node", "facet")
        .agg(F.exp(-F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("importance"))
        .groupBy("site", "node")
        .agg(F.max("importance").alias("importance"))
        .where(F.col("importance") < LEAST_IMPORTANCE + 1e-9)
        .groupBy("site")
        .agg(F.collect_list("node").alias("nodes"))
    )


def main_text(html: str | None, removed: set[int]) -> str:
    """The page's text without the branches at the ``removed`` style paths, unless they are all it has."""
    page = Page(html or "")
    never, in_article = page.inherited([s == NEVER for s in page.standing]), page.inherited(page.article)
    main = in_main_part(page, never, in_article)
    blocks = [i for i, text in enumerate(page.text) if text and main[i] and not never[i]]
    blocks = [i for i in blocks if in_article[i]] or blocks
    if removed:
        gone = page.inherited([j and not a and p - (1 << 63) in removed for j, a, p in zip(page.judged, in_article, page.path)])
        blocks = [i for i in blocks if in_article[i] or not gone[i]] or blocks
    return "\n".join(page.text[i] for i in blocks)


def extract(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with their main text in the column ``into``, in place of any
    of this name.  A NULL page has the empty text.  Pages without a host form
    one site.  An empty table stays empty; texts have no length limit."""
    site, nodes = free_name(pages, "site"), free_name(pages, "nodes")
    host = F.lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    noise = stored(unimportant_nodes(pages.select(host.alias("site"), F.col(html).alias("html"))), "site-noise")
    text_of = F.pandas_udf(
        lambda html, nodes: html.combine(nodes, lambda h, n: main_text(h, set() if n is None else set(n))), "string"
    )
    joined = pages.withColumn(site, host).join(noise.select(F.col("site").alias(site), F.col("nodes").alias(nodes)), site, "left")
    return joined.withColumn(into, text_of(F.col(html), F.col(nodes))).drop(site, nodes)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract(table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
