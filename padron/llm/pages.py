"""Main text of web pages by composite text density.

For every element of a page the density is its characters per tag, adjusted for how many of
them are links: text-heavy elements with few links score high, menus score low. An element's
sum of its children's densities is highest where the content hangs together. The
threshold is the lowest density on the path from the body to the densest element; the smallest
element around that one and all texts that reach the threshold holds the main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import map_columns, read_corpus

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol optgroup option p pre section select summary table"
    " tbody td tfoot th thead tr ul".split()
)
# Elements that never hold main text.
OUTSIDE = frozenset(
    "script style noscript template iframe object svg canvas nav footer aside form button select textarea head title"
    " dialog menu".split()
)
# Whole class names, ids and roles of page furniture. Longer names that only contain such a word say nothing.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts ad-banner ad-container ad-slot ad-wrapper adsbygoogle banner breadcrumb breadcrumbs complementary contentinfo"
    " footer site-footer page-footer site-header page-header masthead menu main-menu nav-menu mobile-menu modal nav main-nav site-nav top-nav nav-bar navbar"
    " navigation main-navigation site-navigation post-navigation newsletter newsletter-signup notice popup promo related related-articles related-links"
    " related-posts related-stories search search-box search-form share share-bar share-buttons share-links sharing sidebar side-bar left-sidebar"
    " right-sidebar sidebar-left sidebar-right social social-icons social-links social-media social-share sponsor sponsored sponsored-content subscribe"
    " subscribe-form toolbar widget widget-area".split()
)
# The same for readers' comments and consent notices, which are none of the page's text however long they are.
FOREIGN = frozenset(
    "comment comments comment-form comment-list comment-section comments-area comments-section disqus disqus_thread consent cookie cookies cookie-banner"
    " cookie-bar cookie-consent cookie-notice".split()
)
# A name with this word among its parts is a sign of readers' comments, unless the element holds most of the text.
_COMMENTS = re.compile(r"(?:^|[-_])comments?(?:[-_]|$)")
# A marked element with this many characters outside links, and most of the page's, is text after all.
HEAVY_CHARS = 250
# An open element of these kinds ends where one of the listed kinds starts.
_ENDS_PARAGRAPH = BLOCKS - {"br", "option", "optgroup", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "body"}
IMPLIED_END = {
    "p": _ENDS_PARAGRAPH,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option", "optgroup"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "head": {"body"},
}
SECTIONS = frozenset({"article", "main", "section"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})


class Node:
    """An element with the text and elements inside it, in page order."""

    __slots__ = ("tag", "parent", "inside", "outside", "marked", "replies", "article", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, outside: bool) -> None:
        self.tag, self.parent, self.outside, self.marked, self.replies = tag, parent, outside, False, False
        # The article around this element.
        self.article: Node | None = parent and (parent if parent.tag == "article" else parent.article)
        self.inside: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None, False)
        self.nodes = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        while self.open.parent and tag in IMPLIED_END.get(self.open.tag, ()):
            self.open = self.open.parent
        # The id of a heading, or of a section of an article, names its subject.
        named = tag in HEADINGS or tag == "section" and self._within(SECTIONS)
        marks = {w for k, v in attrs if v and (k in ("class", "role") or k == "id" and not named) for w in v.lower().split()}
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        # A page's own header is furniture; an article's header holds its heading.
        furniture = tag in OUTSIDE or hidden or tag == "header" and not self._within(SECTIONS)
        may_be_marked = tag not in ("body", "article", "main")
        node = Node(tag, self.open, self.open.outside or furniture or may_be_marked and not marks.isdisjoint(FOREIGN))
        node.marked = may_be_marked and not marks.isdisjoint(FURNITURE)
        node.replies = may_be_marked and any(map(_COMMENTS.search, marks)) or tag == "article" and not marks.isdisjoint(FOREIGN)
        self.open.inside.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.open
        while node.parent and node.tag != tag:
            # A stray end tag inside a cell or section does not close what is around it.
            if node.tag in ("td", "th", "article", "section", "div") and tag not in BLOCKS:
                return
            node = node.parent
        if node.parent:
            self.open = node.parent

    def handle_data(self, data: str) -> None:
        self.open.inside.append(data)

    def _within(self, tags: frozenset) -> bool:
        node = self.open
        while node:
            if node.tag in tags:
                return True
            node = node.parent
        return False


def _leave_out_marked(nodes: list[Node]) -> None:
    """Put marked elements outside the text, except those that hold most of it, and the articles that answer another one."""
    nested = [n for n in nodes if n.tag == "article" and n.article]
    if not nested and not any(n.marked or n.replies for n in nodes):
        return
    plain = {}
    for node in reversed(nodes):
        plain[node] = 0 if node.outside or node.tag == "a" else sum(
            len("".join(part.split())) if isinstance(part, str) else plain[part] for part in node.inside
        )
    # An article with a text of its own is not made up of the articles inside it: those are comments or previews.
    inner = Counter()
    for node in nested:
        inner[node.article] += plain[node]
    answers = {n for n in nested if plain[n.article] - inner[n.article] >= min(HEAVY_CHARS, inner[n.article])}
    for node in nodes:
        minor = 2 * plain[node] <= plain[nodes[0]]
        left_out = node in answers or node.replies and minor or node.marked and (minor or plain[node] < HEAVY_CHARS)
        node.outside = node.outside or node.parent is not None and node.parent.outside or left_out


def _measure(nodes: list[Node]) -> None:
    """Characters, tags and densities of every element, from the leaves up."""
    for node in reversed(nodes):
        for part in node.inside:
            if isinstance(part, str):
                node.chars += 0 if node.outside else len("".join(part.split()))
            elif not part.outside:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    body_ratio = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if not node.chars or node.outside:
            continue
        plain, links = max(node.chars - node.link_chars, 1), max(node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + body_ratio * node.chars + math.e)
        odds = node.chars / links * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = node.chars / max(node.tags, 1) * max(math.log(max(odds, 1)) / math.log(max(base, 1 + 1e-9)), 0.0)
    for node in nodes:
        if node.parent:
            node.parent.density_sum += node.density


def _above(node: Node | None) -> list[Node]:
    """The element and those around it, from the page down."""
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path[::-1]


def _main_parts(nodes: list[Node]) -> list[Node | str]:
    """The smallest element around all dense texts, or the article around it, with the headings that stand before it."""
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    densest = max(nodes, key=lambda n: n.density_sum)
    if not densest.density_sum:
        return [body]
    around = _above(densest)
    threshold = min([densest.density, *(n.density for n in around[around.index(body) + 1 if body in around else 0 :])])
    for node in nodes:
        if node.density >= threshold and not node.outside and any(isinstance(part, str) and not part.isspace() for part in node.inside):
            around = [a for a, b in zip(around, _above(node)) if a is b]
    # Short paragraphs may stand beside the dense part: take the article that holds it.
    main = next((n for n in reversed(around) if n.tag in ("article", "main")), None)
    if main or not around[-1].parent:
        return [main or around[-1]]
    beside = around[-1].parent.inside
    end = next(i for i, part in enumerate(beside) if part is around[-1])
    heading = [not isinstance(part, str) and part.tag in HEADINGS for part in beside[:end]]
    start = max((i for i, h in enumerate(heading) if h), default=end)
    while start and (heading[start - 1] or isinstance(beside[start - 1], str) and beside[start - 1].isspace()):
        start -= 1
    return beside[start : end + 1]


def _blocks(parts: list[Node | str]) -> list[str]:
    """The texts of the blocks in some parts of a page, in page order, white space turned into single spaces."""
    blocks, text, todo = [], [], parts[::-1]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            text.append(part)
        elif part is None:
            blocks.append("".join(text))
            text = []
        elif not part.outside:
            block = part.tag in BLOCKS
            if block:
                blocks.append("".join(text))
                text = []
            todo += [None] * block + part.inside[::-1]
    blocks.append("".join(text))
    return [b for b in (" ".join(b.split()) for b in blocks) if b]


def main_text(html: str | None) -> str:
    """The main text of a page; empty for null, blank or contentless pages."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _leave_out_marked(tree.nodes)
    _measure(tree.nodes)
    return " ".join(_blocks(_main_parts(tree.nodes)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Null, empty and contentless pages get an empty text. Unclosed and misnested tags are
    read as browsers do in the common cases. Whole pages are read; repeated rows are
    treated alike; other columns are ignored.
    """

    def extract(ids: list, urls: list, pages: list) -> list:
        texts = [main_text(p) for p in pages]
        return [ids, urls, texts, [len(t) for t in texts]]

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
    return map_columns(pages.select(F.col("page_id").cast("bigint"), "url", "html"), extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return extract_pages(read_corpus(spark, tables_dir, "pages", "page_id", "url", "html"))
