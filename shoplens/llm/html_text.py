"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never main text.
DROPPED = frozenset("head script style noscript template iframe object svg canvas nav footer aside "
                    "form button select textarea dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Names in an element's class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice notices paywall popup promo promoted promotion recommended related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that mark reader comments, also by an id inside an article.
READERS = frozenset("comment comments disqus replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Words that only place or shape what a longer name is about, as in ``site-footer`` or ``ad-slot``.
PLACING = frozenset(
    "area bar block bottom box button buttons container content form global group inner item items left links list "
    "main outer page panel post primary right secondary section site slot top unit wrap wrapper".split())
#: Start tags that end an open element: those they end, and those that shield it.
ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}
HOLDERS = frozenset("body article section main div td th blockquote table".split())
SHIELDS, PARAGRAPH, NOTHING = HOLDERS | {"li"}, frozenset(["p"]), frozenset()
NEVER_FURNITURE = frozenset(["body", "article", "main"])
NAME = re.compile(r"[^\W_]+")
#: The attributes that name what an element is for.
NAMING = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("|'|)(.*?)(?:\2|$)(?=[\s/>]|$)""", re.I | re.S)
#: A comment, a declaration, a tag, or a tag with a quote that never ends.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>"""
    r"""|</?(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^'">]|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?(?P<broken>[a-z][^\s/>]*+)[^>]*+>""", re.I | re.S)
#: Elements whose content is not markup, and where they end.
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}


@dataclass(eq=False, slots=True)
class Node:
    """An element with its text and child elements in page order, and what they add up to."""

    tag: str
    parent: Node | None = None
    dropped: bool = False
    doubtful: bool = False  # dropped, unless it turns out to hold the article
    parts: list = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    in_article: bool = False
    in_link: bool = False


def _is_furniture(attrs: str, part_of_article: bool) -> bool:
    """Whether a whole name is about furniture; ``has-sidebar`` or ``share-price`` are about something else.

    The id of an article's part is a place to link to and may name any topic.
    """
    for attribute, _, value in NAMING.findall(attrs):
        names = READERS if part_of_article and attribute.lower() == "id" else FURNITURE
        for name in value.lower().split():
            words = {w for w in NAME.findall(name) if not w[0].isdigit()} - PLACING
            if words and words <= names:
                return True
    return False


class _Builder:
    """Builds the element tree, closing elements whose end tag is left out."""

    def __init__(self, html: str):
        self.root = self.open = Node("html")
        self.has_body, self.doubtful, at = False, [], 0
        while match := MARKUP.search(html, at):
            self._text(html[at:match.start()])
            at = match.end()
            tag = (match["tag"] or match["broken"] or "").lower()
            if tag and match[0][1] == "/":
                self._end(tag)
            elif tag:
                self._start(tag, match["attrs"] or "")
                if tag in RAW:
                    end = RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
        self._text(html[at:])
        if self.doubtful:
            self._keep_article()

    def _text(self, data: str) -> None:
        if data:
            self.open.parts.append(unescape(data) if "&" in data else data)

    def _start(self, tag: str, attrs: str) -> None:
        if tag == "html" or tag == "body" and self.has_body:
            return
        self.has_body |= tag == "body"
        if tag not in INLINE:
            self._close(PARAGRAPH, SHIELDS)
            if tag in ENDS:
                self._close(*ENDS[tag])
        dropped = tag in DROPPED or tag == "header" and not self.open.in_article
        doubtful = tag == "form"
        if attrs and not dropped and tag not in NEVER_FURNITURE and tag not in HEADINGS:
            dropped = doubtful = _is_furniture(attrs, tag == "section" and self.open.in_article)
        node = Node(tag, self.open, dropped, doubtful, in_article=self.open.in_article or tag in ("article", "main"),
                    in_link=self.open.in_link or tag == "a")
        if doubtful:
            self.doubtful.append(node)
        self.open.parts.append(node)
        if tag not in VOID:
            self.open = node

    def _keep_article(self) -> None:
        """Keep doubtful elements that hold the page's only articles, or its text.

        A form is the page itself when it holds most of the text outside links. Reader comments
        can be longer than the article, so other elements must leave no such text without them.
        """
        marked = any(n.tag in ("article", "main") for n in _postorder(self.root))
        text, articles = {}, set()
        for node in _postorder(self.root, doubtful=True):
            inside = [p for p in node.parts if isinstance(p, Node)]
            text[node] = 0 if node.tag == "a" else (sum(len(p.strip()) for p in node.parts if isinstance(p, str))
                                                    + sum(text.get(p, 0) for p in inside))
            if node.tag in ("article", "main") or any(p in articles for p in inside):
                articles.add(node)
        for node in self.doubtful:
            if node in articles and not marked or node.tag == "form" and text.get(node, 0) * 2 > text[self.root]:
                node.dropped = False
        if not any(isinstance(p, str) and p.strip() for n in _postorder(self.root) if not n.in_link for p in n.parts):
            for node in self.doubtful:
                node.dropped = False

    def _end(self, tag: str) -> None:
        if tag not in VOID and tag not in ("html", "body"):
            self._close(frozenset([tag]), NOTHING if tag in HOLDERS else HOLDERS)

    def _close(self, tags: frozenset, shields: frozenset) -> None:
        """Close the innermost open element of ``tags``, unless one of ``shields`` is inside it."""
        node = self.open
        while node.parent and node.tag not in tags:
            if node.tag in shields:
                return
            node = node.parent
        if node.parent:
            self.open = node.parent


def _postorder(root: Node, doubtful: bool = False) -> list[Node]:
    """The elements that aren't dropped, children before parents; deep pages need no recursion.

    With ``doubtful``, those that may yet turn out to hold the article are among them.
    """
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += [p for p in node.parts if isinstance(p, Node) and (not p.dropped or doubtful and p.doubtful)]
    return order[::-1]


def _measure(root: Node) -> list[Node]:
    """Set every element's counts, composite text density and sum of child densities."""
    nodes = _postorder(root)
    for node in nodes:
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part)
            elif not part.dropped:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    page_links = root.link_chars / max(1, root.chars)
    for node in nodes:
        if node.chars:
            tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
            base = log(node.chars * links / max(1, node.chars - node.link_chars) + page_links * node.chars + e)
            node.density = node.chars / tags * max(0.0, log(node.chars * tags / (links * link_tags)) / log(base + 1))
        node.density_sum = sum(p.density for p in node.parts if isinstance(p, Node) and not p.dropped)
    return nodes


def _main_element(root: Node) -> Node:
    """The holder with the largest density sum, or one around it, without what doesn't belong.

    The least density on the path from that holder up to the body is the threshold: an
    element that holds the path is widened to when it is marked as the article, or when
    another of its parts reaches the threshold. It is also widened to for headings and
    paragraphs right before the text, such as a headline, which come without their neighbours.
    Parts that are mostly links never count and are left out.
    """
    nodes = _measure(root)
    holders = [n for n in nodes if n.tag in HOLDERS and n.chars] or [root]
    best = inner = max(reversed(holders), key=lambda n: n.density_sum)
    path, node = [], best
    while node.parent:
        node = node.parent
        path.append(node)
    threshold = min([best.density, *(n.density for n in path if n.tag != "html")])
    passed = []  # parts beside the text in elements that were not widened to
    for outer in path:
        beside = [p for p in outer.parts if isinstance(p, Node) and not p.dropped and p is not inner]
        own = [p for p in beside if p.link_chars * 2 <= p.chars]
        before = {id(p) for p in outer.parts[:next(i for i, p in enumerate(outer.parts) if p is inner)]}
        lead = [p for p in own if id(p) in before and p.chars and (p.tag in HEADINGS or p.tag == "p")]
        inner = outer
        passed += beside
        if outer.tag in ("article", "main"):
            left_out = []
        elif any(p.density >= threshold for p in own):
            left_out = [p for p in passed if p.link_chars * 2 > p.chars]
        elif lead:
            left_out = [p for p in passed if p not in lead]
        else:
            continue
        for part in left_out:
            part.dropped = part.tag not in INLINE
        best, passed = outer, []
    return best


def _blocks(root: Node) -> list[str]:
    """The text of an element, one string per block, with white space turned into single spaces."""
    blocks, text, todo = [], [], [root]

    def flush() -> None:
        if line := " ".join("".join(text).split()):
            blocks.append(line)
        text.clear()

    while todo:
        part = todo.pop()
        if part is None:
            flush()
        elif isinstance(part, str):
            text.append(part)
        elif part.tag == "br":
            text.append(" ")
        elif not part.dropped:
            edge = [] if part.tag in INLINE else [None]
            todo += [*edge, *reversed(part.parts), *edge]
    flush()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page as text, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are cut off by their element or its class, id or role, unless a form or an element
    so named holds the page's only article or its text. Of what is left, every
    element gets a density, its characters per tag, lowered by links, and the element whose
    children's densities sum up to most is the article. Broken markup is repaired as
    browsers do for left-out end tags. NULL, empty and text-free pages give an empty string.
    """
    if not html:
        return ""
    return "\n".join(_blocks(_main_element(_Builder(html).root)))


def extracted_text(html: Column | str) -> Column:
    """Column form of :func:`main_text`."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)
    return extract(html)


def run_html_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return (pages.select("page_id", "url", extracted_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
