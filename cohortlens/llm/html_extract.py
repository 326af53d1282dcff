"""Extract the main text of web pages by wrapper induction.

Pages of one host are made from one template.  Each page's tree of block
elements is aligned with that of a reference page of its host by simple tree
matching, which pairs as many nodes as it can while keeping their order and
nesting.  Nodes that say the same on nearly all pages of the host are template;
the others are slots that hold content.  Elements that are navigation,
adverts and the like by their own tag or class are never content, so a host
with few pages is handled as well.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F, types as T

from cohortlens.llm.url_filter import url_host
from cohortlens.session import scratch_path

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)",
    re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

# Blocks nested deeper than this count as parts of the block around them, unless they are set aside or the article.
MAX_DEPTH = 150
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that start a block of text.
BLOCKS = {
    "html", "head", "body", "address", "article", "aside", "blockquote", "button", "caption", "center", "dd", "details",
    "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hgroup", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "search",
    "section", "select", "summary", "svg", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that end when another of their kind starts beside them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "menu"}
# Elements, and names in class, id and role, that mark what is not the article.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "search"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "widget"}
# What such a name may be joined with: site-footer is one, has-sidebar and category-social are not.
PLACE_WORDS = {
    "area", "bar", "block", "bottom", "box", "buttons", "container", "global", "inner", "links", "list", "main", "page",
    "posts", "primary", "secondary", "section", "site", "slot", "top", "wrapper"}


@dataclass(eq=False)
class Node:
    """A block element: its label, whether it is set aside, its parts in page order."""

    label: str
    aside: bool
    main: bool = False
    parts: list = field(default_factory=list)
    shape: int = 0
    size: int = 1
    place: int = -1

    @property
    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]

    def own_text(self) -> str:
        return " ".join(part for part in self.parts if isinstance(part, str))


def _is_aside(name: str) -> bool:
    parts = set(re.split(r"[-_]+", name))
    return bool(parts & ASIDE_WORDS) and parts <= ASIDE_WORDS | PLACE_WORDS


@lru_cache(4096)
def _kind(tag: str, attributes: str) -> tuple[str, bool, bool]:
    names = " ".join(filter(None, (part for found in _NAMES.findall(attributes) for part in found))).lower()
    words = set(_WORD.findall(names))
    main = tag in ("article", "main") or "main" in words and "role" in attributes.lower()
    aside = tag in ASIDE_TAGS or tag not in ("html", "body", "main", "article") and any(map(_is_aside, names.split()))
    return f"{tag} {' '.join(sorted(words))}".strip(), aside, main and not aside


def parse(page: str) -> Node:
    """The tree of a page's block elements; inline elements become part of the text.

    What holds the page's only articles is not set aside, whatever its name.
    """
    root = Node("", False)
    around: dict[str, list[list[Node]]] = {"article": [], "main": []}
    stack, tags = [root], [""]
    pieces: list[str] = []

    def flush() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text:
            stack[-1].parts.append(text)
        pieces.clear()

    at = 0
    while True:
        token = _TOKEN.search(page, at)
        pieces.append(page[at:token.start()] if token else page[at:])
        if token is None:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if tag in BLOCKS and tag in tags:
                flush()
                keep = next(back for back in range(len(tags) - 1, 0, -1) if tags[back] == tag)
                del stack[keep:], tags[keep:]
            elif tag == "p":
                flush()
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            flush()
            if tags[-1] == "p":
                stack.pop()
                tags.pop()
            for back in range(len(tags) - 1, 0, -1) if tag in SIBLINGS else ():
                if tags[back] in SCOPES:
                    break
                if tags[back] in SIBLINGS.get(tag, ()):
                    del stack[back:], tags[back:]
                    break
            label, aside, main = _kind(tag, token[3])
            # Within an article a header holds its title.
            aside = aside or tag == "header" and not any(n.main for n in stack)
            if tag in around:
                around[tag].append([n for n in stack if n.aside])
            tags.append(tag)
            above = stack[-1]
            if len(stack) > MAX_DEPTH and (above.aside or not aside and (above.main or not main)):
                # The end tag still needs its counterpart.
                stack.append(above)
                continue
            node = Node(label, aside, main)
            stack[-1].parts.append(node)
            stack.append(node)
        elif tag == "hr":
            flush()
    flush()
    for holders in around.values():
        if all(holders):
            for node in (n for nodes in holders for n in nodes):
                node.aside = False
    return root


def _measure(node: Node, nodes: list[Node]) -> None:
    """Number the nodes in page order and give equal trees equal shapes."""
    waiting = [(node, False)]
    while waiting:
        node, done = waiting.pop()
        if done:
            node.size = 1 + sum(child.size for child in node.children)
            node.shape = hash((node.label, *(child.shape for child in node.children)))
        else:
            node.place = len(nodes)
            nodes.append(node)
            waiting.append((node, True))
            waiting += [(child, False) for child in reversed(node.children)]


def _pairs(a: list[Node], b: list[Node], scores: dict) -> list[tuple[int, int]]:
    """Pair children in order so that the paired trees share the most nodes."""
    head = 0
    while head < min(len(a), len(b)) and a[head].shape == b[head].shape:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail].shape == b[-1 - tail].shape:
        tail += 1
    rows, columns = a[head:len(a) - tail], b[head:len(b) - tail]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, x in enumerate(rows, 1):
        for j, y in enumerate(columns, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + shared_nodes(x, y, scores))
    found, i, j = [], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((head + i, head + j))
    ends = [(len(a) - k, len(b) - k) for k in range(tail, 0, -1)]
    return [(k, k) for k in range(head)] + found[::-1] + ends


def shared_nodes(a: Node, b: Node, scores: dict) -> int:
    """How many nodes simple tree matching pairs in two trees."""
    if a.label != b.label:
        return 0
    if a.shape == b.shape:
        return a.size
    key = (a.shape, b.shape)
    if key not in scores:
        x, y = a.children, b.children
        scores[key] = 1 + sum(shared_nodes(x[i], y[j], scores) for i, j in _pairs(x, y, scores))
    return scores[key]


def align(page: Node, reference: Node) -> dict[Node, Node]:
    """The node of ``reference`` that each node of ``page`` is paired with."""
    for tree in (page, reference):
        if tree.place < 0:
            _measure(tree, [])
    paired, waiting, scores = {}, [(page, reference)], {}
    while waiting:
        a, b = waiting.pop()
        paired[a] = b
        x, y = a.children, b.children
        waiting += [(x[i], y[j]) for i, j in _pairs(x, y, scores) if x[i].label == y[j].label]
    return paired


def main_text(page: Node, template: set[Node]) -> str:
    """The blocks outside ``template`` and outside what is set aside, one per line.

    If the page marks articles, only their blocks count, and all of them: a
    heading that every recipe of a host has belongs to each recipe.
    """
    def blocks(skip: set[Node]) -> str:
        inside, outside = [], []
        waiting: list[tuple] = [(page, False, False)]
        while waiting:
            part, main, constant = waiting.pop()
            if isinstance(part, str):
                if not constant:
                    (inside if main else outside).append(part)
            elif not part.aside:
                inner = main or part.main
                waiting += [(p, inner, part in skip and not inner) for p in reversed(part.parts)]
        return "\n".join(inside or outside)
    # A page that says nothing of its own, such as a copy, keeps what it says.
    return blocks(template) or blocks(set())


@lru_cache(256)
def _reference(page: str) -> tuple[Node, list[Node]]:
    tree, nodes = parse(page), []
    _measure(tree, nodes)
    return tree, nodes


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _constants(pages: pa.Array, references: pa.Array) -> pa.Array:
    """The numbers of the reference's nodes whose text the page repeats."""
    out = []
    for page, reference in zip(pages.to_pylist(), references.to_pylist()):
        tree, _ = _reference(reference)
        pairs = align(parse(page or ""), tree)
        out.append([b.place for a, b in pairs.items() if (text := b.own_text()) and a.own_text() == text])
    return pa.array(out, pa.list_(pa.int32()))


@F.arrow_udf(T.StringType())
def _extracted(pages: pa.Array, references: pa.Array, constants: pa.Array) -> pa.Array:
    out = []
    for page, reference, numbers in zip(pages.to_pylist(), references.to_pylist(), constants.to_pylist()):
        tree, template = parse(page or ""), set()
        if reference is not None and numbers:
            other, nodes = _reference(reference)
            fixed = {nodes[n] for n in numbers}
            template = {a for a, b in align(tree, other).items() if b in fixed and a.own_text() == b.own_text()}
        out.append(main_text(tree, template))
    return pa.array(out, pa.string())


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back, so that Spark joins it by its true size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", min_pages: int = 5,
                      constant_share: float = 0.8) -> DataFrame:
    """Replace each page's HTML by ``text``, its main text.

    Blocks are in page order, one per line, with character references decoded
    and white space turned into single spaces.  Text is template if at least
    ``constant_share`` of a host's pages repeat it in the same place; hosts with
    fewer than ``min_pages`` have no template.  A NULL or empty page has an
    empty text; pages without a url share the empty host.  ``text`` replaces a
    column of that name.
    """
    own = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("_own"),
                        url_host(F.col(f"`{url_col}`")).alias("_host"), F.col(f"`{html_col}`").alias("_html"))
    filled = rows.where("_html <> ''")
    chosen = (filled.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"), F.min(F.xxhash64("_html")).alias("_hash"))
              .where(F.col("_pages") >= min_pages))
    chosen = _stored(chosen, "hosts")
    references = _stored(
        filled.withColumn("_hash", F.xxhash64("_html")).join(chosen, ["_host", "_hash"])
        .groupBy("_host", "_pages").agg(F.max("_html").alias("_reference")), "references")
    repeated = (filled.join(references, "_host")
                .select("_host", "_pages", "_reference", F.explode(_constants("_html", "_reference")).alias("_node"))
                .groupBy("_host", "_pages", "_node").count()
                .where(F.col("count") >= constant_share * F.col("_pages"))
                .groupBy("_host").agg(F.sort_array(F.collect_list("_node")).alias("_nodes")))
    wrappers = _stored(references.join(repeated, "_host", "left").select("_host", "_reference", "_nodes"), "wrappers")
    return rows.join(wrappers, "_host", "left").select(
        *(F.col("_own").getField(c).alias(c) for c in own), _extracted("_html", "_reference", "_nodes").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
