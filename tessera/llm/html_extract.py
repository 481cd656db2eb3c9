"""The main text of web pages by composite text density.

A page becomes a tree of block elements. Every node's density is its characters per tag, raised or
lowered by how few or many of them are links. The node whose children have the largest sum of
densities is the heart of the text; the lowest density on its path to the body is the threshold for
what else is content. In every other part that reaches it, the node with the largest sum is taken too.
An ``article`` that is mostly taken is taken whole, and so are headings right before taken parts.

Parts that by element or name can't be article text (menus, page headers and footers, sidebars,
notices, adverts, forms, scripts, reader comments) are cut before densities are taken. A name cuts by
itself only if all its words tell the same (``ad-box``, not ``ad-hoc``); otherwise, and for words that
articles use as well, it cuts parts that are mostly links. It never cuts what holds the page's main
element, its largest article or most of their text (of the page's text where it has neither).

Paragraphs without links that directly follow taken text stay with it, however short they are.

Defined results: null, empty and text-less pages give an empty text; unclosed and misplaced tags are
closed as browsers do it for paragraphs, list items and table parts; text without any tags is one
block; repeated rows get equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.columns import append_columns

# No part of a tag goes past the next "<" outside quotes, so tags that are never closed cost no second search.
TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>?|<[!?/][^<>]*+>?""",
    re.DOTALL,
)
#: A character's number, of which eight digits tell that there is no such character.
NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is read up to their end tag, whatever it looks like.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noframes"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements and name parts that mark what isn't article text.
CUT = RAW | set("head nav aside footer form button select option datalist template svg canvas object audio video dialog menu".split())
CUT_NAMES = set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr popup modal overlay sidebar sidebars comment comments disqus respond replies menu menus nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager footer masthead share sharing newsletter "
    "subscribe subscription signup login widget toolbar skip complementary contentinfo".split()
)
#: Name parts of both menus and content.
VAGUE_NAMES = set("notice notices social related recommended search alert".split())
#: Name parts that say where or how something stands, not what it is.
PLACE_NAMES = set(
    "area bar block body bottom box button buttons col column container content footer form global group header holder inner "
    "item items js left link links list main outer page panel primary right row secondary section site slot top unit wrap wrapper".split()
)
COPYRIGHT = re.compile(r"\s*(?:©|\(c\)|copyright\b)", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An opening tag closes these open elements first.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
SCOPES = {"ul", "ol", "dl", "table", "body"}


class Node:
    __slots__ = (
        "tag", "parent", "block", "depth", "parts", "cut", "named", "sure", "kept", "best",
        "chars", "tags", "link_chars", "link_tags", "density", "total",
    )

    def __init__(self, tag: str, parent: Node | None, attributes: str = "", cut: bool = False):
        self.tag, self.parent = tag, parent
        self.block: Node = parent.block if parent and self.inline else self
        self.depth = parent.depth + 1 if parent else 0
        self.cut = cut or bool(parent) and parent.cut
        self.named, self.sure = _names(tag, attributes)
        self.parts: list[Node | str] = []
        self.kept, self.best = False, self
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.total = 0.0

    @property
    def inline(self) -> bool:
        return self.tag not in BLOCKS and self.tag not in CUT

    def nodes(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


def _names(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's names speak against it, and whether one of them does so by all its words."""
    named = sure = False
    if attributes and tag not in ("html", "body", "article", "main"):
        for found in NAMES.finditer(attributes):
            for name in (found[1] or found[2] or found[3] or "").split():
                words = {part.lower() for part in PART.findall(name)}
                named |= not words.isdisjoint(CUT_NAMES | VAGUE_NAMES)
                sure |= not words.isdisjoint(CUT_NAMES) and words <= CUT_NAMES | VAGUE_NAMES | PLACE_NAMES
    return named, sure


class Tree:
    """A page's nodes while it is read. ``at`` is the innermost open one.

    The open nodes are listed by tag, so that a tag's partner is found without a climb through all
    nodes that it stands in; every node is left once.
    """

    def __init__(self) -> None:
        self.root = self.at = Node("body", None)
        self.opened: defaultdict[str, list[Node]] = defaultdict(list)

    def enter(self, tag: str, attributes: str) -> None:
        self.at = self.add(tag, attributes)
        self.opened[tag].append(self.at)

    def add(self, tag: str, attributes: str) -> Node:
        node = Node(tag, self.at, attributes, self.is_cut(tag, attributes))
        self.at.parts.append(node)
        return node

    def leave(self, node: Node) -> None:
        """Close an open node and all in it."""
        while self.at.depth >= node.depth and self.at.parent:
            self.opened[self.at.tag].pop()
            self.at = self.at.parent

    def innermost(self, tags: Iterable[str], below: int = 0) -> list[Node]:
        """The innermost open node of each tag, if it is deeper than ``below``."""
        return [self.opened[tag][-1] for tag in tags if self.opened.get(tag) and self.opened[tag][-1].depth > below]

    def is_cut(self, tag: str, attributes: str) -> bool:
        if tag in CUT:
            return True
        if tag == "header":  # a page's header, unless it holds an article's title
            return not self.innermost(("article", "main"))
        return tag not in ("html", "body", "article", "main") and bool(HIDDEN.search(attributes))

    def make_room(self, tag: str) -> None:
        """Close what ends where a block with this tag begins."""
        block = self.at.block
        if block.parent and (block.tag == "p" or block.tag in HEADINGS and tag in HEADINGS):
            self.leave(block)
        if tag in CLOSES:
            scope = max((node.depth for node in self.innermost(SCOPES)), default=0)
            if ended := self.innermost(CLOSES[tag], scope):
                self.leave(min(ended, key=lambda node: node.depth))


def _unescaped(text: str) -> str:
    return unescape(NUMBER.sub(r"&#\1", text)) if "&" in text else text


def parse(html: str) -> Node:
    """The page's block elements as a tree, with its text and links counted."""
    tree = Tree()
    links, position, size = 0, 0, len(html)
    while position < size:
        tag = TOKEN.search(html, position)
        start = tag.start() if tag else size
        at = tree.at
        if start > position and not at.cut:
            text = _unescaped(html[position:start])
            at.parts.append(text)
            count = len(text) - text.count(" ")
            at.chars += count
            at.link_chars += count if links else 0
        if not tag:
            break
        position = tag.end()
        name, attributes = (tag[2] or tag[5] or "").lower(), tag[3] or tag[6] or ""
        if not name:
            continue
        is_block = name in BLOCKS or name in CUT
        if tag[1] or tag[4]:
            if name == "a":
                links = max(0, links - 1)
            elif ended := tree.innermost([name], 0 if is_block else at.block.depth):
                tree.leave(ended[0])
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.IGNORECASE).search(html, position)
            position = end.start() if end else size
        elif name in ("html", "body"):
            continue
        elif is_block:
            links = 0
            tree.make_room(name)
            if name == "hr":
                tree.add(name, attributes)
            else:
                tree.enter(name, attributes)
        elif name not in VOID and name not in ("a", "td", "th") and (
            tree.innermost([name], at.block.depth) or _names(name, attributes)[0] or tree.is_cut(name, attributes)
        ):
            tree.enter(name, attributes)
        else:
            at.tags += 1
            if name == "a":
                links += 1
                at.link_tags += 1
            elif name in ("br", "td", "th") and not at.cut:
                at.parts.append(" ")
    return tree.root


def _listed(root: Node) -> list[Node]:
    """All nodes that aren't cut, parents first."""
    nodes = [root]
    for node in nodes:
        node.parts = [part for part in node.parts if isinstance(part, str) or not part.cut]
        nodes += node.nodes()
    return nodes


def _cut_named(root: Node) -> None:
    """Cut the nodes whose names tell that they aren't article text."""
    nodes = _listed(root)
    if not any(node.named for node in nodes):
        return
    chars = {node: node.chars for node in nodes}
    linked = {node: node.link_chars for node in nodes}
    for node in reversed(nodes[1:]):
        chars[node.parent] += chars[node]
        linked[node.parent] += linked[node]
    articles = [node for node in nodes if node.tag == "article"]
    frames = [node for node in nodes if node.tag == "main"] + ([max(articles, key=chars.__getitem__)] if articles else [])
    holding, framed = set(), set(frames or [root])
    for at in frames:
        while at and at not in holding:
            holding.add(at)
            at = at.parent
    around: dict[Node, Node | None] = {root: None}  # the frame that a node stands in
    for node in nodes:
        if node.parent:
            around[node] = node.parent if node.parent in framed else around[node.parent]
        if node.named and node not in holding and (node.sure or linked[node] * 2 > chars[node]):
            frame = around[node]
            node.cut = not frame or chars[node] * 2 <= chars[frame]


def _density(node: Node, linked: float) -> float:
    if not node.chars:
        return 0.0
    free = max(1, node.chars - node.link_chars)
    base = math.log(node.chars / free * node.link_chars + linked * node.chars + math.e)
    ratio = node.chars / max(1, node.link_chars) * node.tags / max(1, node.link_tags)
    return node.chars / node.tags * math.log(max(ratio, 1)) / math.log(max(base, 1) + 1)


def _measure(root: Node) -> list[Node]:
    """Fill in densities, their sums and each subtree's largest sum; returns all nodes that aren't cut, parents first."""
    nodes = _listed(root)
    linked = sum(node.link_chars for node in nodes) / max(1, sum(node.chars for node in nodes))
    for node in nodes:
        node.total = _density(node, linked)  # of the text outside its children
    for node in reversed(nodes):
        node.density = _density(node, linked)
        if node.total >= node.best.total:
            node.best = node
        if node.parent:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
            node.parent.total += node.density
            if node.parent.best is node.parent or node.best.total >= node.parent.best.total:
                node.parent.best = node.best
    return nodes


def _select(root: Node) -> None:
    """Mark the nodes whose whole text is content as ``kept``."""
    _cut_named(root)
    nodes = _measure(root)
    at: Node | None = root.best
    threshold = root.best.density
    while at:
        threshold = min(threshold, at.density)
        at = at.parent
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if node.density >= threshold:
            node.best.kept = True
            waiting += [] if node.kept else node.nodes()
    taken = dict.fromkeys(nodes, 0)
    for node in reversed(nodes):
        taken[node] = node.chars if node.kept else taken[node]
        if node.tag == "article" and taken[node] * 2 > node.chars:
            node.kept, taken[node] = True, node.chars
        if node.parent:
            taken[node.parent] += taken[node]
    for node in nodes:
        inner = node.nodes()
        for before, after in reversed(list(zip(inner, inner[1:], strict=False))):
            before.kept |= taken[after] > 0 and (before.tag in HEADINGS or before.tag in ("header", "hgroup"))
        for before, after in zip(inner, inner[1:], strict=False):
            if taken[before] and not taken[after] and _goes_on(after):
                after.kept, taken[after] = True, after.chars


def _goes_on(node: Node) -> bool:
    """Whether a part after taken text is more of it: paragraphs without links, headings or a copyright line."""
    if node.link_tags or not node.chars:
        return False
    waiting, paragraphs = [node], False
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            if COPYRIGHT.match(part):
                return False
            continue
        if part.tag in HEADINGS:
            return False
        paragraphs |= part.tag in ("p", "blockquote", "pre", "li", "dd")
        waiting += part.parts
    return paragraphs


def _blocks(root: Node) -> list[str]:
    """The text of the kept nodes, block by block."""
    blocks, line = [], []
    waiting: list[tuple[Node | str | None, bool]] = [(None, False), (root, False)]
    while waiting:
        part, kept = waiting.pop()
        if isinstance(part, str):
            line += [part] if kept else []
            continue
        if part is None or not part.inline:
            if words := " ".join("".join(line).split()):
                blocks.append(words)
            line = []
        if part:
            kept = kept or part.kept
            waiting += [] if part.inline else [(None, False)]
            waiting += [(inner, kept) for inner in reversed(part.parts)]
    return blocks


def main_text(html: str | None) -> str:
    """The article's blocks, a blank line between them."""
    if not html:
        return ""
    root = parse(html)
    _select(root)
    return "\n\n".join(_blocks(root))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""

    def extract(columns: list[pa.Array]) -> dict[str, list]:
        texts = [main_text(html.as_py()) for html in columns[0]]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    kinds = {"text": "string", "n_chars": "long"}
    return append_columns(pages.select("page_id", "url", "html"), ["html"], kinds, extract, drop=["html"])
