"""Main text of web pages by scoring the containers of their paragraphs.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, fewer with each level.  A container's points are discounted by
its link density.  The best container is often only one part of the article, so
the article is the marked element around it or, without one, the element around
all parts that score well enough, short ones between them included.  Siblings
that score well enough, and paragraphs with few links, belong to it too.

Menus, comments and other asides are known by their elements and class names.
Such a name can also stand on a frame around the whole page, so an aside that
holds the article is opened before anything is scored.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements without text to read.
SKIPPED = set(
    "script style noscript template head button select textarea input label iframe svg math object canvas audio video".split()
)
# Elements beside the article, unless they turn out to hold it.
ASIDES = set("nav header footer aside form dialog menu".split())
# Elements whose start and end separate blocks of text.
BLOCKS = set(
    "html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " blockquote pre figure figcaption address details summary hr center fieldset".split()
)
PARAGRAPHS = set("p pre blockquote td li dd h1 h2 h3 h4 h5 h6".split())
# An open paragraph ends where one of these starts.
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "td", "th", "tr", "li", "dt", "dd"}
# An open element of the first kind ends where one of the second kind starts.
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Words in a class, id or role that mark a part beside the article.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related"
    " reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary".split()
)
ARTICLE_WORDS = set("article body content entry main post story text".split())
# Words that make a name tell the state of an element and not what it is, like "has-sidebar" or "modal-open".
STATE_WORDS = set("has have with without no not is open opened closed active enabled".split())

MIN_PARAGRAPH = 25
# Characters of an aside, links apart, that may be the article of a page without another.
MIN_ARTICLE = 200
# Share of a page's text that must lie outside all asides; with less, the article is in one of them.
MIN_OUTSIDE = 0.25
# Ancestors that a paragraph passes points to; the n-th gets one n-th of them.
LEVELS = 4
SIBLING_SHARE = 0.2
MAX_LINK_SHARE = 0.25


class Node:
    """An element; ``own`` counts belong to text that lies in no block element further in."""

    __slots__ = ("tag", "parent", "block", "children", "skipped", "aside", "score", "direct", "chars", "link_chars", "own_chars", "own_commas")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, aside: bool = False):
        self.tag, self.parent, self.skipped, self.aside = tag, parent, skipped, aside
        # The innermost block element around the text of this one.
        self.block: Node = self if tag in BLOCKS or parent is None else parent.block
        self.children: list[Node | str] = []
        # All points, and those of paragraphs right inside the element.
        self.score = self.direct = 0.0
        self.chars = self.link_chars = self.own_chars = self.own_commas = 0


def named_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether class, id or role name a part beside the article, and none names the article.

    A paragraph must bear the name itself; on other elements a part of a name will do.
    """
    names = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()]
    parts = [set("".join(c if c.isalnum() else " " for c in name).split()) for name in names]
    if tag in PARAGRAPHS:
        return any(name in ASIDE_WORDS for name in names)
    named = set().union(*(words for words in parts if not words & STATE_WORDS))
    return bool(named & ASIDE_WORDS) and not named & ARTICLE_WORDS


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what careless markup leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open: Counter = Counter()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self.end("p", BLOCKS - {"p"})
        if tag in ENDS_ITEM:
            for other, enders in ENDS_ITEM.items():
                if tag in enders:
                    self.end(other, {"ul", "ol", "dl", "table"})
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        node = Node(tag, self.at, tag in SKIPPED or hidden, tag in ASIDES or named_aside(tag, attrs))
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self.end(tag, {"table"} if tag in ("p", "li", "b", "i", "a", "span") else set())

    def end(self, tag: str, barriers: set[str]) -> None:
        """Close the innermost open ``tag``, unless an element of ``barriers`` lies inside it."""
        if not self.open[tag]:
            return
        node, closed = self.at, []
        while node.parent is not None:
            closed.append(node.tag)
            if node.tag == tag:
                self.at = node.parent
                self.open.subtract(closed)
                return
            if node.tag in barriers:
                return
            node = node.parent

    def handle_data(self, data):
        self.at.children.append(data)


def walk(root: Node) -> Iterator[tuple[Node | str, Node | None]]:
    """Strings and nodes below ``root`` in page order, each with the node that holds it.

    Skipped parts are left out; a node comes again, as its own holder, when it ends.
    """
    stack: list[tuple[Node | str, Node | None]] = [(root, None)]
    while stack:
        item, holder = stack.pop()
        yield item, holder
        if isinstance(item, Node) and item is not holder:
            stack.append((item, item))
            stack.extend((x, item) for x in reversed(item.children) if isinstance(x, str) or not x.skipped)


def settle_asides(root: Node) -> None:
    """Skip the parts beside the article, but open those that hold it.

    The article lies outside all asides if an ``article`` or ``main`` does or,
    on a page without them, if enough text does.  Otherwise the aside with the
    most text is opened, one with such an element first, until it is found.
    """
    text: dict[int, int] = {}
    marked: set[int] = set()
    for item, holder in walk(root):
        if isinstance(item, str):
            text[id(holder)] = text.get(id(holder), 0) + len(item.strip())
        elif item is holder and item.parent is not None:
            around = id(item.parent)
            text[around] = text.get(around, 0) + (text.get(id(item), 0) if item.tag != "a" else 0)
            if not item.aside and (item.tag in ("article", "main") and text.get(id(item)) or id(item) in marked) or item.aside and id(item) in marked:
                marked.add(around)
    asides: list[tuple[bool, int, int, Node]] = []

    def enter(node: Node) -> tuple[int, bool]:
        """Text of ``node`` outside of further asides, which are noted, and whether an article is there."""
        outside, found, stack = 0, False, [node]
        while stack:
            at = stack.pop()
            outside += text.get(id(at), 0)
            found |= at.tag in ("article", "main") and text.get(id(at), 0) > 0
            for child in at.children:
                if isinstance(child, Node) and not child.skipped:
                    outside -= text.get(id(child), 0) if child.tag != "a" else 0
                    if child.aside:
                        heapq.heappush(asides, (id(child) not in marked, -text.get(id(child), 0), len(asides), child))
                    else:
                        stack.append(child)
        return outside, found

    outside, found = enter(root)
    while asides and not found and (not asides[0][0] or outside < MIN_OUTSIDE * text.get(id(root), 0) and -asides[0][1] >= MIN_ARTICLE):
        opened = heapq.heappop(asides)[3]
        opened.aside = False
        more, found = enter(opened)
        outside += more
    for _, _, _, node in asides:
        node.skipped = True


def score(root: Node) -> list[Node]:
    """Measure all nodes and pass the points of their text on; returns the containers that scored."""
    scored: dict[int, Node] = {}
    for item, holder in walk(root):
        if isinstance(item, str):
            size = len(item.strip())
            holder.chars += size
            holder.block.own_chars += size
            holder.block.own_commas += item.count(",")
        elif item is holder:
            if item.tag == "a":
                item.link_chars = item.chars
            if item.parent is not None:
                item.parent.chars += item.chars
                item.parent.link_chars += item.link_chars
            if item.own_chars >= MIN_PARAGRAPH:
                points = 1 + item.own_commas + min(item.own_chars / 100, 3)
                node = item.parent if item.tag in PARAGRAPHS else item
                if node is not None:
                    node.direct += points
                for level in range(1, LEVELS + 1):
                    if node is None:
                        break
                    node.score += points / level
                    scored[id(node)] = node
                    node = node.parent
    return list(scored.values())


def discounted(node: Node) -> float:
    return node.score * (1 - node.link_chars / node.chars) if node.chars else 0.0


def blocks(nodes: list[Node]) -> list[str]:
    """The text blocks of ``nodes`` in page order, white space inside a block turned into one space."""
    found, now = [], []
    for node in nodes:
        for item, _ in walk(node):
            if isinstance(item, str):
                now.append(item)
            elif item.tag in BLOCKS:
                found.append("".join(now))
                now = []
            elif item.tag == "br":
                now.append(" ")
        found.append("".join(now))
        now = []
    return [text for block in found if (text := " ".join(block.split()))]


def parsed(html: str) -> Node:
    """The tree of a page; a tag that the end of the page cuts off is dropped."""
    cut = html.rfind("<")
    if cut > html.rfind(">") and html[cut + 1 : cut + 2].strip("/!").isalpha():
        html = html[:cut]
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def ancestors(node: Node) -> list[Node]:
    """``node`` and all elements around it, from the innermost."""
    found = [node]
    while found[-1].parent is not None:
        found.append(found[-1].parent)
    return found


def few_links(node: Node) -> bool:
    return node.link_chars < MAX_LINK_SHARE * node.chars


def whole_article(best: Node, containers: list[Node]) -> Node:
    """The element that holds all parts of the article of which ``best`` is one."""
    around = ancestors(best)
    for tag in ("article", "main"):
        marked = [node for node in around if node.tag == tag]
        if marked:
            return marked[-1]
    places = {id(node): place for place, node in enumerate(around)}
    least = SIBLING_SHARE * discounted(best)
    # Where the way up from a node meets the elements around the best one.
    meets, on_path = dict(places), set()
    # An element around the best one can hold paragraphs of the article itself.
    top = max(place for place, node in enumerate(around) if 2 * node.direct >= best.direct and few_links(node) or place == 0)
    for part in containers:
        if id(part) not in places and few_links(part) and discounted(part) >= least > 0:
            node, way = part, []
            while id(node) not in meets:
                way.append(id(node))
                node = node.parent
            top = max(top, meets[id(node)])
            on_path.update(way[1:])
            if node is not part:
                on_path.add(id(node))
            meets.update(dict.fromkeys(way, meets[id(node)]))
    # A section is by its meaning a part of what holds it.
    while around[top].tag == "section":
        top += 1
    # Lists of links between the parts are not text of the article.
    on_path.update(places)
    open_nodes = [around[top]] if top else []
    while open_nodes:
        for node in open_nodes.pop().children:
            if isinstance(node, Node) and node is not best:
                if id(node) in on_path:
                    open_nodes.append(node)
                elif node.tag in BLOCKS and 2 * node.link_chars > node.chars:
                    node.skipped = True
    return around[top]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has no text beside its frame."""
    root = parsed(html or "")
    settle_asides(root)
    containers = score(root)
    best = max(containers, key=discounted, default=root)
    article = whole_article(best, containers)
    if article.parent is None:
        return "\n".join(blocks([article]))
    least = SIBLING_SHARE * discounted(best)
    kept = []
    for node in article.parent.children:
        if isinstance(node, Node) and not node.skipped:
            if node is article or few_links(node) and (node.tag in PARAGRAPHS or discounted(node) >= least > 0):
                kept.append(node)
    return "\n".join(blocks(kept))


def _extract(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(html) for html in pages], dtype=object)


def extracted_text(html: Column) -> Column:
    """The main text of each page; a null page gives an empty text."""
    return pandas_udf(_extract, "string")(html)
