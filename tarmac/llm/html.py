"""Main text of a web page by composite text density.

Every element gets its characters per tag, damped where much of the text is
link text. The body element whose children add up to the highest density holds
the article; the lowest density on the way from it up to the body is the
threshold that siblings must reach to count as part of it.
"""

import math
import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm.common import strings

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|svg|textarea|iframe|select|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|$)", re.I | re.S)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var br wbr img big del ins".split())
#: Elements that never belong to the article text.
DROPPED = frozenset("nav footer aside form button menu dialog header".split())
DROPPED_ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert|form)\b", re.I)
NAMED = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
DROPPED_NAMES = re.compile(
    r"(?:(?!has|with|no|show|hide)\w+[-_])?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|"
    r"masthead|site-header|page-header|comments?|disqus|replies|reply|cookies?|consent|notice|gdpr|newsletter|subscribe|signup|popup|modal|"
    r"share|sharing|social|related|recommended|widget|pagination|pager|toolbar)"
    # What such a name may end in. Other endings make it a topic: 'related-work', 'social-history'.
    r"(?:[-_](?:area|articles?|bar|block|body|box|buttons?|container|content|form|group|icons?|inner|item|links?|list|main|media|message|module|"
    r"outer|panel|posts?|primary|rail|secondary|section|slot|stories|thread|top|bottom|left|right|unit|wrap(?:per)?|\d+))*", re.I)
#: Start tags that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr main menu nav ol p pre section table ul".split())
SCOPE = frozenset("article section div main td th li body blockquote table ul ol".split())
#: Parts of a text, never a whole article.
PARTS = INLINE | frozenset("p ul ol table tbody tr li blockquote".split())
#: Elements whose end tag does not reach beyond the block that it stands in.
WITHIN_BLOCK = INLINE | {"p"}
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}


class Node:
    __slots__ = ("name", "parent", "children", "dropped", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: "Node | None", dropped: bool) -> None:
        self.name, self.parent, self.dropped = name, parent, dropped
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def parse(html: str) -> tuple[Node, list[Node]]:
    """The tree of a page, and its nodes in page order; unclosed and stray tags are put right as browsers do."""
    root = at = Node("body", None, False)
    nodes, end = [root], 0
    opened: Counter[str] = Counter()

    def leave(node: Node) -> Node:
        """Closes all open elements up to ``node``, with it."""
        inner = at
        while inner is not node.parent:
            opened[inner.name] -= 1
            inner = inner.parent
        return inner

    for token in TOKEN.finditer(html):
        if token.start() > end:
            at.children.append(html[end:token.start()])
        end = token.end()
        name = (token[3] or "").lower()
        if not name or name in ("html", "head", "body"):
            continue
        if token[2]:
            if opened[name]:
                node = at
                while node.name != name and not (node.name in SCOPE and name in WITHIN_BLOCK):
                    node = node.parent
                if node.name == name:
                    at = leave(node)
            continue
        closes = {"p"} if name in ENDS_P else CLOSED_BY.get(name, frozenset())
        if any(opened[x] for x in closes):
            node = at
            while node is not root and node.name not in closes and node.name not in SCOPE:
                node = node.parent
            if node.name in closes:
                at = leave(node)
        new = Node(name, at, at.dropped or _boilerplate(name, token[4] or "", opened["article"] + opened["main"] > 0))
        at.children.append(new)
        nodes.append(new)
        if name not in VOID and not (token[4] or "").rstrip().endswith("/"):
            at = new
            opened[name] += 1
    if end < len(html):
        at.children.append(html[end:])
    return root, nodes


def _boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED and not (name == "header" and in_article):
        return True
    if not attributes or name == "main":
        return False
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).split()
    return bool(DROPPED_ROLES.search(attributes) or any(DROPPED_NAMES.fullmatch(x) for x in names))


def _measure(root: Node, nodes: list[Node]) -> None:
    """Sums over each subtree, then densities; children come after their parents in ``nodes``."""
    for node in reversed(nodes):
        if not node.dropped:
            node.chars += sum(len(x.strip()) for x in node.children if isinstance(x, str))
            if node.name == "a":
                node.link_chars, node.link_tags = node.chars, node.tags + 1
            if node.parent is not None:
                up = node.parent
                up.chars += node.chars
                up.tags += node.tags + 1
                up.link_chars += node.link_chars
                up.link_tags += node.link_tags
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars and not node.dropped:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * max(math.log(max(ratio, 1.0)), 0.01) / base
    for node in nodes:
        node.total = sum(x.density for x in node.children if isinstance(x, Node))


def _blocks(root: Node, inside: set[int], on_path: set[int], threshold: float) -> list[str]:
    """Text blocks in page order; a block ends where a block element starts or ends.

    All of the elements in ``inside`` counts; next to the path to them, only what reaches the threshold.
    """
    out: list[str] = []
    parts: list[str] = []

    def flush() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            out.append(text)
        parts.clear()

    todo: list = [(root, False)]
    while todo:
        x, whole = todo.pop()
        if x is None:
            flush()
        elif isinstance(x, str):
            parts.append(x)
        elif x.name in ("br", "wbr"):
            parts.append("\n" if x.name == "br" else "")
        elif not x.dropped and (whole or id(x) in on_path or x.density >= threshold):
            # Loose text beside the path belongs to the page, not to the article.
            whole = whole or id(x) in inside or id(x) not in on_path
            children = [(y, whole) for y in reversed(x.children) if whole or not isinstance(y, str)]
            if x.name in INLINE:
                todo.extend(children)
            else:
                flush()
                todo.append((None, False))
                todo.extend(children)
    flush()
    return out


def main_text(html: str) -> str:
    """The article of a page as blocks of text joined by an empty line; '' if it has none."""
    root, nodes = parse(html)
    _measure(root, nodes)
    if not root.chars:
        return ""
    best = max((x for x in nodes if not x.dropped), key=lambda x: x.total)
    if not best.total:
        best = root
    while best.name in PARTS:
        best = best.parent
    on_path, node, threshold = set(), best, math.inf
    while node is not None:
        on_path.add(id(node))
        threshold = min(threshold, node.density)
        node = node.parent
    return "\n\n".join(_blocks(root, {id(best)}, on_path, threshold))


def extract_main_text(html: str) -> Column:
    """Main text of each whole page; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return strings(main_text(x or "") for x in pages)

    return extracted(html)
