"""Main text of web pages, found with a graphical model over the DOM tree.

Each element is a node with one of three labels: content, a part set apart from it
(menu, advert, comments), or outside both. A node's own features (tag, names in
class, id and role, amount of text, share of links) speak for one, and parent-child potentials connect it with its surroundings.
Sum-product messages passed upward and then downward give the exact marginal of
every node. All tables of the model are counts over labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = OUTSIDE, CONTENT, APART = 0, 1, 2

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head iframe noscript script select style svg template textarea title".split())
# Elements that end when one of the same kind, or a block in a p, begins.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
# Ends the search for an element to close.
SCOPES = frozenset("article aside body div footer form header html main nav ol section table td th ul".split())

# Words that class, id and role attributes use for the parts around an article.
AROUND = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies disclaimer footer form header menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
WITHIN = frozenset("article articlebody content entry main post story text".split())
LISTS = frozenset("dd dl dt li ol ul".split())
AROUND_TAGS = frozenset("aside button footer form header menu nav".split())
_NAME = re.compile(r"[a-z]+")

# A made-up page with the usual parts, so that the model knows them even if
# the labelled pages lack some.
SAMPLE_PAGE = """<html><body><header><div class="banner">Daily Example</div></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav>
<div class="cookie notice">We use cookies on this site. <a href="/c">More</a></div>
<main class="content"><article><h1>A bridge opens</h1><p>The new bridge over the river opened on Monday after
two years of work, and the first cars crossed it at noon.</p><div class="ad">Buy two, pay for one today only</div>
<p>It was a cold day.</p><blockquote>It is finished at last.</blockquote><ul><li>Length: 300 metres</li></ul>
<section class="comments"><div class="comment"><p>Nice bridge, I drove over it twice already.</p></div></section>
</article></main><aside class="sidebar"><p>Most read stories of this week</p></aside>
<form class="search"><p>Find an article</p></form><footer><p>All rights reserved.</p></footer></body></html>"""


@dataclass
class Node:
    tag: str
    parent: int
    names: frozenset[str]
    place: str = "open"
    text: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """Nodes in page order, and texts as (node, characters, starts a block)."""

    html: str
    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, frozenset())])
    texts: list[tuple[int, str, bool]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden = self.links = 0
        self.new_block = True
        self.feed(self.html)
        self.close()
        for node in reversed(self.nodes[1:]):  # children come after their parents
            self.nodes[node.parent].text += node.text
            self.nodes[node.parent].linked += node.linked

    def _pop(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[depth:]

    def _close(self, tags: str, within: frozenset[str]) -> None:
        wanted = tags.split()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in wanted:
                return self._pop(depth)
            if self.open[depth][0] in within:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.new_block = True
            self._close("p", SCOPES)
            if tag in SIBLINGS:
                self._close(SIBLINGS[tag], SCOPES - {"td", "th"})
        elif tag == "br" and self.texts:
            self.handle_data(" ")
        if tag in VOID or tag == "html":
            return
        at = self.open[-1][1]
        names = frozenset(_NAME.findall(" ".join(
            v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower()))
        if tag in BLOCKS or names:
            place = ("around" if tag in AROUND_TAGS or names & AROUND else "article" if tag in ("article", "main")
                     else self.nodes[at].place)
            self.nodes.append(Node(tag, at, names, place))
            at = len(self.nodes) - 1
        self.open.append((tag, at))
        self.hidden += tag in UNSEEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.new_block = True
        self._close(tag, frozenset() if tag in SCOPES or tag in UNSEEN else SCOPES)

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        at = self.open[-1][1]
        self.texts.append((at, data, self.new_block))
        self.new_block = False
        size = len(data.strip())
        self.nodes[at].text += size
        self.nodes[at].linked += size if self.links else 0


def features(node: Node) -> tuple[str, ...]:
    """Discrete features of a node, the same number for each.

    Menus and articles both have lists. What a list's tag and length speak for
    therefore depends on the nearest part around it and on its links.
    """
    named = "around" if node.names & AROUND else "within" if node.names & WITHIN else "other" if node.names else "none"
    size = "empty" if not node.text else "short" if node.text < 30 else "line" if node.text < 120 else "long"
    links = 2 * node.linked > node.text
    context = f"/{node.place}/{links}" if node.tag in LISTS else ""
    return f"tag={node.tag}{context}", f"named={named}", f"size={size}{context}", f"links={links}"


def semantic_labels(page: Page) -> list[int] | None:
    """Labels that a page's own markup gives: ``CONTENT`` in an ``article`` or
    ``main`` element, ``APART`` from a part that belongs around the text on
    down, ``OUTSIDE`` elsewhere. None for a page without such an element.
    """
    labels: list[int] = []
    for node in page.nodes:
        above = labels[node.parent] if node.parent >= 0 else OUTSIDE
        if above == APART or node.tag in AROUND_TAGS or node.names & AROUND:
            labels.append(APART)
        else:
            labels.append(CONTENT if node.tag in ("article", "main") else above)
    return labels if any(n.tag in ("article", "main") for n in page.nodes) else None


def _log_sum(values: list[float]) -> float:
    high = max(values)
    return high + math.log(sum(math.exp(v - high) for v in values))


@dataclass(frozen=True)
class ContentModel:
    """Log-potentials: of features by label, and ``edge[parent][child]`` of labels."""

    feature: dict[str, tuple[float, ...]]
    edge: tuple[tuple[float, ...], ...]

    def marginals(self, page: Page) -> list[float]:
        """Probability of each node to be content."""
        nodes, unknown = page.nodes, (0.0,) * len(LABELS)
        belief = [[sum(x) for x in zip(*(self.feature.get(name, unknown) for name in features(node)))]
                  for node in nodes]
        sent: list[list[float]] = [[]] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            sent[i] = [_log_sum([e + b for e, b in zip(row, belief[i])]) for row in self.edge]
            parent = belief[nodes[i].parent]
            for y in LABELS:
                parent[y] += sent[i][y]
        belief[0] = [0.0 if y == OUTSIDE else -1e9 for y in LABELS]  # the page as a whole is no content
        for i in range(1, len(nodes)):
            parent = nodes[i].parent
            rest = [b - (m if parent else 0.0) for b, m in zip(belief[parent], sent[i])]
            belief[i] = [b + _log_sum([r + row[y] for r, row in zip(rest, self.edge)])
                         for y, b in zip(LABELS, belief[i])]
        return [math.exp(b[CONTENT] - _log_sum(b)) for b in belief]


def _counts(page: Page, labels: list[int]) -> Iterator[tuple[str, int]]:
    for node, label in zip(page.nodes[1:], labels[1:]):
        yield f"edge={labels[node.parent]}", label
        for name in features(node):
            yield name, label


def train(pages: DataFrame, html: str = "html",
          label: Callable[[Page], list[int] | None] = semantic_labels, sample_share: float = 0.05) -> ContentModel:
    """Count the model's tables over the pages that ``label`` can label.

    ``label`` gives the label of each node of a page, or None. Tasks send only
    counts by feature. A made-up sample page is counted as ``sample_share`` of
    the labelled pages, and at least once: the model then knows parts that those
    pages lack, and exists even without them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for text in batch[html].dropna():
                page = Page(text)
                if (labels := label(page)) is not None:
                    total.update(_counts(page, labels))
                    total["pages", OUTSIDE] += 1
        yield pd.DataFrame([(name, y, n) for (name, y), n in total.items()], columns=["name", "label", "n"])

    total: Counter[tuple[str, int]] = Counter()
    for row in (pages.select(html).mapInPandas(count, "name string, label int, n long")
                .groupBy("name", "label").agg(F.sum("n").alias("n")).toLocalIterator()):
        total[row["name"], row["label"]] += row["n"]
    weight = max(1.0, sample_share * total.pop(("pages", OUTSIDE), 0))
    sample = Page(SAMPLE_PAGE)
    for key in _counts(sample, semantic_labels(sample)):
        total[key] += weight
    nodes = [sum(total[f"edge={parent}", y] for parent in LABELS) for y in LABELS]
    log_share = lambda name, y, of: math.log((total[name, y] + 0.5) / (of + 1))
    edge = tuple(tuple(log_share(f"edge={parent}", y, sum(total[f"edge={parent}", z] for z in LABELS))
                       for y in LABELS) for parent in LABELS)
    names = {name for name, _ in total if not name.startswith("edge=")}
    return ContentModel({n: tuple(log_share(n, y, nodes[y]) for y in LABELS) for n in names}, edge)


def main_text(html: str, model: ContentModel) -> str:
    """Text of the content nodes: one line per block, in page order."""
    page = Page(html)
    content = model.marginals(page)
    blocks: list[list[str]] = [[]]
    for at, text, starts in page.texts:
        if starts:
            blocks.append([])
        if content[at] > 0.5:
            blocks[-1].append(text)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract(html: Column, model: ContentModel) -> Column:
    """Main text of a column of pages; null or textless pages give an empty text."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, model) for p in pages], dtype=object)

    return texts(F.coalesce(html, F.lit("")))
