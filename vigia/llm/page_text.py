"""Main text of web pages by boosted trees over the nodes of the page.

Every block-level node gets features of its subtree (text density, links, sentences),
its attributes and those around it, its depth and its siblings.  Boosted trees turn them
into log-odds that the node leads to main text.  Nodes are then chosen together: a node
can only be kept inside kept ancestors, and the kept part of the page has the largest sum
of log-odds.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.arrow_columns import with_arrow_columns
from vigia.llm.page_layouts import training_pages

#: Composed pages that the trees are fitted on.
TRAINING_PAGES = 600
TREES = 20
DEPTH = 5

#: A tag ends at the first ``>`` outside quotes, or at the first one of all where a quote stays open.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "select", "iframe", "object"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the key ends an open element of these kinds.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Parents that such an ending doesn't look beyond.
_BOUNDS = {"ul", "ol", "dl", "table", "tbody", "thead", "body", "html", "article", "section", "div", "main", "nav", "aside"}

_WANTED = re.compile(r"article|content|post|entry|story|main|body|text|page")
_UNWANTED = re.compile(
    r"\bad\b|\bads\b|advert|banner|promo|sponsor|cookie|consent|notice|popup|modal|footer|header|menu|\bnav|breadcrumb|sidebar|"
    r"widget|related|share|social|comment|repl(?:y|ies)|discussion|newsletter|subscri|signup|login|search|copyright|disclaimer|"
    r"pagination|tags?\b|recommend|teaser|toolbar")
_WANTED_TAGS = {"article", "main"}
_UNWANTED_TAGS = {"nav", "footer", "aside", "form", "header", "button", "menu", "dialog", "fieldset"}
_KINDS = [{"p"}, {"div", "section"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"h1", "h2", "h3", "h4", "h5", "h6"},
          {"table", "tbody", "tr", "td", "th"}, {"html", "body"}]


@dataclass
class Node:
    """A block-level element; ``pieces`` are its own text in page order, child nodes apart."""

    tag: str
    attributes: str
    parent: int
    depth: int
    place: int
    pieces: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0


def parse_page(page: str) -> list[Node]:
    """Block-level nodes of a page, parents before children; broken markup is closed as browsers do roughly."""
    nodes, children = [Node("html", "", -1, 0, 0)], [0]
    stack, last, link, order = [0], 0, False, 0
    position, size = 0, len(page)
    closing = page.rfind(">") + 1  # what opens after the last end of a tag is text, a comment apart

    def text(content: str) -> None:
        nonlocal order
        if content.strip():
            node = nodes[stack[-1]]
            node.linked += len(content) if link else 0
        if content:
            nodes[stack[-1]].pieces.append((order, content))

    while position < size:
        match = _MARKUP.search(page, position, closing)
        if match is None:
            text(page[position:].partition("<!--")[0])
            break
        text(page[position : match.start()])
        position = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            break
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if tag == "a":
                link = False
            elif tag not in _INLINE:
                order += 1
                for at in range(len(stack) - 1, 0, -1):
                    if nodes[stack[at]].tag == tag:
                        del stack[at:]
                        break
            continue
        if tag in _UNSEEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
            position = end.end() if end else size
        elif tag == "br":
            text(" ")
        elif tag == "a":
            link = "href" in match[3].lower()
        elif tag not in _INLINE:
            order += 1
            if tag in _VOID or tag in ("html", "body", "head"):
                continue
            ended = _ENDS.get(tag, {"p"})
            at = len(stack) - 1
            while at > 0 and nodes[stack[at]].tag not in _BOUNDS and nodes[stack[at]].tag not in ended:
                at -= 1
            if at > 0 and nodes[stack[at]].tag in ended:
                del stack[at:]
            parent = stack[-1]
            nodes.append(Node(tag, match[3].lower(), parent, nodes[parent].depth + 1, children[parent]))
            children[parent] += 1
            children.append(0)
            stack.append(len(nodes) - 1)
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers per node: attributes, subtree, depth and siblings."""
    count = len(nodes)
    parent = np.array([n.parent for n in nodes])
    own = np.zeros((count, 5))
    marks = np.zeros((count, 4))
    kinds = np.zeros((count, len(_KINDS)))
    for at, node in enumerate(nodes):
        content = "".join([t for _, t in node.pieces])
        own[at] = (len(content), node.linked, content.count(".") + content.count(","), content.count(" "), 1)
        named = node.attributes
        wanted = node.tag in _WANTED_TAGS or bool(named and _WANTED.search(named))
        unwanted = node.tag in _UNWANTED_TAGS or bool(named and _UNWANTED.search(named))
        above = marks[node.parent] if at else np.zeros(4)
        marks[at] = (wanted, unwanted, max(above[2], wanted), max(above[3], unwanted))
        for k, kind in enumerate(_KINDS):
            kinds[at, k] = node.tag in kind
    below = own.copy()
    for at in range(count - 1, 0, -1):
        below[parent[at]] += below[at]
    up = np.maximum(parent, 0)
    siblings = np.bincount(parent[1:], minlength=count) if count > 1 else np.zeros(count, int)
    chars = below[:, 0]
    return np.column_stack([
        marks, kinds, np.log1p(chars), below[:, 1] / np.maximum(chars, 1), below[:, 2] / np.maximum(below[:, 3], 1),
        chars / np.maximum(below[:, 4], 1), np.log1p(below[:, 4]), chars / np.maximum(chars[0], 1), chars / np.maximum(chars[up], 1),
        [n.depth for n in nodes], [n.place for n in nodes], siblings[up], siblings, own[:, 0] > 0])


@dataclass
class BoostedTrees:
    """Trees as arrays: for each node the feature, threshold, children and value; leaves are their own children."""

    weights: list[float]
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for weight, (feature, threshold, children, value) in zip(self.weights, self.trees):
            at = np.zeros(len(features), int)
            for _ in range(DEPTH):
                at = children[at, (features[rows, feature[at]] > threshold[at]).astype(int)]
            total += weight * value[at]
        return 2 * total


def _tree(root) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows: list[list] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([0, np.inf, at, at, node.prediction()])
        if node.subtreeDepth() > 0:
            rows[at][:2] = node.split().featureIndex(), node.split().threshold()
            rows[at][2:4] = add(node.leftChild()), add(node.rightChild())
        return at

    add(root)
    table = np.array(rows)
    return table[:, 0].astype(int), table[:, 1], table[:, 2:4].astype(int), table[:, 4]


def fit_trees(spark: SparkSession, pages: list[str]) -> BoostedTrees:
    """Fit on pages whose main-text blocks carry ``data-main``; a node counts if its subtree holds such a block."""
    rows = []
    for page in pages:
        nodes = parse_page(page)
        wanted = ["data-main" in n.attributes for n in nodes]
        for at in range(len(nodes) - 1, 0, -1):
            wanted[nodes[at].parent] |= wanted[at]
        for node in nodes:
            node.attributes = node.attributes.replace("data-main", "")
        rows += [(float(w), f) for w, f in zip(wanted, node_features(nodes).tolist())]
    table = spark.createDataFrame(rows, "label double, f array<double>").coalesce(1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=5).fit(
        table.select("label", array_to_vector("f").alias("features")))
    return BoostedTrees(list(model.treeWeights), [_tree(t._call_java("rootNode")) for t in model.trees])


def choose_nodes(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The nodes to keep: the connected part from the root with the largest sum of log-odds."""
    best = log_odds.tolist()
    for at in range(len(nodes) - 1, 0, -1):
        if best[at] > 0:
            best[nodes[at].parent] += best[at]
    kept = [True] * len(nodes)
    for at in range(1, len(nodes)):
        kept[at] = kept[nodes[at].parent] and best[at] > 0
    return kept


def _join_blocks(nodes: list[Node], kept: list[bool]) -> str:
    pieces = [(order, at, content) for at, node in enumerate(nodes) if kept[at] for order, content in node.pieces]
    blocks: dict[tuple[int, int], list[str]] = {}
    for order, at, content in sorted(pieces, key=lambda p: p[0]):
        blocks.setdefault((order, at), []).append(content)
    return " ".join(b for parts in blocks.values() if (b := " ".join(html.unescape("".join(parts)).split())))


def extract_text(pages: DataFrame, trees: BoostedTrees, markup: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; empty for null or empty pages and those without any."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def compute(sources: pa.Array) -> list[pa.Array]:
        parsed = [parse_page(page or "") for page in sources.to_pylist()]
        odds = shared.value.log_odds(np.concatenate([node_features(nodes) for nodes in parsed]))
        found, first = [], 0
        for nodes in parsed:
            found.append(_join_blocks(nodes, choose_nodes(nodes, odds[first : first + len(nodes)])))
            first += len(nodes)
        return [pa.array(found, pa.string())]

    return with_arrow_columns(pages, markup, f"`{text}` string", compute)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    texts = extract_text(pages, fit_trees(spark, training_pages(TRAINING_PAGES)))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
