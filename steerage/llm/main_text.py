"""Main text of web pages by boosted trees over the nodes of the page.

Every block element of a page is a node.  Boosted trees judge from its size,
links, attribute words, depth and siblings how likely it belongs to the
article.  The nodes are then decided together: a page's labels are the most
likely ones in which nothing inside a dropped node is kept.

The trees are fitted with Spark ML on the nodes of ``TRAINING_PAGES`` pages
whose semantic tags name their parts.  As other pages name them differently or
not at all, each part is also shown under other names, and with comments and
side columns made of the page's own paragraphs.
"""

from __future__ import annotations

import html
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.tables import read_table

TRAINING_PAGES = 200
TRAINING_PAGE_CHARS = 20_000
TREES, DEPTH, SEED = 20, 5, 11

#: Comments and elements whose content is no text of the page.  A name ends at white space, "/" or ">": <svg-icon> is
#: another element.  Only an svg may close itself.
UNREAD = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>|"
                    r"<(script|style|template|noscript|textarea|select|svg|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)")
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>")
NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")
SPACE = re.compile(r"[\x20\x09-\x0D]+")
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
VOID = frozenset(("hr",))
#: Elements without a needed end tag, and what ends them.
ENDED_BY = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"}}
#: Words that pages use in tags, classes, ids and roles for side matter and for the article.
SIDE_WORDS = frozenset("""ad ads advert advertisement aside banner breadcrumb breadcrumbs byline comment comments consent
    contentinfo cookie cookies disclaimer footer form header links login menu modal nav navbar navigation newsletter
    notice pagination popup promo recommended related replies search share sidebar signup social sponsor sponsored
    subscribe tags toolbar widget""".split())
MAIN_WORDS = frozenset("article body content entry main page post story text".split())
#: Other names under which the parts of a page appear in training.
OTHER_NAMES = {
    "main": ("article", "main", "div content", "div post content", "div entry", "section story", "div text", "div"),
    "side": ("nav", "footer", "header", "aside", "form", "div menu", "div sidebar", "div comments", "section comment",
             "div notice", "div cookie banner", "div ad", "div related links", "ul navigation", "div footer", "div"),
}


class Node:
    __slots__ = ("tag", "names", "parent", "depth", "children", "chars", "link_chars", "texts", "blocks", "start")

    def __init__(self, tag: str, names: str, parent: Node | None, start: int):
        self.tag, self.names, self.parent, self.start = tag, names, parent, start
        self.depth = parent.depth + 1 if parent else 0
        self.children = self.chars = self.link_chars = self.texts = self.blocks = 0
        if parent:
            parent.children += 1


def read_page(source: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block nodes of a page in order, and its text blocks, each with the number of its node."""
    source = UNREAD.sub(" ", source)
    nodes, blocks, parts = [Node("html", "", None, 0)], [], []
    stack, link, total, at = [0], False, 0, 0

    def close_block():
        nonlocal total
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip(" ")
        parts.clear()
        if text:
            blocks.append((stack[-1], text))
            nodes[stack[-1]].texts += 1
            nodes[stack[-1]].chars += len(text)
            total += len(text)

    for tag in TAG.finditer(source):
        if tag.start() > at:
            parts.append(source[at:tag.start()])
            if link:
                nodes[stack[-1]].link_chars += tag.start() - at
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            link = not tag[1]
        if name not in BLOCKS and name not in VOID:
            continue
        close_block()
        link = False
        if name in VOID or name == "html":
            continue
        if tag[1]:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if nodes[stack[i]].tag == name), 0)
            if open_at:
                del stack[open_at:]
            continue
        while len(stack) > 1 and name in ENDED_BY.get(nodes[stack[-1]].tag, ()):
            stack.pop()
        names = " ".join(x.strip("\"'") for x in NAMES.findall(tag[3])) if tag[3] else ""
        nodes.append(Node(name, names, nodes[stack[-1]], total))
        stack.append(len(nodes) - 1)
    parts.append(source[at:])
    close_block()
    for node in reversed(nodes):  # children come after their parents
        node.blocks += 1
        if node.parent:
            for field in ("chars", "link_chars", "texts", "blocks"):
                setattr(node.parent, field, getattr(node.parent, field) + getattr(node, field))
    return nodes, blocks


def _own_words(tag: str, names: str) -> tuple[int, int]:
    words = {tag, *re.findall(r"[a-z]+", names.lower())}
    return len(words & SIDE_WORDS), len(words & MAIN_WORDS - {"body"} if tag == "body" else words & MAIN_WORDS)


def node_features(nodes: list[Node], names: dict[int, tuple[str, str]] | None = None) -> np.ndarray:
    """A row per node.  ``names`` replaces tag and attribute words of some nodes."""
    rows, above = [], {}
    page = max(nodes[0].chars, 1)
    for number, node in enumerate(nodes):
        tag, attributes = (names or {}).get(number, (node.tag, node.names))
        side, main = _own_words(tag, attributes)
        side_above, main_above = above[id(node.parent)] if node.parent else (0, 0)
        above[id(node)] = (side_above + side, main_above + main)
        rows.append((side + side_above, main + main_above, side, main, math.log1p(node.chars), node.chars / page,
                     node.link_chars / max(node.chars, 1), node.chars / node.blocks, node.texts, node.depth,
                     node.parent.children if node.parent else 0, node.children, node.start / page,
                     float(tag in ("li", "ul", "ol")), float(tag in ("p", "h1", "h2", "h3", "blockquote"))))
    return np.array(rows, float)


def _part(node: Node) -> str | None:
    """What the semantic tags and names around a node say of it."""
    while node:
        if node.tag in ("article", "main"):
            return "main"
        if _own_words(node.tag, node.names)[0]:
            return "side"
        node = node.parent
    return None


def _with_side_matter(source: str, draw: random.Random) -> str:
    """The page with some of its own paragraphs repeated as comments, notices and side columns."""
    texts = [html.escape(text) for _, text in read_page(source)[1]]
    for _ in range(draw.randint(1, 3)):
        name = draw.choice([x for x in OTHER_NAMES["side"] if " " in x])
        tag, _, words = name.partition(" ")
        tags = draw.choices(("p", "p", "h2", "li", "div"), k=draw.randint(1, 5))
        inner = "".join(f"<{t}>{draw.choice(texts)}</{t}>" for t in tags)
        block = f'<{tag} class="{words}">{inner}</{tag}>'
        source = re.sub("(?i)<body[^>]*>", lambda m: m[0] + block, source, count=1) if draw.random() < 0.4 else \
            re.sub("(?i)</body>|\\Z", lambda m: block + m[0], source, count=1)
    return source


def training_rows(pages: list[str]) -> list[tuple[float, np.ndarray]]:
    """Labelled nodes: as they are, and with their parts under other names."""
    draw, rows = random.Random(SEED), []
    for source in itertools.chain.from_iterable((x, _with_side_matter(x, draw)) for x in pages if read_page(x)[1]):
        nodes, _ = read_page(source)
        parts = [_part(node) for node in nodes]
        holds = {id(n) for n, part in zip(nodes, parts) if part == "main"}
        for node in reversed(nodes):
            if id(node) in holds and node.parent:
                holds.add(id(node.parent))
        if not holds:
            continue
        for turn in range(3):
            names = {}
            for number, (node, part) in enumerate(zip(nodes, parts)):
                if turn and part and (not node.parent or _part(node.parent) != part):
                    plain = part == "main" or node.chars < 200  # long side matter is known by its name alone
                    tag, _, words = draw.choice(OTHER_NAMES[part][:None if plain else -1]).partition(" ")
                    names[number] = (tag, words)
                elif turn and part == "main" and node.tag == "p" and draw.random() < 0.2:
                    names[number] = (draw.choice(("li", "blockquote", "pre", "td", "div")), "")
            rows += [(float(id(node) in holds), x) for node, x in zip(nodes, node_features(nodes, names)) if node.chars]
    return rows


def training_pages(pages: DataFrame, limit: int = TRAINING_PAGES) -> list[str]:
    """The pages of the smallest hashes, each once.  Hashes are drawn first, so that only these pages' texts move."""
    drawn = (pages.where(F.length("html").between(1, TRAINING_PAGE_CHARS))
             .select("html", F.xxhash64("page_id", "html").alias("draw")))
    last = drawn.select("draw").distinct().orderBy("draw").limit(limit).agg(F.max("draw")).first()[0]
    found = drawn.where(F.col("draw") <= last).dropDuplicates(["draw"]).collect() if last is not None else []
    return [row["html"] for row in sorted(found, key=lambda row: row["draw"])]


def fit_trees(pages: DataFrame) -> list[tuple[float, list[tuple]]]:
    """Boosted trees as (weight, nodes); a node is (feature, threshold, left, right, value)."""
    rows = training_rows(training_pages(pages))
    if len({label for label, _ in rows}) < 2:
        return []
    table = pages.sparkSession.createDataFrame([(label, Vectors.dense(x)) for label, x in rows], ["label", "features"])
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=SEED).fit(table.coalesce(2).cache())

    def flat(node, out):
        place = len(out)
        out.append((-1, 0.0, 0, 0, node.prediction()))
        if node.subtreeDepth():
            split, left = node.split(), len(out)
            flat(node.leftChild(), out)
            right = len(out)
            flat(node.rightChild(), out)
            out[place] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return out

    return [(weight, flat(tree._call_java("rootNode"), [])) for weight, tree in zip(model.treeWeights, model.trees)]


def main_odds(trees, features: np.ndarray) -> np.ndarray:
    """Log odds that each node belongs to the article."""
    total = np.zeros(len(features))
    rows = np.arange(len(features))
    for weight, nodes in trees:
        feature, threshold, left, right, value = (np.array(x) for x in zip(*nodes))
        at = np.zeros(len(features), int)
        for _ in range(DEPTH):
            down = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
            at = np.where(feature[at] < 0, at, down)
        total += weight * value[at]
    return 2 * total


def kept_nodes(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The most likely labels in which nothing inside a dropped node is kept."""
    place = {id(node): i for i, node in enumerate(nodes)}
    gain = odds.tolist()  # of keeping a node with the best choice below it, over dropping it whole
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[place[id(nodes[i].parent)]] += gain[i]
    kept = [gain[0] > 0]
    for i in range(1, len(nodes)):
        kept.append(kept[place[id(nodes[i].parent)]] and gain[i] > 0)
    return kept


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Text blocks stand in page order with one line end between them.  Inside a
    block character references are decoded and white space is one space.  Null
    and empty pages, and pages without an article, give the empty text.  Rows
    that repeat are read one by one; other columns are ignored.  Where no
    training page has semantic tags, everything outside unread elements stays.
    """
    trees = pages.sparkSession.sparkContext.broadcast(fit_trees(pages.select("page_id", "html")))

    def extract(batches):
        for batch in batches:
            texts = []
            for source in batch.column("html").to_pylist():
                nodes, blocks = read_page(source or "")
                odds = main_odds(trees.value, node_features(nodes)) if trees.value else np.ones(len(nodes))
                kept = kept_nodes(nodes, odds)
                texts.append("\n".join(text for node, text in blocks if kept[node]))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
