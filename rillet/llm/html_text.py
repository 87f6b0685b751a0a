"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text.  A classifier trained on the corpus says from its
length, links and punctuation how much each block looks like content.  It learns
from blocks whose elements state their role, such as article or nav, without
seeing that role.  Its cost and that of going against a stated role are the capacity
of a block's edge to the content or the boilerplate terminal.  Edges between
neighbouring blocks, stronger the closer they are in the document tree, make it
costly to separate them.  The minimum cut is the labelling of least total cost.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.corpus import hash_sample, table

#: Elements whose content is never text of the page, and those of them that hold no elements: only their end tag ends them.
HIDDEN = set("head svg select button template".split())
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style textarea title iframe noscript".split()}
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.S | re.I)
#: Elements that a head may hold; any other ends it.
IN_HEAD = set("base basefont bgsound head link meta template".split())
#: Elements that end a drawing in which they stand, but for its parts that hold HTML.
ENDS_SVG = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu "
               "meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
HTML_IN_SVG = {"foreignobject", "desc"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q "
             "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind closes.
REPEATED = set("p li dt dd tr td th option".split())
#: Elements and words in class, id or role that name boilerplate.
CHROME_TAGS = set("nav aside footer menu dialog".split())
_CHROME = (r"nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|ad|ads|advert\w*|banner|sponsor\w*"
           r"|promo\w*|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscribe|login|search|share|sharing|social"
           r"|related|recommend\w*|breadcrumbs?|pagination|comments?|disqus|replies|reply|respond|contentinfo|complementary"
           r"|copyright|toolbar|widget")
#: What a name ends in says what it names: comment-list and cookie-notice are boilerplate, related-work and comments-open aren't.
CHROME = re.compile(
    rf"(?:^|\s)(?!(?:has|with|no|layout)[_-])(?:[^\s_-]+[_-]+)*(?:{_CHROME})(?:[_-]+(?:area|bar|block|box|buttons?|container"
    r"|content|form|inner|items?|links?|list|main|posts|section|slot|thread|top|bottom|left|right|unit|\d+))*(?=\s|$)", re.I)
#: Of those names, the ones that parts of an article have too.
PART = re.compile(r"(?:^|\s)(?:[^\s_-]+[_-]+)*header(?=\s|$)", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Characters from which an unlinked block outside articles counts as prose.
PROSE = 60
#: Cost of giving a block another label than its elements state.
ROLE = 4.0


@dataclass
class Block:
    text: str
    linked: int
    path: tuple[int, ...]
    tag: str
    role: int = 0
    named: bool = False


@dataclass
class Container:
    """An element that holds blocks, and why it may be boilerplate: by its kind, or by a name that wrappers have too.

    ``part`` marks a name that is boilerplate only outside articles.
    """

    tag: str
    parent: int
    kind: bool
    named: bool
    part: bool = False


def goes_on(hidden: list[str], closing: bool, tag: str, alone: bool, around: set[str]) -> bool:
    """Whether ``tag`` still belongs to the hidden element, whose open elements are ``hidden``; keeps them up to date."""
    if closing:
        if tag in hidden:
            del hidden[len(hidden) - 1 - hidden[::-1].index(tag):]
            return True
        if tag in around:  # the end of an element around the hidden one ends both
            hidden.clear()
        return bool(hidden)
    if "svg" in hidden and tag in ENDS_SVG and not HTML_IN_SVG & set(hidden):
        del hidden[hidden.index("svg"):]
    if hidden == ["head"] and tag not in IN_HEAD or hidden[:1] == ["head"] and tag == "body" or hidden == [tag] == ["button"]:
        hidden.clear()
    if hidden and tag not in VOID and not alone:
        hidden.append(tag)
    return bool(hidden)


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order; unclosed and stray tags are taken as browsers take them."""
    found: list[Block] = []
    containers = [Container("", 0, False, False)]
    open_elements = [0]
    hidden: list[str] = []
    text: list[str] = []
    linked = in_link = at = 0

    def add(piece: str) -> None:
        nonlocal linked
        if hidden == ["head"] and piece.strip():
            hidden.clear()
        if piece and not hidden:
            text.append(piece)
            linked += in_link * len(piece)

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            found.append(Block(joined, linked, tuple(open_elements), containers[open_elements[-1]].tag))
        text.clear()
        linked = 0

    while match := MARKUP.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        closing, tag, inside = bool(match[1]), (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        alone = inside.endswith("/") and (tag == "svg" or "svg" in hidden)
        if tag in RAW and not closing and not alone:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in RAW:
            continue
        if hidden and goes_on(hidden, closing, tag, alone, {containers[e].tag for e in open_elements}):
            continue
        if tag in HIDDEN:
            if not closing and not alone:
                hidden.append(tag)
            continue
        if tag == "a":
            in_link = int(not closing)
        if tag == "br":
            text.append(" ")
        if tag in INLINE or tag == "br":
            continue
        close()
        if closing:
            for depth in range(len(open_elements) - 1, 0, -1):
                if containers[open_elements[depth]].tag == tag:
                    del open_elements[depth:]
                    break
        elif tag not in VOID:
            around = containers[open_elements[-1]].tag
            if around == "p" or tag in REPEATED and around == tag:
                open_elements.pop()
            names = " ".join(n.strip("\"'") for n in NAMES.findall(inside)) if inside else ""
            containers.append(Container(
                tag, open_elements[-1], tag in CHROME_TAGS,
                tag == "form" or tag not in ("html", "body", "main") and bool(CHROME.search(names)), bool(PART.search(names))))
            open_elements.append(len(containers) - 1)
    add(html[at:])
    close()
    mark(found, containers)
    return found


def mark(page: list[Block], containers: list[Container]) -> None:
    """State each block's role by its containers, 1 for content and -1 for boilerplate, and whether a name makes it boilerplate.

    A form or a named container is a wrapper of the page, not boilerplate, if
    it holds most of the text and next to no prose is left outside boilerplate.
    Nor does such a mark reach a main element, or the article that makes up
    most of the container.
    """
    size = [0] * len(containers)
    for block in page:
        size[block.path[-1]] += len(block.text)
    for i in range(len(containers) - 1, 0, -1):
        size[containers[i].parent] += size[i]

    def marks(wrappers: bool) -> tuple[list[int], list[bool]]:
        by, article = [0], [False]  # the container whose mark holds, 0 for none
        for i, c in enumerate(containers[1:], 1):
            above = by[c.parent]
            article.append(article[c.parent] or c.tag in ("article", "main"))
            if c.tag == "main" or c.tag == "article" and not containers[above].kind and 2 * size[i] > size[above]:
                above = 0
            own = (c.kind or c.tag == "header" and not article[i]
                   or c.named and not (c.part and article[i]) and not (wrappers and 2 * size[i] > size[0]))
            by.append(i if own else above)
        return by, article

    by, article = marks(False)
    prose = sum(len(b.text) for b in page if not by[b.path[-1]]
                and (article[b.path[-1]] or len(b.text) >= PROSE and 2 * b.linked < len(b.text)))
    if 20 * prose < size[0]:
        by, article = marks(True)
    for block in page:
        mark_ = containers[by[block.path[-1]]]
        stated = mark_.kind or mark_.tag == "header"
        block.named = by[block.path[-1]] > 0 and not stated
        block.role = -1 if stated else int(article[block.path[-1]] and not block.named)


def block_features(page: list[Block]) -> np.ndarray:
    """A constant, whether a name makes it boilerplate, and what the text itself looks like."""
    return np.array([[1, b.named, np.log1p(len(b.text)) - 4,
                      min(1.0, b.linked / len(b.text)), min(1.0, 20 * sum(map(b.text.count, ".,;:!?")) / len(b.text)),
                      b.tag == "p", b.tag in HEADINGS, b.tag == "li"] for b in page], dtype=float).reshape(-1, 8)


def train_blocks(x: np.ndarray, role: np.ndarray) -> np.ndarray:
    """Logistic regression of the stated role on :func:`block_features`, over the blocks that have one."""
    x, y = x[role != 0], role[role != 0] > 0
    weights = np.array([0, -6.0, 1, -3, 1, 1, 1, -1])  # before any page is seen
    prior = weights.copy()
    for _ in range(12 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) / len(x) + 1e-2 * (weights - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-2 * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def neighbours(page: list[Block], adjacent: float = 0.5, sibling: float = 1.0) -> list[tuple[int, int, float]]:
    """Edges to the next block, weaker the further apart in the tree, and to the next one under the same parent."""
    edges, last = [], {}
    for i, block in enumerate(page):
        if i:
            before = page[i - 1].path
            shared = next((k for k, (a, b) in enumerate(zip(before, block.path)) if a != b),
                          min(len(before), len(block.path)))
            edges.append((i - 1, i, adjacent / (1 + len(before) + len(block.path) - 2 * shared)))
        parent = block.path[:-1]
        if parent in last:
            edges.append((last[parent], i, sibling))
        last[parent] = i
    return edges


def minimum_cut(leaning: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source; ``leaning`` is the capacity from it (above 0) or to the sink (below).

    Finds a maximum flow along shortest paths of edges with capacity left.
    """
    room: list[dict[int, float]] = [{} for _ in leaning]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    left = list(leaning)
    while True:
        came = {i: i for i, x in enumerate(left) if x > 1e-9}
        queue, sink = deque(came), None
        while queue and sink is None:
            node = queue.popleft()
            for other, capacity in room[node].items():
                if capacity > 1e-9 and other not in came:
                    came[other] = node
                    if left[other] < -1e-9:
                        sink = other
                        break
                    queue.append(other)
        if sink is None:
            return [i in came for i in range(len(left))]
        path = [sink]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(-left[sink], left[path[-1]], *(room[b][a] for a, b in zip(path, path[1:])))
        left[sink] += flow
        left[path[-1]] -= flow
        for a, b in zip(path, path[1:]):
            room[b][a] -= flow
            room[a][b] += flow


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page in order, one to a line; empty if there are none."""
    page = blocks(html or "")
    if not page:
        return ""
    return "\n".join(b.text for b, stays in zip(page, minimum_cut(leanings(page, weights), neighbours(page))) if stays)


def leanings(page: list[Block], weights: np.ndarray) -> list[float]:
    """How much cheaper each block is as content than as boilerplate, its neighbours aside."""
    look = np.clip(block_features(page) @ weights, -ROLE + 0.5, ROLE - 0.5)
    return [float(x) + ROLE * b.role - 2 * ROLE * b.named for x, b in zip(look, page)]


def described(page: list[Block]) -> np.ndarray:
    """The stated role of each block, then its features."""
    return np.column_stack([np.array([b.role for b in page], dtype=float), block_features(page)])


def learn_blocks(pages: DataFrame, rows: int = 2_000) -> np.ndarray:
    """Train the block classifier on about ``rows`` whole pages drawn by a hash of their ids."""
    flat = F.arrow_udf(lambda html: pa.array(
        [described(blocks(page or "")).ravel() for page in html.to_pylist()], pa.list_(pa.float64())),
        "array<double>")
    found = hash_sample(pages, "page_id", rows, pages.count()).select(flat("html").alias("x")).toArrow()["x"]
    rows_ = found.combine_chunks().flatten().to_numpy().reshape(-1, 9)
    return train_blocks(rows_[:, 1:], rows_[:, 0])


def extract_text(weights: np.ndarray, html: str | Column) -> Column:
    """Column of the main text of ``html``; null counts as an empty page, which has the empty text."""
    return F.arrow_udf(lambda pages: pa.array([main_text(page, weights) for page in pages.to_pylist()], pa.string()),
                       "string")(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in code points; repeated rows and null ids each give a row."""
    pages = table(spark, base_dir, "pages")
    return (pages.select("page_id", "url", extract_text(learn_blocks(pages), "html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
