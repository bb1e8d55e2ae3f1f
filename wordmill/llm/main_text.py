"""The main text of web pages, separated from everything around it by a minimum cut.

Each block of text gets a cost for being called content and one for being called
boilerplate, from where it stands and how it reads. Neighbouring blocks, and blocks with
the same parent element, pay for getting different labels. The cheapest labelling of the
whole page is a minimum cut between content and boilerplate.

How text reads is judged by a classifier learnt from the pages themselves: wherever elements
such as article or nav settle what a block is, its length, ending and links are counted. The
counts then price the blocks of all pages, also of those that are built of plain divisions.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced
from wordmill.plans.tables import table

# Elements whose whole content is no text of the page.
UNSEEN = "script|style|title|noscript|template|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{UNSEEN})(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
WORD = re.compile(r"[a-z]+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
LEAVES = frozenset("p li h1 h2 h3 h4 h5 h6 dt dd td th pre blockquote figcaption summary address".split())
SINGLE = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# What an element says about the text inside it, as log odds for content.
TAG_SCORES = {"article": 3.0, "main": 3.0} | dict.fromkeys(("nav", "footer", "aside", "form", "menu", "dialog", "head"), -7.0)
FOR_CONTENT = frozenset("article content entry main post story text body".split())
AGAINST_CONTENT = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent copyright discussion disqus footer form login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo promotion recommended related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
SENTENCE_ENDS = ".!?:;\"'”»…"
NEXT_TO = 0.4
SAME_PARENT = 0.8
# Shares of a page's text from which on an article element, or any element of a page without
# one, is taken for the frame of the main text.
ARTICLE_SHARE = 0.25
FRAME_SHARE = 0.7

# How a block reads: its class by words, whether it ends like a sentence, its class by the
# share of linked text. The classifier holds (boilerplate, content) block counts for each.
Reading = tuple[int, bool, int]
Classifier = dict[Reading, tuple[int, int]]
WORD_CLASSES = (2, 4, 7, 10, 20, 40)
LINK_CLASSES = (0.01, 0.5, 0.95)
SURE = 3.0  # log odds from the elements around a block that make it an example
PRIOR_BLOCKS = 20  # blocks that the general rule counts for beside the examples
# No text reads so well that it outweighs a footer around it.
LEAST_SCORE, MOST_SCORE = -5.0, 2.5


@dataclass
class Element:
    """An element with block layout, and what it says about its text as log odds for content."""

    parent: int
    tag: str
    by_tag: float
    by_name: float
    article: int  # the nearest article around its text, 0 if none
    size: int = 0


@dataclass
class Block:
    """A run of text between the edges of block elements."""

    element: int
    parent: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def reading(self, text: str) -> Reading:
        return bisect(WORD_CLASSES, text.count(" ") + 1), text[-1] in SENTENCE_ENDS, bisect(LINK_CLASSES, self.linked / len(text))

    def score(self, text: str, classifier: Classifier) -> float:
        """Log odds for content from how the text reads: those of the examples that read alike,
        and of a general rule where there are few."""
        general = self._general_score(text)
        boilerplate, content = classifier.get(self.reading(text), (0, 0))
        if not boilerplate + content:
            return general
        share = PRIOR_BLOCKS / (1.0 + math.exp(-general))
        learnt = math.log((content + share) / (boilerplate + PRIOR_BLOCKS - share))
        return min(max(learnt, LEAST_SCORE), MOST_SCORE)

    def _general_score(self, text: str) -> float:
        words = text.count(" ") + 1
        reads = 1.5 if words >= 10 else -0.5 if words < 4 else 0.3
        ends = 1.0 if text[-1] in SENTENCE_ENDS else -0.5
        return reads + ends - 4.0 * min(self.linked / len(text), 1.0)


def _frames(elements: list[Element]) -> set[int]:
    """The elements around the main text. Names such as ``has-sidebar`` describe their layout
    and say nothing against the text."""
    own = [0] * len(elements)
    whole = [e.size for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        own[elements[i].article] += elements[i].size
        whole[elements[i].parent] += whole[i]
    article = max(range(1, len(own)), key=own.__getitem__, default=0)
    if article and own[article] >= ARTICLE_SHARE * whole[0]:
        found = set()
        while article:
            found.add(article)
            article = elements[article].parent
        return found
    return {i for i, size in enumerate(whole) if size >= FRAME_SHARE * whole[0]}


def _places(elements: list[Element]) -> list[float]:
    """The log odds that each element's text gets from all elements around it."""
    frames, out = _frames(elements), [0.0] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        by_name = max(element.by_name, 0.0) if i in frames else element.by_name
        out[i] = out[element.parent] + element.by_tag + by_name
    return out


def _scores(tag: str, attributes: str, inside_article: bool) -> tuple[float, float]:
    """What an element's tag, and whether it is hidden, and its names say about its text."""
    score, by_name = TAG_SCORES.get(tag, 0.0), 0.0
    if tag == "header" and not inside_article:
        score = -7.0
    if attributes and tag not in ("html", "body"):
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and HIDDEN.search(value):
                score -= 10.0
            elif name in ("class", "id", "role"):
                names = set(WORD.findall(value))
                if names & AGAINST_CONTENT:
                    by_name -= 7.0
                elif names & FOR_CONTENT:
                    by_name += 1.5
    return score, by_name


def placed_blocks(html: str) -> list[tuple[str, Block, float]]:
    """(text, block, place) of every block with text, in page order; the place is what the
    elements around the block say about it, as log odds for content."""
    out: list[tuple[str, Block]] = []
    elements = [Element(0, "", 0.0, 0.0, 0)]
    stack = [0]
    links, at = 0, 0
    block = Block(0, 0)

    def flush() -> None:
        nonlocal block
        text = " ".join("".join(block.parts).split())
        if text:
            out.append((text, block))
            elements[block.element].size += len(text)
        own = stack[-1]
        block = Block(own, stack[-2] if elements[own].tag in LEAVES else own)

    def read(piece: str) -> None:
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            block.parts.append(piece)
            if links:
                block.linked += len(piece.strip())

    for token in TOKEN.finditer(html):
        read(html[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token["close"] else 1
        if tag == "br":
            block.parts.append(" ")
        if tag in SINGLE and tag != "hr":
            continue
        if tag in BLOCKS:
            if token["close"]:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag), 0)
                if depth:
                    del stack[depth:]
                flush()
                continue
            # A new block ends an open paragraph, and an item ends the one before it.
            while (open_tag := elements[stack[-1]].tag) == "p" or open_tag == tag and tag in LEAVES:
                stack.pop()
            if tag != "hr":
                article = elements[stack[-1]].article
                scores = _scores(tag, token["attributes"], article > 0)
                elements.append(Element(stack[-1], tag, *scores, len(elements) if tag in ("article", "main") else article))
                stack.append(len(elements) - 1)
            flush()
    read(html[at:])
    flush()
    places = _places(elements)
    return [(text, block, places[block.element]) for text, block in out]


def page_blocks(html: str, classifier: Classifier | None = None) -> list[tuple[str, float, int]]:
    """(text, score, parent) of every block with text, in page order. The score is the log odds
    for content: above 0 it costs more to call the block boilerplate."""
    return [(text, place + block.score(text, classifier or {}), block.parent) for text, block, place in placed_blocks(html)]


def learn_readings(pages: DataFrame, html_col: str = "html") -> Classifier:
    """Count how content and boilerplate read, over all blocks that their elements settle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for html in batch.column("html"):
                for text, block, place in placed_blocks(html.as_py()):
                    if abs(place) >= SURE:
                        found[*block.reading(text), place > 0] += 1
        names = ["words", "sentence", "links", "content"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, k), n=n) for k, n in found.items()], schema)

    schema = pa.schema([("words", pa.int32()), ("sentence", pa.bool_()), ("links", pa.int32()), ("content", pa.bool_()), ("n", pa.int64())])
    rows = pages.select(F.col(html_col).alias("html")).where("html is not null")
    counts = rows.mapInArrow(count, "words int, sentence boolean, links int, content boolean, n long").groupBy("words", "sentence", "links")
    # At most one row for each way to read, whatever the number of pages.
    sums = counts.agg(*(F.sum(F.when(F.col("content") == kind, F.col("n")).otherwise(0)).alias(name) for name, kind in (("boilerplate", False), ("main", True))))
    return {(r.words, r.sentence, r.links): (r.boilerplate, r.main) for r in sums.collect()}


def cheapest_labels(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for each node on the content side of a minimum cut.

    A node whose own score outweighs all its edges has the same label in every minimum cut.
    It is settled first and hands its edges to its neighbours' scores; the maximum flow is
    only sought among nodes that remain.
    """
    score = list(scores)
    near: list[dict[int, float]] = [{} for _ in score]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    label: list[bool | None] = [None] * len(score)
    todo = deque(range(len(score)))
    while todo:
        node = todo.popleft()
        if label[node] is None and abs(score[node]) >= sum(near[node].values()):
            label[node] = score[node] > 0
            for other, weight in near[node].items():
                del near[other][node]
                score[other] += weight if label[node] else -weight
                todo.append(other)
            near[node] = {}
    left = [n for n, known in enumerate(label) if known is None]
    if left:
        content = _flow(score, near, left)
        for node in left:
            label[node] = node in content
    return [bool(known) for known in label]


def _flow(score: list[float], near: list[dict[int, float]], nodes: list[int]) -> set[int]:
    """Nodes that flow from content still reaches once no path to boilerplate is left."""
    supply = {n: max(score[n], 0.0) for n in nodes}
    drain = {n: max(-score[n], 0.0) for n in nodes}
    room = {n: dict(near[n]) for n in nodes}
    while True:
        before: dict[int, int | None] = {n: None for n in nodes if supply[n] > 1e-9}
        todo, end = deque(before), None
        while todo and end is None:
            node = todo.popleft()
            if drain[node] > 1e-9:
                end = node
                break
            for other, weight in room[node].items():
                if weight > 1e-9 and other not in before:
                    before[other] = node
                    todo.append(other)
        if end is None:
            return set(before)
        path = [end]
        while before[path[-1]] is not None:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(supply[path[-1]], drain[end], *(room[a][b] for a, b in steps))
        supply[path[-1]] -= amount
        drain[end] -= amount
        for a, b in steps:
            room[a][b] -= amount
            room[b][a] += amount


def main_text(html: str, classifier: Classifier | None = None) -> str:
    """The blocks of the article, one to a line; empty when a page has none."""
    blocks = page_blocks(html, classifier)
    edges, last = [], {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    labels = cheapest_labels([score for _, score, _ in blocks], edges)
    return "\n".join(text for (text, _, _), content in zip(blocks, labels) if content)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col``, with its main ``text`` and ``n_chars`` (code points).

    Every row stays, repeated rows too. A null or empty page has an empty text, and so has
    a page without an article. Columns named ``text`` or ``n_chars`` are replaced. The pages
    are read twice: to learn how their content reads, and to extract it.
    """
    classifier = learn_readings(pages, html_col)
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    rows = pages.select(*kept, F.col(html_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts = pa.array([main_text(h or "", classifier) for h in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return rows.mapInArrow(run, rows.schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
