"""Main text of web pages by a minimum cut between content and boilerplate.

Every text block gets a score from where it stands and how it reads. Scores
become capacities to two terminals, and neighbours in the page or in the
document tree are tied by smoothness edges. The minimum cut labels all blocks
at once, so a block without clear signs goes with its surroundings.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead title tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
UNSEEN = set("script style template noscript title head svg object annotation annotation-xml iframe select button textarea datalist".split())
#: Score that an element gives to every block inside it.
ELEMENTS = {"nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0, "header": -4.0,
            "article": 5.0, "main": 4.0}
#: Words in a class, id or role that mark boilerplate, and those that mark content.
BOILERPLATE = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent
    disqus footer login menu nav navbar navigation newsletter notice notices popup promo promoted related search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
CONTENT = set("article body content entry main post story text".split())
NAMED = (-9.0, 2.0)
#: Words that mark the head of a site when they name a part of the page outside its article.
SITE_HEAD = set("header masthead topbar".split())
PARTS = set("div section table ul".split())
ARTICLES = ("article", "main")
#: Elements that may stand in the head of a page; any other one ends it.
IN_HEAD = set("head base link meta title script style template noscript".split())
NEIGHBOURS = 0.4
SIBLINGS = 0.6
#: What a block without any evidence lacks to be content.
DOUBT = 1.0


@dataclass
class Block:
    """A run of text between block-level tags; ``place`` is the score of its surroundings."""

    parent: int
    place: float
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


#: A comment, a declaration, or a tag: its slash, its name and its attributes. Cut-off tags at the end match too.
TAG = re.compile(r"""<(?:!--.*?(?:-->|$)|[!?][^>]*(?:>|$)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?:>|$)|[^>]*(?:>|$)))""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {tag: re.compile(f"</{tag}\\b", re.I) for tag in ("script", "style", "title", "textarea", "iframe")}


class _Page:
    """Text blocks of a page, gathered in one walk over its tags."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        # Open elements: name, score of the surroundings, whether text is unseen, number, and the
        # content bonus that boilerplate holds back until an article begins; None: for good.
        self.open: list[tuple[str, float, bool, int, float | None]] = [("", 0.0, False, 0, 0.0)]
        self.inside: Counter[str] = Counter()
        self.begun = False
        self.links = self.count = 0
        self.current: Block | None = None
        at, tag = 0, TAG.search(html)
        while tag:
            if tag.start() > at:
                self._text(html[at:tag.start()])
            at, name = tag.end(), tag[2]
            if name:
                name = name.lower()
                if name in BLOCKS:
                    self.current = None
                if tag[1]:
                    self._close(name)
                else:
                    self._start(name, tag[3])
                    if name in RAW:
                        end = RAW[name].search(html, at)
                        at = end.start() if end else len(html)
            tag = TAG.search(html, at)
        if at < len(html):
            self._text(html[at:])

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD and self.inside["head"] and not self.inside["template"] and not self.inside["noscript"]:
            self._close("head")
        if tag in BLOCKS and any(t == "p" for t, *_ in self.open[-8:]):
            self._close("p")
        if tag == "br" and self.current:
            self.current.parts.append(" ")
        if tag == "body":
            self.open, self.links = self.open[:1], 0
            self.inside.clear()
            self.begun = False
        if tag in VOID:
            return
        _, place, unseen, _, held = self.open[-1]
        own, words = ELEMENTS.get(tag, 0.0), set()
        if len(attributes) > 4 and tag not in ("html", "body"):
            words = {w for value in NAMES.findall(attributes) for w in re.split("[^a-z]+", value.lower())}
        named = NAMED[0] * bool(words & BOILERPLATE) or NAMED[1] * bool(words & CONTENT)
        # An article of its own, even if its class says that it has comments or a sidebar.
        story = tag in ARTICLES and not self.inside["article"] and (named >= 0 or not self.begun or bool(words & CONTENT))
        if story:
            named = max(named, 0.0)
        elif not named and tag in PARTS and words & SITE_HEAD and not self.inside["article"]:
            own = ELEMENTS["header"]
        if story and held:
            place, held = place + held, 0.0
        if min(own, named) <= NAMED[0] and not story and held is not None:
            # Boilerplate overrides the content around it. Before the article it may be a wrapper of the page.
            held = None if self.begun else held + max(place, 0.0)
            place = min(place, 0.0)
        place += own + named if held is not None else min(own, 0.0) + min(named, 0.0)
        self.begun |= tag == "article"
        self.count += 1
        self.links += tag == "a"
        self.inside[tag] += 1
        self.open.append((tag, place, unseen or tag in UNSEEN, self.count, held))

    def _close(self, tag: str) -> None:
        if not self.inside[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if self.links:
                    self.links -= sum(t == "a" for t, *_ in self.open[i:])
                self.inside.subtract(t for t, *_ in self.open[i:])
                del self.open[i:]
                return

    def _text(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._close("head")
        _, place, unseen, *_ = self.open[-1]
        if unseen:
            return
        if self.current is None:
            if data.isspace():
                return
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] in BLOCKS), 0)
            name = self.open[at][0]
            self.current = Block(self.open[max(at - 1, 0)][3], place, name[:1] == "h" and name[1:].isdigit())
            self.blocks.append(self.current)
        self.current.parts.append(unescape(data) if "&" in data else data)
        if self.links:
            self.current.linked += len(data)


def score(block: Block) -> float:
    """How much likelier a block is content than boilerplate, as a sum of evidence; below zero: boilerplate."""
    size = max(len(block.text), 1)
    reads = min(size / 100, 2.0) + (block.text[-1:] in ".!?:;\"'”»…") * 0.5 + block.heading * 1.0
    return block.place + reads - 4.0 * min(block.linked / size, 1.0) - DOUBT


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the flow to the sink is largest.

    A node above zero hangs on the source by its score, one below on the sink.
    Dinic's method: shortest augmenting paths by levels.
    """
    source, sink = len(scores), len(scores) + 1
    links: list[list[int]] = [[] for _ in range(len(scores) + 2)]
    ends, room = [], []

    def tie(a: int, b: int, there: float, back: float) -> None:
        links[a].append(len(ends))
        links[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((there, back))

    for node, value in enumerate(scores):
        if value > 0:
            tie(source, node, value, 0.0)
        else:
            tie(node, sink, -value, 0.0)
    for a, b, weight in edges:
        tie(a, b, weight, weight)

    while True:
        level = [-1] * len(links)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in links[a]:
                if room[e] > 1e-9 and level[ends[e]] < 0:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(len(scores))]
        tried, path, a = [0] * len(links), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                a = ends[path[first] ^ 1]
                del path[first:]
            while tried[a] < len(links[a]):
                e = links[a][tried[a]]
                if room[e] > 1e-9 and level[ends[e]] == level[a] + 1:
                    break
                tried[a] += 1
            if tried[a] < len(links[a]):
                path.append(links[a][tried[a]])
                a = ends[path[-1]]
            elif path:
                a = ends[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """Content blocks of a page in order, two line breaks between them.

    Character references are decoded and white space inside a block is one
    space. Empty for null, empty and text-free pages.
    """
    blocks = []
    for block in _Page(html or "").blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
    edges = [(i, i + 1, NEIGHBOURS) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    scores = [score(b) for b in blocks]
    kept = minimum_cut(scores, edges)
    if not any(kept):
        # Nothing speaks for itself: a short text is all there is, so doubt counts for it.
        kept = minimum_cut([value + 2 * DOUBT for value in scores], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages``; whole pages are read.

    Null and empty pages have an empty text. Repeated rows each get theirs.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(work, f"page_id {kind}, url string, text string, n_chars bigint")
