"""Main text of web pages by minimum-cut labelling.

A page's text falls into blocks at its block-level tags. What a block says and
where it stands gives the cost of calling it content and the cost of calling it
boilerplate; these are its capacities from the source and to the sink of a flow
network. Neighbouring blocks, and blocks whose elements are siblings, are joined by
edges that cost something to cut. The minimum cut, found by maximum flow,
labels all blocks at the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import table_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|math)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/a-z][^>]*+(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label "
                   "mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = frozenset("head title nav footer aside form menu dialog button select textarea "
                             "fieldset figcaption".split())
ARTICLE_TAGS = frozenset(["article", "main"])
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|footer|header|masthead|sidebar|side|aside|ads?|advert\w*"
    r"|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|comments?|disqus|replies|respond"
    r"|related|recommended|share|sharing|social|breadcrumbs?|pagination|pager|newsletter|subscribe"
    r"|signup|login|search|popup|modal|overlay|widget|toolbar|copyright|legal|tags|byline|meta"
    r"|complementary|contentinfo)(?=$|[\s_-])|(?:^|\s)hidden(?=$|\s)", re.I)
COMMENT_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies)(?=$|[\s_-])", re.I)
#: Names such as has-sidebar, which tell of a page's layout and not what the element is.
LAYOUT_NAME = re.compile(r"(?<!\S)(?:\S*[_-])?(?:has|with|without|no|layout|template)(?:[_-]\S*)?(?!\S)", re.I)
ARTICLE_NAME = re.compile(
    r"(?:^|[\s_-])(?:article|main|story|post|entry|body|content|text)(?=$|[\s_-])", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)


class Element(NamedTuple):
    tag: str
    number: int
    #: Something around the block speaks for boilerplate, or for the article.
    boilerplate: bool
    article: bool
    #: Names around the block speak for boilerplate; an article inside ends this.
    named: bool


class Block(NamedTuple):
    text: str
    linked: int
    heading: bool
    parent: Element
    #: Number of the element that holds the parent.
    around: int


def _opened(tag: str, attributes: str, number: int, parent: Element) -> Element:
    """An element with what its own names add to its parent's."""
    given = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes or "")}
    names = " ".join(given[name] for name in ("class", "id", "role") if name in given)
    article = tag in ARTICLE_TAGS or bool(names and ARTICLE_NAME.search(names))
    # A header inside an article holds the article's own title.
    boilerplate = (tag in BOILERPLATE_TAGS or tag == "header" and not parent.article
                   or "hidden" in given or given.get("aria-hidden", "").lower() == "true"
                   or bool(NOT_DISPLAYED.search(given.get("style", ""))))
    if tag in ARTICLE_TAGS:
        # Comments are often article elements too.
        named = parent.named and bool(COMMENT_NAME.search(names))
    else:
        named = parent.named or bool(names and tag not in ("html", "body")
                                     and BOILERPLATE_NAME.search(LAYOUT_NAME.sub("", names)))
    return Element(tag, number, parent.boilerplate or boilerplate, parent.article or article, named)


def split_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space inside each made single spaces."""
    root = Element("", 0, False, False, False)
    stack, blocks, parts = [root], [], []
    linked = at = number = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            outwards = (e for e in reversed(stack) if e.tag not in INLINE)
            parent = next(outwards)
            blocks.append(Block(text, linked, parent.tag in ("h1", "h2", "h3", "h4", "h5", "h6"), parent,
                                next(outwards, parent).number))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(text) if links else 0

    for match in TOKEN.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        _, slash, tag, attributes = match.groups()
        tag = (tag or "").lower()
        if tag in ("br", "td", "th"):
            parts.append(" ")
        if tag and tag not in INLINE and tag not in ("td", "th"):
            close()
        if not tag or tag in VOID:
            continue
        if slash:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            # A stray inline end tag doesn't close the blocks around it.
            if place and (tag not in INLINE or all(e.tag in INLINE for e in stack[place:])):
                del stack[place:]
        else:
            closes = SIBLINGS.get(tag, set()) if tag in SIBLINGS else {"p"} if tag not in INLINE else set()
            place = next((i for i in range(len(stack) - 1, max(0, len(stack) - 8), -1)
                          if stack[i].tag in closes), 0)
            if place and (tag in SIBLINGS or all(e.tag in INLINE for e in stack[place + 1:])):
                del stack[place:]
            number += 1
            stack.append(_opened(tag, attributes, number, stack[-1]))
        if tag == "a":
            links = sum(e.tag == "a" for e in stack[-4:])
    add(page[at:])
    close()
    return blocks


def leaning(block: Block) -> float:
    """What it costs to call a block boilerplate, less what it costs to call it content."""
    words = block.text.count(" ") + 1
    value = min(words, 40) / 10 - 1.5
    value += 1 if block.heading else 0
    value += 1 if block.text[-1] in ".!?…»”\"" else 0
    value -= 4 * min(1.0, block.linked / len(block.text))
    value += 6 if block.parent.article else 0
    value -= 20 if block.parent.boilerplate or block.parent.named else 0
    return value


def minimum_cut(terminals: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut is made.

    A positive value is a node's capacity from the source, a negative one its
    capacity to the sink; an edge has its capacity both ways. Flow is sent along
    shortest paths until no path is left.
    """
    left = list(terminals)
    near: list[dict[int, float]] = [{} for _ in left]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity

    def reach(start: int) -> tuple[dict[int, int], int | None]:
        before, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if left[node] < -1e-9:
                return before, node
            for other, capacity in near[node].items():
                if capacity > 1e-9 and other not in before:
                    before[other] = node
                    queue.append(other)
        return before, None

    kept = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 1e-9:
            before, node = reach(start)
            if node is None:
                break
            path = [node]
            while path[-1] != start:
                path.append(before[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min([left[start], -left[node], *(near[a][b] for a, b in steps)])
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
            left[start] -= flow
            left[node] += flow
    for start in range(len(left)):
        if left[start] > 1e-9 and not kept[start]:
            for node in reach(start)[0]:
                kept[node] = True
    return kept


def main_text(page: str) -> str:
    """The blocks labelled as content, joined by blank lines."""
    blocks = split_blocks(page)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 0.5))
        # Loose text is close to what its own element holds, a paragraph to its siblings.
        places = {block.parent.number, block.around}
        edges += [(j, i, 1.0) for j in {last[place] for place in places if place in last}]
        last.update(dict.fromkeys(places, i))
    kept = minimum_cut([leaning(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = batch.column(batch.num_columns - 1)
        texts = [main_text(page.as_py() or "") for page in pages]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                         batch.schema.names)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with the main text in place of the html; null and empty pages give "".

    One pass over the table, without a shuffle; other columns are kept.
    """
    picked = pages.select(*(c for c in pages.columns if c != column), column)
    return picked.mapInArrow(_extract, picked.schema)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", F.col("html").alias("text"),
                                      F.length("html").cast("long").alias("n_chars"))
