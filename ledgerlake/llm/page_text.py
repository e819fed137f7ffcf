"""Main text of web pages by wrapper induction.

Pages of one host are made from one template. A few different pages of each host
are parsed and their trees aligned by simple tree matching. Texts that are the same
on all of them belong to the template and are removed from every page of the host.
The smallest container around what is left is the host's content region. Menus,
adverts and the like also vary, so they are told by their tags and class names,
unless they hold the article or most of the text that varies.
"""

from __future__ import annotations

import hashlib
import html
import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.staging import read_corpus_table, stage

SAMPLE_PAGES = 4

RAW = frozenset("script style noscript template textarea title iframe svg canvas object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr td th".split()
)
CONTAINERS = frozenset("html body main article section div td table tbody tr center".split())
NO_TEXT = RAW | frozenset("head button select input".split())
NO_CONTENT = frozenset("nav aside footer form dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Words in a class, id or role that mark parts other than the article.
NO_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "notice notices notification alert gdpr newsletter subscribe subscription signup login search sidebar side menu nav navbar "
    "navigation breadcrumb breadcrumbs header masthead footer colophon contentinfo complementary comment comments disqus "
    "reply replies respond share sharing social related recommended popup modal overlay widget pagination pager form".split()
)
HEADER_WORDS = frozenset(("header", "masthead"))
# Start tags that end an open element of the same kind.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
# As in browsers, quotes hold a value only right after an equals sign; elsewhere they are characters like others.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Element:
    """An element: its tag, the words of its class, id and role, and its texts and elements in order."""

    __slots__ = ("inside", "names", "tag")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.inside = tag, names, []

    @property
    def label(self) -> str:
        """Tag and names, without the numbers that differ from page to page."""
        return re.sub(r"\d+", "#", f"{self.tag} {self.names}".strip())

    @property
    def is_article(self) -> bool:
        return self.tag in ("article", "main") or (self.tag not in NO_CONTENT and "main" in self.names.split())

    @property
    def is_comments(self) -> bool:
        return any(name.startswith(("comment", "disqus", "respond")) for name in self.names.split())

    def is_named_other(self, but: frozenset[str] = frozenset()) -> bool:
        """Whether its names mark a part other than the article."""
        if self.tag in ("html", "body", "main", "article") or self.tag in HEADINGS:
            return False
        return not (NO_CONTENT_WORDS - but).isdisjoint(re.split(r"[^a-z]+", self.names)) if self.names else False

    def is_inline(self) -> bool:
        """Whether its text runs on in the block around it."""
        if self.tag not in INLINE or (self.tag in ("td", "th") and self.is_named_other()):
            return False
        return not any(isinstance(part, Element) and part.tag not in INLINE for part in self.inside)


def parse(page: str) -> Element:
    """The element tree of a page; faulty markup is taken as browsers take it, in the main."""
    root = Element("html")
    path, at = [root], 0
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            path[-1].inside.append(html.unescape(page[at : token.start()]))
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if token[1]:
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), 0)
            if depth:
                del path[depth:]
            continue
        if tag == "html" or (tag == "body" and path[-1] is not root):
            continue
        if tag not in INLINE or tag in ENDS:
            closing = ENDS.get(tag, {"p"})
            for i in range(len(path) - 1, 0, -1):
                if path[i].tag in closing:
                    del path[i:]
                    break
                if path[i].tag not in INLINE or path[i].tag in ("td", "th"):
                    break
        names = " ".join(x.strip("\"'").lower() for x in _NAMES.findall(token[3])) if "=" in token[3] else ""
        element = Element(tag, names)
        path[-1].inside.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not (token[3].endswith("/") and tag in ("p", "div", "span")):
            path.append(element)
    path[-1].inside.append(html.unescape(page[at:]))
    return root


class Block(NamedTuple):
    """A block of text, the elements it stands in from the root down, and its length without links."""

    within: tuple[Element, ...]
    text: str
    weight: int

    def key(self) -> str:
        """A hash of the block's place and text."""
        place = "\n".join([*(element.label for element in self.within), self.text])
        return hashlib.blake2b(place.encode("utf-8", "replace"), digest_size=8).hexdigest()


def text_blocks(root: Element) -> list[Block]:
    """All blocks of text in page order, with white space as single spaces."""
    blocks, running = [], []
    linked = links = 0
    within, waiting, opened = [root], [iter(root.inside)], [root]

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(running).split())
        if text:
            blocks.append(Block(tuple(within), text, max(len(text) - linked, 0)))
        running.clear()
        linked = 0

    while waiting:
        part = next(waiting[-1], None)
        if part is None:
            waiting.pop()
            element = opened.pop()
            links -= element.tag == "a"
            if element is within[-1]:
                end_block()
                within.pop()
        elif isinstance(part, str):
            running.append(part)
            linked += len(part) if links else 0
        elif part.tag in NO_TEXT:
            if part.tag not in INLINE:
                end_block()
        else:
            if part.tag in ("br", "td", "th"):
                running.append(" ")
            if not part.is_inline():
                end_block()
                within.append(part)
            elif part.is_named_other():
                continue
            links += part.tag == "a"
            waiting.append(iter(part.inside))
            opened.append(part)
    return blocks


def article_blocks(blocks: list[Block], template: frozenset[str] | None) -> list[Block]:
    """The blocks that belong to the article, given the keys of the host's template if it is known."""
    if template:
        blocks = [block for block in blocks if block.key() not in template]
    weights, titled = Counter(), set()
    for block in blocks:
        for element in block.within:
            weights[element] += block.weight
        if block.within[-1].tag in HEADINGS:
            titled.update(block.within)
    # What holds the article is no menu or form, whatever it is called. Small articles are teasers.
    holders, most, articles = set(), set(), {}
    for block in blocks:
        for i, element in enumerate(block.within):
            if element.is_comments:
                break
            if element.is_article:
                articles[element] = block.within[: i + 1]
    largest = max((weights[x] for x in articles), default=0)
    for element, around in articles.items():
        if 2 * weights[element] >= largest:
            holders.update(around)
    # Nor is what holds most of the text of the article, or of a page without article elements.
    for element, weight in weights.items():
        if 2 * weight > (largest if articles else weights[blocks[0].within[0]]):
            if not element.is_comments and element.tag not in ("nav", "aside", "footer"):
                most.add(element)
    for block in blocks:
        if not articles or any(element in articles for element in block.within):
            holders.update(most.intersection(block.within))
    judged: dict[Element, bool] = {}

    def is_content(element: Element, in_article: bool) -> bool:
        if element in holders:
            return True
        # The template tells site headers from those of articles; without it, their headings do.
        may_be_header = in_article or template is not None or element in titled
        if element.tag in NO_CONTENT or (element.tag == "header" and not may_be_header):
            return False
        return not element.is_named_other(HEADER_WORDS if may_be_header else frozenset())

    kept = []
    for block in blocks:
        in_article = False
        for element in block.within:
            if element not in judged:
                judged[element] = is_content(element, in_article)
            if not judged[element]:
                break
            in_article = in_article or element.is_article
        else:
            kept.append(block)
    return kept


class Shape:
    """An element for alignment: neighbours with one label are merged."""

    __slots__ = ("below", "blocks", "label")

    def __init__(self, label: str):
        self.label, self.below, self.blocks = label, [], {}


def page_shape(blocks: list[Block]) -> Shape:
    """The tree of the elements that hold text."""
    top = Shape("html")
    for block in blocks:
        shape = top
        for element in block.within[1:]:
            if not shape.below or shape.below[-1].label != element.label:
                shape.below.append(Shape(element.label))
            shape = shape.below[-1]
        shape.blocks[block.text] = block.key()
    return top


def align(a: Shape, b: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the most nodes that can be paired in order, and the pairs."""
    found: dict[tuple[int, int], tuple[int, list[tuple[Shape, Shape]]]] = {}
    waiting = [(a, b, False)]  # pages may be nested too deeply for a recursion
    while waiting:
        x, y, below_done = waiting.pop()
        if x.label != y.label:
            found[id(x), id(y)] = (0, [])
        elif not below_done:
            waiting.append((x, y, True))
            waiting += [(inner, other, False) for inner in x.below for other in y.below]
        else:
            best = [[(0, []) for _ in range(len(y.below) + 1)] for _ in range(len(x.below) + 1)]
            for i, inner in enumerate(x.below, 1):
                for j, other in enumerate(y.below, 1):
                    size, pairs = found.pop((id(inner), id(other)))
                    before = best[i - 1][j - 1]
                    options = [best[i - 1][j], best[i][j - 1], (before[0] + size, before[1] + pairs)]
                    best[i][j] = max(options, key=lambda option: option[0])
            found[id(x), id(y)] = (best[-1][-1][0] + 1, [(x, y), *best[-1][-1][1]])
    return found[id(a), id(b)]


def are_copies(a: list[Block], b: list[Block]) -> bool:
    """Whether what differs between two pages is an edited or equal article, and so tells nothing of the template."""

    def runs(blocks: list[Block]) -> set[tuple[str, ...]]:
        words = [block.text.split() for block in blocks]
        return {tuple(x[i : i + 3]) for x in words for i in range(max(len(x) - 2, 1))}

    a_runs, b_runs = runs(a), runs(b)
    return 2 * len(a_runs & b_runs) >= min(len(a_runs), len(b_runs))


def induce_wrapper(pages: list[str]) -> dict[str, list[str]] | None:
    """The template and the content region of pages made from one template; None if they do not tell it.

    ``template`` has the keys of the blocks that are on all pages, and ``region`` the labels
    from the root down to the smallest container of all other text of the articles.
    """
    blocks = [text_blocks(parse(page)) for page in pages]
    shapes = [page_shape(x) for x in blocks]
    template = None
    for other, shape in zip(blocks[1:], shapes[1:], strict=True):
        same = {key for a, b in align(shapes[0], shape)[1] for text, key in a.blocks.items() if text in b.blocks}
        rest = [[x for x in article_blocks(page, frozenset()) if x.key() not in same] for page in (blocks[0], other)]
        if not are_copies(*rest):
            template = same if template is None else template & same
    if template is None:
        return None
    chains = []
    for page in blocks:
        if kept := article_blocks(page, frozenset(template)):
            shared = os.path.commonprefix([[id(x) for x in block.within] for block in kept])
            chains.append([(x.label, x.tag) for x in kept[0].within[: len(shared)]])
    region = os.path.commonprefix(chains)
    while region and region[-1][1] not in CONTAINERS:
        region.pop()
    return {"template": sorted(template), "region": [label for label, _ in region]}


def with_shared_headings(found: list[Block], blocks: list[Block], template: frozenset[str]) -> list[Block]:
    """``found`` with the template's headings that stand between its blocks.

    Articles of one host often share headings such as "Conclusion". One belongs to the
    article if the element around it also holds the text before and after it.
    """
    kept, complete, waiting = {id(block) for block in found}, [], []
    for block in blocks:
        if id(block) in kept:
            if complete:
                around = set(complete[-1].within) & set(block.within)
                complete += [x for x in waiting if x.within[-2] in around and x.key() in template]
            complete.append(block)
            waiting = []
        elif block.within[-1].tag in HEADINGS:
            waiting.append(block)
    return complete


def extract_text(page: str, wrapper: dict[str, list[str]] | None) -> str:
    """The article text of a page, given the wrapper of its host.

    Pages without that region are searched for article or main elements, and else taken whole.
    """
    every, template = text_blocks(parse(page)), frozenset(wrapper["template"]) if wrapper else None
    blocks = article_blocks(every, template)
    found = blocks if wrapper else []
    for depth, label in enumerate(wrapper["region"] if wrapper else []):
        inner = [x for x in found if len(x.within) > depth and x.within[depth].label == label]
        if len({x.within[depth] for x in inner}) > 1:  # the text goes on from one to the next, with what stands between them
            break
        found = inner
    found = found or [x for x in blocks if any(element.is_article for element in x.within)] or blocks
    if template:
        found = with_shared_headings(found, every, template)
    return "\n\n".join(block.text for block in found)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    ``pages`` has ``page_id, url, html``. Blocks are joined by an empty line. Null
    and empty pages give an empty text. A page without a host in its url is
    extracted by itself. Repeated rows get a row each. Pages of any length and depth
    of nesting are read whole.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    marked = pages.filter("host IS NOT NULL AND html <> ''").withColumn("look", F.xxhash64("html"))
    # Different pages of each host, the first by their hash.
    looks = marked.select("host", "look").distinct()
    by_look = Window.partitionBy("host").orderBy("look")
    chosen = looks.withColumn("place", F.row_number().over(by_look)).filter(F.col("place") <= SAMPLE_PAGES).drop("place")
    samples = marked.join(stage(chosen, "page-samples"), ["host", "look"]).select("host", "look", "html")
    samples = samples.dropDuplicates(["host", "look"])

    def induce(sample: pd.DataFrame) -> pd.DataFrame:
        wrapper = induce_wrapper(sample.sort_values("look")["html"].tolist())
        return pd.DataFrame({"host": sample["host"].iloc[:1], "wrapper": json.dumps(wrapper)})

    wrappers = stage(samples.groupBy("host").applyInPandas(induce, "host string, wrapper string"), "page-wrappers")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wrappers = [json.loads(x) if isinstance(x, str) else None for x in batch["wrapper"]]
            texts = [extract_text(page, wrapper) for page, wrapper in zip(batch["html"], wrappers, strict=True)]
            yield pd.DataFrame(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(text) for text in texts]}
            )

    placed = pages.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    return placed.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the pages table."""
    return page_texts(read_corpus_table(spark, folder, "pages"))
