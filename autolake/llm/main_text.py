"""Main text of web pages, chosen by gradient-boosted trees over the nodes of the page.

Every block-level node gets features of its own subtree (length and density of text, links,
punctuation), its place (depth, siblings) and the words in its tag and attributes and those of its
ancestors. The trees give the chance that a node holds main text. Decoding then picks the likeliest
set of nodes in which nothing below a rejected node is kept.

The trees learn from pages that are put together here, of which the main text is known: articles in
many layouts among menus, adverts, notices, forms, comments and the like.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.llm.trees import TreeEnsemble
from autolake.sources.tables import read_table

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre search section select summary table tbody td "
    "textarea tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SILENT = frozenset("script style head title template noscript svg math iframe object canvas audio video".split())
#: Elements that may stand in a page's head; any other one ends it.
_IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Blocks that end when another of the same group starts.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS_ITEMS = frozenset("ul ol menu dl table tbody thead tfoot select".split())

#: Words in tags and attributes that mark what surrounds an article, and what holds it.
AROUND = frozenset(
    "ad ads advert advertisement adverts aside author-box banner breadcrumb breadcrumbs button comment comments consent cookie "
    "cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination pager "
    "popup promo promoted recommended related rail reply replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe tags teaser toolbar topbar trending widget widgets complementary contentinfo select textarea fieldset "
    "alert dialog toc".split()
)
WITHIN = frozenset("article articlebody body-text content copy entry main page post prose story text h1 h2 h3 p blockquote pre".split())

_TOKEN = re.compile(r"[a-z]+")
#: What a name says about the company of an element, not the element itself: a "post-with-sidebar" is a post.
_COMPANY = re.compile(r"(?<![a-z])(?:with|without|has|no|hide|show)[-_]?(?:[A-Z][a-z]*|(?<=[-_])[a-z]+)")
#: How the closing line of a page starts.
_CLOSING = re.compile(r"\s*(?:©|\(c\)|copyright)", re.IGNORECASE)


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: frozenset[str]
    children: int = 0
    place: int = 0
    text: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0


class PageReader(HTMLParser):
    """Block-level nodes of a page in page order; each run of text belongs to the innermost block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1, 0, frozenset())]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()  # tags of the open blocks but the body
        self.links = self.order = 0
        self.silent: list[str] = []  # the open silent element and what is open in it

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._ends_silence(tag):
            self.silent = []
        if self.silent:
            if tag not in _VOID:
                self.silent.append(tag)
            return
        if tag in _SILENT:
            self.silent.append(tag)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS and tag != "body":
            self._start_block(tag, attrs)

    def _ends_silence(self, tag: str) -> bool:
        """Whether the start of an element ends the silent one that is open, though its end tag is missing."""
        if self.silent == ["head"]:
            return tag not in _IN_HEAD
        drawing = self.silent[:1] in (["svg"], ["math"]) and not {"foreignobject", "desc", "title", "annotation-xml"} & set(self.silent)
        return drawing and tag in BLOCKS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _SILENT and (not self.silent or self._ends_silence(tag)):
            self.handle_starttag(tag, attrs)

    def _start_block(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.links = 0
        self.order += 1
        closed = _CLOSES.get(tag, ())
        if self.nodes[self.open[-1]].tag == "p":
            self._close(len(self.open) - 1)
        elif any(self.open_tags[t] for t in closed):
            for level in range(len(self.open) - 1, 0, -1):
                above = self.nodes[self.open[level]].tag
                if above in closed:
                    self._close(level)
                if above in closed or above in _HOLDS_ITEMS:
                    break
        if tag in _VOID:
            return
        parent = self.nodes[self.open[-1]]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop", "aria-label"))
        names = _COMPANY.sub("", names)
        self.nodes.append(Node(tag, self.open[-1], parent.depth + 1, frozenset(_TOKEN.findall(names.lower())) | {tag}, place=parent.children))
        parent.children += 1
        self.open.append(len(self.nodes) - 1)
        self.open_tags[tag] += 1

    def _close(self, level: int) -> None:
        """End the open block at a level and those inside it."""
        self.open_tags.subtract(self.nodes[i].tag for i in self.open[level:])
        del self.open[level:]

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag) :]
            return
        if self.silent and tag in BLOCKS and self.open_tags[tag]:
            self.silent = []  # the block around the silent element ends
        if self.silent:
            return
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.order += 1
            if self.open_tags[tag]:
                self._close(next(level for level in range(len(self.open) - 1, 0, -1) if self.nodes[self.open[level]].tag == tag))

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            node = self.nodes[self.open[-1]]
            node.text.append((self.order, data))
            node.linked += self.links * len(data)


def read_page(html: str | None) -> list[Node]:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader.nodes


FEATURES = (
    "around", "within", "above_around", "above_within", "depth", "place", "siblings", "children", "length", "density",
    "link_share", "stops", "parent_length_share", "text_before", "closing",
)


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row of ``FEATURES`` per node; parents come before their children in ``nodes``."""
    size = len(nodes)
    length, linked, stops, below, closing = (np.zeros(size) for _ in range(5))
    for i in range(size - 1, -1, -1):
        node = nodes[i]
        text = "".join(t for _, t in node.text)
        length[i] += len(text)
        linked[i] += node.linked
        stops[i] += text.count(".") + text.count(",")
        below[i] += 1
        closing[i] = bool(_CLOSING.match(text))
        if node.parent >= 0:
            for total in (length, linked, stops, below):
                total[node.parent] += total[i]
    around = [len(n.words & AROUND) for n in nodes]
    within = [len(n.words & WITHIN) for n in nodes]
    above = np.zeros((size, 2))
    before = np.zeros(size)
    passed = 0
    for i, node in enumerate(nodes):
        before[i] = passed
        passed += sum(len(t) for _, t in node.text)
        if node.parent > 0:
            above[i] = above[node.parent] + (around[node.parent], within[node.parent])
    parent = np.array([max(n.parent, 0) for n in nodes])
    return np.column_stack([
        around, within, above, [n.depth for n in nodes], [n.place for n in nodes], [nodes[max(n.parent, 0)].children for n in nodes],
        [n.children for n in nodes], np.log1p(length), length / below, linked / np.maximum(length, 1), stops / np.maximum(length, 1),
        length / np.maximum(length[parent], 1), before / max(passed, 1), closing,
    ]).astype(np.float64)


def decode(nodes: list[Node], chance: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which the nodes below a rejected one are rejected too."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chance), np.log(1 - chance)
    best = keep.copy()
    for i in range(len(nodes) - 1, 0, -1):
        drop[nodes[i].parent] += drop[i]
        best[nodes[i].parent] += max(best[i], drop[i])
    kept = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        kept[i] = (node.parent < 0 or kept[node.parent]) and best[i] > drop[i]
    return kept


def block_text(nodes: list[Node], kept: np.ndarray) -> str:
    """Text of the kept nodes: blocks in page order, one per line, white space inside a block as one space."""
    blocks: dict[tuple[int, int], list[str]] = {}
    for i in np.flatnonzero(kept):
        for order, text in nodes[i].text:
            blocks.setdefault((order, int(i)), []).append(text)
    lines = (" ".join("".join(blocks[key]).split()) for key in sorted(blocks))
    return "\n".join(line for line in lines if line)


def _practice_page(rng: random.Random) -> tuple[str, set[str]]:
    """A page and the words of its main text, which occur nowhere else in it."""
    main: set[str] = set()
    serial = iter(range(1_000_000))

    def words(low: int, high: int, good: bool) -> str:
        own = [f"{'m' if good else 'x'}{next(serial)}{'abcdefghij'[: rng.randint(0, 9)]}" for _ in range(rng.randint(low, high))]
        main.update(own if good else ())
        return " ".join(w + rng.choice(["", "", "", "", ",", "."]) for w in own) + "."

    def attributes(names: list[str]) -> str:
        name = rng.choice(names)
        if rng.random() < 0.1:  # names that hold words of both kinds, as "content-sidebar-wrap" or "footer-text"
            other = rng.choice(sorted(AROUND - BLOCKS if name in WITHIN else WITHIN - BLOCKS))
            name = rng.choice([f"{name}-{other}", f"{other}-{name}"])
        return f' {rng.choice(["class", "class", "id"])}="{rng.choice(["", "site-", "page-"])}{name}{rng.choice(["", "", "-box", " wide"])}"'

    def noise() -> str:
        kind = rng.randrange(6)
        links = "".join(f"<li><a href='#'>{words(1, 3, False)}</a></li>" for _ in range(rng.randint(2, 9)))
        if kind == 0:
            return f"<nav{rng.choice(['', attributes(['menu', 'navbar'])])}><ul>{links}</ul></nav>"
        if kind == 1:
            inner = rng.choice([f"<ul>{links}</ul>", f"<h3>{words(1, 4, False)}</h3><p>{words(4, 60, False)}</p>", words(3, 40, False)])
            tag = rng.choice(["aside", "footer", "header", "form", "dialog"])
            return f"<{tag}>{inner}</{tag}>"
        tag = rng.choice(["div", "div", "section", "ul", "p"])
        inner = links if tag == "ul" else words(2, 60, False) if tag == "p" else rng.choice(
            [words(2, 40, False), f"<p>{words(3, 80, False)}</p>" * rng.randint(1, 3), f"<h4>{words(1, 4, False)}</h4><ul>{links}</ul>"])
        return f"<{tag}{attributes(sorted(AROUND - BLOCKS))}>{inner}</{tag}>"

    def block() -> str:
        kind = rng.randrange(12)
        if kind == 0:
            return f"<ul>{''.join(f'<li>{words(1, 15, True)}</li>' for _ in range(rng.randint(2, 6)))}</ul>"
        if kind == 1:
            return f"<blockquote>{words(3, 40, True)}</blockquote>"
        if kind == 2:
            return f"<h2>{words(1, 8, True)}</h2>"
        if kind == 3:
            return f"<p>{words(1, 20, True)} <a href='#'>{words(1, 4, True)}</a></p>"
        if kind == 4:
            return f"<table><tr><td>{words(1, 5, True)}</td><td>{words(1, 5, True)}</td></tr></table>"
        return f"<p>{'Copyright ' * (rng.random() < 0.02)}{words(1, rng.choice([3, 30, 150] * 10 + [6000]), True)}</p>"

    if rng.random() < 0.2:  # nothing but plain elements: a menu and a closing line around the text
        menu = "".join(f"<a href='#'>{words(1, 3, False)}</a> " for _ in range(rng.randint(2, 9)))
        menu = rng.choice([f"<div>{menu}</div>", f"<ul>{menu.replace('<a', '<li><a').replace('</a> ', '</a></li>')}</ul>", f"<div><div>{menu}</div></div>"])
        tag = rng.choice(["div", "p"])
        text = "".join(f"<{tag}>{words(8, 80, True)}</{tag}>" for _ in range(rng.randint(2, 12)))
        title = f"<{rng.choice(['h1', 'h2', 'div'])}>{words(2, 10, True)}</>"
        title = title.replace("</>", f"</{title[1:title.index('>')]}>")
        text = rng.choice([f"<div>{title}{text}</div>", f"<div><div>{title}{text}</div></div>", f"<div>{title}<div>{text}</div></div>"])
        last = f"<div>{rng.choice(['© ', 'Copyright ', '(c) ', ''])}{words(2, 9, False)}</div>"
        page = menu * (rng.random() < 0.9) + text + rng.choice([last, f"<div>{last}</div>", menu, ""])
        return (f"<div>{page}</div>" if rng.random() < 0.5 else page), main
    blocks = [f"<h1>{words(1, 12, True)}</h1>"] * (rng.random() < 0.9) + [block() for _ in range(rng.randint(1, 14))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        blocks.insert(rng.randint(1, len(blocks)), noise())
    body = "".join(blocks)
    for _ in range(rng.choice([0, 1, 1, 2])):
        tag = rng.choice(["article", "main", "div", "section"])
        names = attributes(sorted(WITHIN - BLOCKS)) if tag in ("div", "section") or rng.random() < 0.3 else ""
        body = f"<{tag}{names}>{body}</{tag}>"
    before, after = ("".join(noise() for _ in range(rng.randint(0, 4))) for _ in range(2))
    page = before + body + after
    return (f"<div{rng.choice(['', ' class=wrapper'])}>{page}</div>" if rng.random() < 0.3 else page), main


def practice_nodes(pages: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of the nodes of made-up pages, and whether each holds main text."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        html, main = _practice_page(rng)
        nodes = read_page(html)
        holds = np.zeros(len(nodes), bool)
        for i in range(len(nodes) - 1, -1, -1):
            own = re.findall(r"\w+", "".join(t for _, t in nodes[i].text))
            holds[i] |= any(w in main for w in own)
            if holds[i] and nodes[i].parent >= 0:
                holds[nodes[i].parent] = True
        rows.append(node_features(nodes))
        labels.append(holds)
    return np.concatenate(rows), np.concatenate(labels)


def fit_main_text(spark: SparkSession, pages: int = 800, seed: int = 11) -> TreeEnsemble:
    """Trees fitted on ``pages`` made-up pages; the same arguments give the same trees."""
    features, labels = practice_nodes(pages, seed)
    table = pa.table({"label": labels.astype(float), "values": list(features)})
    rows = spark.createDataFrame(table).select("label", array_to_vector("values").alias("vector"))
    boosting = GBTClassifier(featuresCol="vector", maxIter=12, maxDepth=4, stepSize=0.3, seed=seed)
    # In one partition, as the trees would else depend on how a cluster deals the rows.
    return TreeEnsemble.from_model(boosting.fit(rows.coalesce(1).cache()))


def extract(pages, trees: TreeEnsemble) -> list[str]:
    """Main text of each page; empty for null, empty and rejected pages."""
    read = [read_page(html) for html in pages]
    if not read:
        return []
    chances = trees.probability(np.concatenate([node_features(nodes) for nodes in read]))
    ends = np.cumsum([len(nodes) for nodes in read])[:-1]
    return [block_text(nodes, decode(nodes, chance)) for nodes, chance in zip(read, np.split(chances, ends), strict=True)]


def main_text(html: Column | str, trees: TreeEnsemble) -> Column:
    """Main text of an HTML column, see ``extract``."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series(extract(pages, trees), dtype=object)

    return text(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters; repeated rows are answered alike, null and empty pages with no text."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return pages.select("page_id", "url", main_text("html", fit_main_text(spark)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
