"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Pages with the same structure form a group, and a
few pages of each frequent group of a host serve as reference trees. Every page is aligned
with those of the closest group by simple tree matching: two nodes match if their labels do,
and the children of matched nodes are matched in order so that the most nodes correspond in
all levels below; among equal choices the one with the most equal texts wins. The pages vote
on each reference node: if its own text is the same nearly everywhere, the node is part of the
template; nodes with varying text are slots that hold content. A page's text is what its slots
and unmatched nodes hold.

Varying text also fills menus, adverts and reader comments. Their subtrees are left out by
their role. Marked articles are evidence: what remains outside them is left out too if it is
short beside the longest article.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragtrace.llm.common import stored

#: Elements that never hold the article, and words in class, id or role that mark such parts.
SKIPPED_TAGS = frozenset("head title script style noscript template nav header footer aside form button select textarea iframe svg object menu dialog".split())
SKIPPED_ROLES = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo|menu|nav\w*|breadcrumbs?|header|footer|sidebar|side|cookies?|consent|notice|popup|modal|comments?|replies|related|share|social|newsletter|subscribe|login|search)(?:$|[\s_-])", re.I)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements that an opening tag of the same kind closes.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

#: Share of a host's pages on which a node must read the same to be template, and the fewest such pages.
CONSTANT, FEWEST = 0.8, 5
#: Elements of running text; without a name they say nothing about a page's template.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption".split())
#: Groups of a host that give references, references of each, and levels that tell groups apart.
GROUPS, EXAMPLES, LEVELS = 4, 3, 12
#: Text outside articles counts if it has more than this share of the longest article's length.
OUTSIDE = 0.5
#: Larger tables of two child lists are split in halves, so that memory grows with the lists only.
MAX_GRID = 1 << 20
#: Reference trees of so many characters stay in memory, and so many different subtrees.
MAX_TREES, MAX_SHAPES = 8 << 20, 100_000
#: Reference pages go to every executor up to this many bytes in all.
MAX_BROADCAST = 32 << 20
#: Beyond it, the pages of each host are dealt over this many groups.
SPREAD = 64
_SPACE = re.compile(r"\s+")


class Node:
    """An element with its label, its children and the pieces of text directly inside it."""

    __slots__ = ("children", "label", "own", "shape", "skipped", "tag", "text", "whole")

    def __init__(self, tag: str, label: str, skipped: bool) -> None:
        self.tag, self.label, self.skipped, self.children, self.text = tag, label, skipped, [], []


class _Tree(HTMLParser):
    """Builds the tree and lists the text blocks in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.open = [self.root]
        self.blocks: list[list[tuple[Node, str]]] = [[]]
        self.articles: list[Node] = []
        self.within: list[Node | None] = [None]
        self.owner: list[Node | None] = [None]

    def _break(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
            self.owner.append(None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._break()
        if tag in VOID_TAGS:
            return
        if tag in SIBLINGS and self.open[-1].tag == tag:
            self._close(len(self.open) - 1)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        skipped = self.open[-1].skipped or tag in SKIPPED_TAGS or bool(names and tag not in ("html", "body", "article", "main") and SKIPPED_ROLES.search(names))
        node = Node(tag, f"{tag} {names}".strip(), skipped)
        self.open[-1].children.append(node)
        self.open.append(node)
        inside = self.within[-1]
        if tag in ARTICLE_TAGS and not skipped and inside is None:
            self.articles.append(node)
            inside = node
        self.within.append(inside)

    def _close(self, at: int) -> None:
        del self.open[at:], self.within[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._break()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._close(at)
                return
            if tag in INLINE_TAGS and self.open[at].tag not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        node.text.append(data)
        if not node.skipped:
            self.blocks[-1].append((node, data))
            self.owner[-1] = self.within[-1]


def parse(html: str) -> _Tree:
    """The tree of a page, however broken its markup is."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree


def _own_text(node: Node) -> str:
    return _SPACE.sub(" ", "".join(node.text)).strip()


def _in_order(root: Node) -> list[Node]:
    """The nodes of a tree without what skipped ones contain, parents first."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        if not node.skipped:
            waiting += node.children
    return nodes


def _following(best: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The next row of the table of best pairings."""
    row = np.zeros_like(best)
    np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights), out=row[1:])
    return row


def _best_pairs(n: int, m: int, weights: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """The pairing in order of n with m items that has the largest sum of weights."""
    out, waiting = [], [(0, n, 0, m)]
    while waiting:
        top, bottom, left, right = waiting.pop()
        if top == bottom or left == right:
            continue
        if bottom - top > 1 and (bottom - top) * (right - left) > MAX_GRID:
            middle = (top + bottom) // 2
            above = below = np.zeros(right - left + 1, np.int64)
            for i in range(top, middle):
                above = _following(above, weights(i)[left:right])
            for i in range(bottom - 1, middle - 1, -1):
                below = _following(below, weights(i)[left:right][::-1])
            cut = left + int((above + below[::-1]).argmax())
            waiting += [(top, middle, left, cut), (middle, bottom, cut, right)]
            continue
        rows = [np.zeros(right - left + 1, np.int64)]
        for i in range(top, bottom):
            rows.append(_following(rows[-1], weights(i)[left:right]))
        j = right - left
        for i in range(bottom - top, 0, -1):
            value = rows[i][j]
            if value == rows[i - 1][j]:
                continue
            j = int(np.searchsorted(rows[i], value))  # the first place that reaches the value is a pair
            if value != rows[i - 1][j]:
                out.append((top + i - 1, left + j - 1))
                j -= 1
    return out


class Matcher:
    """Simple tree matching; equal subtrees are compared once."""

    def __init__(self) -> None:
        self.ids: dict[tuple, int] = {}
        self.shapes: list[tuple[str, tuple[int, ...], int]] = []  # label, children, number of nodes
        self.scores: dict[tuple[int, int], int] = {}

    def measure(self, root: Node) -> Node:
        """Notes the shape, the own text and a hash of the whole text of every node."""
        for node in reversed(_in_order(root)):
            children = () if node.skipped else node.children
            key = (node.label, tuple([c.shape for c in children]))
            node.shape = self.ids.setdefault(key, len(self.shapes))
            if node.shape == len(self.shapes):
                self.shapes.append((*key, 1 + sum(self.shapes[c][2] for c in key[1])))
            node.own = "" if node.skipped else _own_text(node)
            texts = [c.whole for c in children if c.whole]
            node.whole = hash((node.own, *texts)) or 1 if node.own or texts else 0
        return root

    def _known(self, a: int, b: int) -> int | None:
        """Matching nodes of two shapes, if no lists have to be compared."""
        (label, below, size), (other, below_other, _) = self.shapes[a], self.shapes[b]
        if label != other:
            return 0
        if a == b:
            return size
        return self.scores.get((a, b)) if below and below_other else 1

    def score(self, a: int, b: int) -> int:
        """The most nodes of two shapes that match."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting[-1]
            if self._known(a, b) is None:
                x, y = self.shapes[a][1], self.shapes[b][1]
                open_pairs = [(i, j) for i in set(x) for j in set(y) if self._known(i, j) is None]
                if open_pairs:
                    waiting += open_pairs
                    continue
                rows, best = {i: np.array([self._known(i, j) for j in y], np.int64) for i in set(x)}, np.zeros(len(y) + 1, np.int64)
                for i in x:
                    best = _following(best, rows[i])
                self.scores[a, b] = 1 + int(best[-1])
            waiting.pop()
        return self._known(a, b)

    def pairs(self, a: list[Node], b: list[Node]) -> list[tuple[Node, Node]]:
        """Children of two matched nodes paired in order: most matching nodes, then most equal texts."""
        labels = [x.label for x in a]
        if labels == [y.label for y in b] and len(set(labels)) == len(labels):
            return list(zip(a, b, strict=True))
        common = {x.whole for x in a} & {y.whole for y in b}
        same = lambda x, y: x.shape == y.shape and (x.whole == y.whole or not (x.whole in common or y.whole in common))
        start, end = 0, 0  # equal shapes at either end belong to a best pairing if no equal text is elsewhere
        while start < min(len(a), len(b)) and same(a[start], b[start]):
            start += 1
        while end < min(len(a), len(b)) - start and same(a[-1 - end], b[-1 - end]):
            end += 1
        ends = [*zip(a[:start], b[:start], strict=True), *zip(a[len(a) - end :], b[len(b) - end :], strict=True)]
        a, b = a[start : len(a) - end], b[start : len(b) - end]
        if not a or not b:
            return ends
        unit, wholes, rows = min(len(a), len(b)) + 1, np.array([y.whole for y in b]), {}

        def weights(i: int) -> np.ndarray:
            x = a[i]
            if x.shape not in rows:
                scores = {shape: unit * self.score(x.shape, shape) for shape in {y.shape for y in b}}
                rows[x.shape] = np.array([scores[y.shape] for y in b], np.int64)
            return rows[x.shape] + ((wholes == x.whole) & (rows[x.shape] > 0)) if x.whole else rows[x.shape]

        return ends + [(a[i], b[j]) for i, j in _best_pairs(len(a), len(b), weights)]

    def align(self, reference: dict[Node, int], page: Node) -> list[tuple[int, Node, Node]]:
        """Matched nodes of a numbered reference and a page, without skipped parts; both are measured."""
        out, waiting = [], [(next(iter(reference)), page)]
        while waiting:
            a, b = waiting.pop()
            if not (a.skipped or b.skipped):
                out.append((reference[a], a, b))
                if a.children and b.children:
                    waiting += self.pairs(a.children, b.children)
        return out


def structure(root: Node) -> frozenset[str]:
    """The paths of a page's containers and named elements, which its template decides."""
    paths, waiting = set(), [(root, "", 0)]
    while waiting:
        node, path, level = waiting.pop()
        for c in node.children if level < LEVELS and not node.skipped else ():
            if c.tag not in INLINE_TAGS and (c.tag not in TEXT_TAGS or c.label != c.tag):
                below = f"{path}/{c.label}"
                paths.add(below)
                waiting.append((c, below, level + 1))
    return frozenset(paths)


def page_text(tree: _Tree, template: set[int]) -> str:
    """Text of the page's content blocks, joined by one space; ``template`` holds ids of nodes left out."""
    found, sizes = [], Counter()
    for block, owner in zip(tree.blocks, tree.owner, strict=True):
        text = _SPACE.sub(" ", "".join(data for node, data in block if id(node) not in template)).strip()
        if text:
            found.append((owner, text))
            sizes[owner] += len(text)
    outside = sizes.pop(None, 0) > OUTSIDE * max(sizes.values(), default=0)
    return " ".join(text for owner, text in found if outside or owner is not None)


def _structures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The structure of every page that has text, as a number, and how many paths it has."""
    for batch in batches:
        rows = []
        for host, key, html in zip(*(batch.column(c) for c in ("host", "key", "html")), strict=True):
            tree = parse(html.as_py())
            if any(data.strip() for block in tree.blocks for _, data in block):
                paths = structure(tree.root)
                rows.append((host.as_py(), key.as_py(), zlib.crc32("\n".join(sorted(paths)).encode("utf-8", "replace")), len(paths)))
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64(), pa.int32()))], ["host", "key", "structure", "paths"])


class _References:
    """The references of each host, parsed when a page needs them.

    They are given for all hosts, or come as rows ahead of the pages of their host.
    """

    def __init__(self, known: dict[str, list[dict]]) -> None:
        self.known, self.matcher, self.trees, self.size = known, Matcher(), {}, 0

    def _tree(self, html: str) -> tuple[dict[Node, int], frozenset[str]]:
        if html not in self.trees:
            root = self.matcher.measure(parse(html).root)
            self.trees[html] = {node: k for k, node in enumerate(_in_order(root))}, structure(root)
            self.size += len(html)
        return self.trees[html]

    def matches(self, host: str, html: str, root: Node, copies: bool = True) -> Iterator[tuple[dict, list[tuple[int, Node, Node]]]]:
        """The references of the closest group, each with its nodes that match the page."""
        references = self.known.get(host)
        if not references:
            return
        if self.size > MAX_TREES or len(self.matcher.shapes) > MAX_SHAPES or len(self.matcher.scores) > 10 * MAX_SHAPES:
            self.matcher, self.trees, self.size = Matcher(), {}, 0
        own = structure(root)
        near = lambda r: len(own & (paths := self._tree(r["html"])[1])) / (len(own | paths) or 1)
        closest = max(references, key=lambda r: (near(r), -r["no"]))["no"] // EXAMPLES if len(references) > EXAMPLES else None
        self.matcher.measure(root)
        for r in references:
            if (closest is None or r["no"] // EXAMPLES == closest) and (copies or r["html"] != html) and (r["nodes"] is None or r["nodes"]):
                yield r, self.matcher.align(self._tree(r["html"])[0], root)

    def pages(self, batch: pa.RecordBatch) -> Iterator[tuple[int, str, str]]:
        """Place in the batch, host and markup of its pages; references on the way are noted."""
        for k, (host, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True)):
            if "references" in batch.schema.names and batch.column("references")[k].is_valid:
                self.known = {host: batch.column("references")[k].as_py()}
            else:
                yield k, host, html or ""


def _votes(batches: Iterator[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
    """Per reference node: pages that match it, and those where it reads the same."""
    references, matched, equal = _References(known.value), Counter(), Counter()
    for batch in batches:
        for _, host, html in references.pages(batch):
            if host in references.known:
                for r, nodes in references.matches(host, html, parse(html).root, copies=False):  # a copy says nothing about what varies
                    for k, a, b in nodes:
                        if a.own:
                            matched[host, r["no"], k] += 1
                            equal[host, r["no"], k] += a.own == b.own
        if len(matched) > 100_000:
            yield _counted(matched, equal)
            matched, equal = Counter(), Counter()
    yield _counted(matched, equal)


def _counted(matched: Counter, equal: Counter) -> pa.RecordBatch:
    keys = list(matched)
    columns = [pa.array([k[i] for k in keys], t) for i, t in enumerate((pa.string(), pa.int32(), pa.int32()))]
    return pa.record_batch([*columns, pa.array([matched[k] for k in keys], pa.int64()), pa.array([equal[k] for k in keys], pa.int64())], ["host", "no", "node", "pages", "equal"])


def _extract(batches: Iterator[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
    references = _References(known.value)
    for batch in batches:
        places, texts = [], []
        for place, host, html in references.pages(batch):
            tree, template = parse(html), set()
            for r, nodes in references.matches(host, html, tree.root):
                constant = set(r["nodes"])
                # a constant node is template where it reads as on the other pages
                template |= {id(b) for k, a, b in nodes if k in constant and a.own == b.own}
            places.append(place)
            texts.append(page_text(tree, template))
        rows = batch.select(["page_id", "url"]).take(pa.array(places, pa.int64()))
        yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _with_references(rows: DataFrame, references: DataFrame, small: bool, step: Callable, schema: str) -> DataFrame:
    """Runs a step on all pages; they stay where they are if the references are small."""
    context = rows.sparkSession.sparkContext
    by_host = references.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("no", "html", "nodes"))).alias("references"))
    if small:
        known = {r["host"]: [x.asDict() for x in r["references"]] for r in by_host.collect()}  # at most ``max_broadcast`` bytes
        return rows.mapInArrow(partial(step, known=context.broadcast(known)), schema)
    deals = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))
    dealt = rows.withColumn("deal", F.pmod(F.xxhash64("page_id", "html"), F.lit(SPREAD))).unionByName(by_host.withColumn("deal", deals), allowMissingColumns=True)
    placed = dealt.repartition("host", "deal").sortWithinPartitions("host", "deal", F.col("references").isNull())
    return placed.mapInArrow(partial(step, known=context.broadcast({})), schema)


def _reference_pages(rows: DataFrame) -> DataFrame:
    """Pages of the most frequent structures of each host: host, no and html."""
    pages = rows.where("length(html) > 0").select("host", "html", F.xxhash64("html").alias("key"))
    found = pages.mapInArrow(_structures, "host string, key long, structure long, paths int")
    groups = found.groupBy("host", "structure").agg(F.count("*").alias("n"), F.max("paths").alias("paths"), F.min("key").alias("a"), F.max("key").alias("b"), F.min_by("key", F.xxhash64("key")).alias("c"))
    groups = stored(groups, "page-structures")
    totals = groups.groupBy("host").agg(F.sum("n").alias("total")).where(F.col("total") > FEWEST)  # fewer pages cannot show what is constant
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("n"), F.desc("paths"), "structure"))
    best = groups.join(totals, "host", "left_semi").withColumn("rank", rank).where(F.col("rank") <= GROUPS).where((F.col("rank") == 1) | (F.col("n") > FEWEST))
    picked = best.select("host", "rank", F.posexplode(F.array_distinct(F.array("a", "b", "c"))).alias("k", "key"))
    picked = picked.select("host", "key", ((F.col("rank") - 1) * EXAMPLES + F.col("k")).cast("int").alias("no"))
    return pages.join(picked, ["host", "key"]).groupBy("host", "no").agg(F.min("html").alias("html"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """Main text of every page: page_id, url and text.

    White space inside a block becomes one space, blocks are joined by one space in page
    order, character references are decoded. Missing or empty pages give an empty text, a
    missing url belongs to a host of its own. One row per input row; other columns are
    ignored. An empty table gives an empty result.

    The reference pages are sent to every executor if they have at most ``max_broadcast``
    bytes in all; otherwise pages and references are shuffled. The result is the same.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    references = stored(_reference_pages(rows), "reference-pages")
    total = references.agg(F.sum(F.octet_length("html") + F.octet_length("host"))).first()[0] or 0
    small = total <= max_broadcast
    votes = _with_references(rows, references.withColumn("nodes", F.lit(None).cast("array<int>")), small, _votes, "host string, no int, node int, pages long, equal long")
    summed = votes.groupBy("host", "no", "node").agg(F.sum("pages").alias("pages"), F.sum("equal").alias("equal"))
    constant = summed.where((F.col("pages") >= FEWEST) & (F.col("equal") >= CONSTANT * F.col("pages"))).groupBy("host", "no").agg(F.collect_list("node").alias("nodes"))
    constant = stored(constant, "template-nodes")
    wrappers = references.join(constant.select("host").distinct(), "host", "left_semi").join(constant, ["host", "no"], "left").withColumn("nodes", F.coalesce("nodes", F.array().cast("array<int>")))
    return _with_references(rows, wrappers, small, _extract, "page_id long, url string, text string")
