"""Main text of web pages by aligning the pages of a host with each other."""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.url_aliases import url_parts

_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|iframe|svg|select)\b.*?(?:</\1\s*>|$)"
    r"|<[/!?]?[a-z](?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+>|<![^>]*>",
    re.S | re.I,
)
_NAME = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s>=])|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Elements that hold no article text.
_ASIDE = set("head title nav footer aside form button dialog menu object canvas".split())
_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# How many places an element may lie off its proportional place among siblings and still match.
_REACH = 32
# Words in a class, id or role that mark menus, headers, footers, notices, adverts and comments.
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal"
    r"|nav\w*|menu|breadcrumbs?|sidebar|aside|complementary|footer|contentinfo|header|masthead|comments?"
    r"|disqus|repl(?:y|ies)|share|sharing|social|related|recommended|newsletter|subscribe|signup|login"
    r"|search|pagination|pager|widget|toolbar)(?:$|[\s_-])",
    re.I,
)


class Node:
    """An element, or a block of text with no tag of its own.

    ``aside`` elements hold no article text. ``hint`` is a word that often, but not always,
    marks such an element. ``heading`` marks the text of a heading.
    """

    __slots__ = ("tag", "text", "children", "aside", "hint", "heading")

    def __init__(self, tag: str, text: str = "", aside: bool = False, hint: str = "", heading: bool = False):
        self.tag, self.text, self.aside, self.hint, self.heading = tag, text, aside, hint, heading
        self.children: list[Node] = []


def parse(page: str) -> Node:
    """The block structure of a page; inline elements belong to the text around them."""
    root = Node("html")
    open_nodes, words = [root], []
    inside: Counter[str] = Counter()

    def flush() -> None:
        text = " ".join(entities.unescape("".join(words)).split())
        words.clear()
        if text:
            open_nodes[-1].children.append(Node("", text, heading=open_nodes[-1].tag in _HEADINGS))

    def close() -> str:
        tag = open_nodes.pop().tag
        inside[tag] -= 1
        return tag

    at = 0
    for match in _TAG.finditer(page):
        words.append(page[at : match.start()])
        at = match.end()
        name = _NAME.match(match[0])
        if match[1] or not name:
            continue
        closing, tag = name[1], name[2].lower()
        if tag in _INLINE:
            if tag == "br":
                words.append(" ")
            continue
        flush()
        if closing:
            while inside[tag] and close() != tag:
                pass
            continue
        last = open_nodes[-1].tag
        if last == "p" or last == tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
            close()
        if tag in _VOID or tag == "html" or tag == "body" and inside[tag]:
            continue
        aside = tag in _ASIDE or tag == "header" and not any(inside[main] for main in _MAIN)
        hint = ""
        if tag not in _MAIN and tag != "body":
            for mark in _MARKS.finditer(match[0]):
                value = mark[2] or mark[3] or mark[4] or ""
                # A class that is such a word is clear; an id or a compound may name a topic.
                aside = aside or mark[1].lower() != "id" and any(map(_BOILERPLATE.fullmatch, value.split()))
                found = _BOILERPLATE.search(value)
                hint = hint or (found[0].strip(" _-").lower() if found else "")
        node = Node(tag, aside=aside or bool(_HIDDEN.search(match[0])), hint=hint)
        open_nodes[-1].children.append(node)
        open_nodes.append(node)
        inside[tag] += 1
    words.append(page[at:])
    flush()
    return root


class TreeMatcher:
    """Simple tree matching: the most nodes that match in order under matching parents.

    Subtrees that are equal apart from their text share a number, so each two kinds are
    compared once. Equal siblings at both ends of two lists match at once, which loses nothing;
    between them an element is compared with those up to ``_REACH`` places from its own. Time
    grows with the number of siblings, not its square, and no call nests with the depth.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.heads: list[tuple[str, bool]] = []
        self.children: list[tuple[int, ...]] = []
        self.sizes: list[int] = []
        self.scores: dict[tuple[int, int], int] = {}

    def number(self, root: Node) -> dict[int, int]:
        """The number of every subtree, by the identity of its node."""
        order, waiting, found = [], [root], {}
        while waiting:
            node = waiting.pop()
            order.append(node)
            waiting += [] if node.aside else node.children
        for node in reversed(order):
            below = () if node.aside else tuple(found[id(child)] for child in node.children)
            own = self.numbers.setdefault((node.tag, node.aside, below), len(self.heads))
            if own == len(self.heads):
                self.heads.append((node.tag, node.aside))
                self.children.append(below)
                self.sizes.append(1 + sum(self.sizes[child] for child in below))
            found[id(node)] = own
        return found

    def _known(self, x: int, y: int) -> int | None:
        if x == y:
            return self.sizes[x]
        return self.scores.get((x, y)) if self.heads[x] == self.heads[y] else 0

    def _ends(self, x: int, y: int) -> tuple[int, int]:
        """How many children are equal from the start, and from the end."""
        a, b = self.children[x], self.children[y]
        most, start, stop = min(len(a), len(b)), 0, 0
        while start < most and a[start] == b[start]:
            start += 1
        while stop < most - start and a[-1 - stop] == b[-1 - stop]:
            stop += 1
        return start, stop

    def _windows(self, x: int, y: int) -> list[tuple[int, range]]:
        """Each child between the equal ends, with the places of those it may match."""
        start, stop = self._ends(x, y)
        rows, columns = (len(self.children[k]) - start - stop for k in (x, y))
        middle = [start + k * columns // rows for k in range(rows)]
        end = start + columns
        return [
            (start + k, range(max(start, at - _REACH), min(end, at + _REACH + 1))) for k, at in enumerate(middle)
        ]

    def _match(self, x: int, y: int) -> tuple[int, list[tuple[int, int]]]:
        """The best score of the children of two nodes, and the places that match."""
        a, b = self.children[x], self.children[y]
        start, stop = self._ends(x, y)
        pairs = [(k, k) for k in range(start)] + [(len(a) - k, len(b) - k) for k in range(1, stop + 1)]
        total = sum(self.sizes[a[k]] for k, _ in pairs)
        windows = self._windows(x, y)
        if len(b) == start + stop or not windows:
            return total, pairs
        # Row i holds the best scores of the first i children with those up to each place.
        firsts, best = [start], [[0] * (len(b) - stop - start + 1)]
        value = lambda i, j: best[i][min(j - firsts[i], len(best[i]) - 1)]
        for i, (k, window) in enumerate(windows):
            row = [value(i, window.start)]
            for j in window:
                row.append(max(row[-1], value(i, j + 1), value(i, j) + self._known(a[k], b[j])))
            firsts.append(window.start)
            best.append(row)
        total += best[-1][-1]
        i, j = len(windows), len(b) - stop
        while i:
            j = min(j, firsts[i] + len(best[i]) - 1)
            score = self._known(a[start + i - 1], b[j - 1]) if j > firsts[i] else 0
            if score and value(i, j) == value(i - 1, j - 1) + score:
                pairs.append((start + i - 1, j - 1))
                i, j = i - 1, j - 1
            elif value(i, j) == value(i - 1, j):
                i -= 1
            else:
                j -= 1
        return total, pairs

    def _compare(self, x: int, y: int) -> None:
        """Score two subtrees, after all those below them that may match."""
        waiting = [(x, y)]
        while waiting:
            x, y = waiting[-1]
            if self._known(x, y) is not None:
                waiting.pop()
                continue
            a, b = self.children[x], self.children[y]
            near = {(a[k], b[j]) for k, window in self._windows(x, y) for j in window}
            unknown = [pair for pair in near if self._known(*pair) is None]
            if unknown:
                waiting += unknown
            else:
                self.scores[x, y] = 1 + self._match(x, y)[0]

    def align(self, a: Node, b: Node) -> list[tuple[Node, Node]]:
        """The nodes of two trees that match each other."""
        kinds, others = self.number(a), self.number(b)
        self._compare(kinds[id(a)], others[id(b)])
        matched, waiting = [], [(a, b)] if self._known(kinds[id(a)], others[id(b)]) else []
        while waiting:
            x, y = waiting.pop()
            matched.append((x, y))
            places = self._match(kinds[id(x)], others[id(y)])[1]
            waiting += [(x.children[i], y.children[j]) for i, j in places]
        return matched


def _blocks(node: Node) -> Iterator[Node]:
    waiting = [node]
    while waiting:
        node = waiting.pop()
        if node.text:
            yield node
        waiting += [child for child in reversed(node.children) if not child.aside]


def _hinted(node: Node) -> Iterator[Node]:
    waiting = [node]
    while waiting:
        node = waiting.pop()
        if node.hint:
            yield node
        waiting += [child for child in node.children if not child.aside]


def _regions(node: Node) -> Iterator[Node]:
    waiting = [node]
    while waiting:
        node = waiting.pop()
        if node.tag in _MAIN:
            yield node
        else:
            waiting += [child for child in reversed(node.children) if not child.aside]


def traits(tree: Node, example: Node) -> dict[int, int]:
    """What may recur on other pages of the host: a key for each block and each hinted element.

    It is a hash of the text, or of the tag and the hint, and of the place: the element of
    the example page that the surroundings are aligned with. So a notice keeps its key when
    the number of paragraphs before it changes.
    """
    waiting, number = [example], {}
    while waiting:
        node = waiting.pop()
        number[id(node)] = len(number)
        waiting += node.children
    place = {id(x): number[id(y)] for x, y in TreeMatcher().align(tree, example)}
    keys, walk = {}, [(tree, 0, 0)]
    while walk:
        node, outer, inner = walk.pop()
        if node.text or node.hint:
            what = f"{outer} {node.text}" if node.text else f"{inner}<{node.tag} {node.hint}"
            keys[id(node)] = xxhash.xxh64_intdigest(what.encode("utf-8", "replace")) >> 1
        own = place.get(id(node), inner)
        walk += [(child, inner, own) for child in node.children if not child.aside]
    return keys


def content(region: Node, keys: dict[int, int], template: set[int] | None) -> list[Node]:
    """The blocks of a region that aren't template.

    A heading belongs to the text below it: one that recurs, such as "Background", stays if
    content follows and either an article element or earlier content holds it.
    """
    blocks = list(_blocks(region))
    own = [not template or keys.get(id(block)) not in template for block in blocks]
    first = 0 if region.tag in _MAIN else own.index(True) if True in own else len(own)
    for k in range(len(blocks) - 2, first - 1, -1):
        own[k] = own[k] or blocks[k].heading and own[k + 1]
    return [block for block, kept in zip(blocks, own, strict=True) if kept]


def extract(page: str, example: Node | None, template: set[int] | None) -> str:
    """The article of a page, given an example page and the recurring traits of its host.

    Blocks that recur are template, others and the headings above them are content. The region (``article`` or
    ``main``) with most content is the article; without regions the whole page is. Hinted
    elements are left out if they recur too. ``template`` is None for a host with too few
    pages to tell: then the hints alone decide. A page without any content of its own is a
    copy, and its blocks are kept.
    """
    tree = parse(page)
    keys = traits(tree, example) if example and template is not None else {}
    waiting = [tree]
    while waiting:
        node = waiting.pop()
        node.aside = node.aside or bool(node.hint) and (template is None or keys.get(id(node)) in template)
        waiting += [child for child in node.children if not node.aside]
    regions = list(_regions(tree)) or [tree]
    sizes = [(sum(len(b.text) for b in content(r, keys, template)), sum(len(b.text) for b in _blocks(r))) for r in regions]
    chosen = regions[max(range(len(regions)), key=lambda k: (sizes[k], -k))]
    return "\n".join(block.text for block in content(chosen, keys, template) or _blocks(chosen))


def main_texts(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: its id, url, ``text`` of the article and ``n_chars``.

    Blocks of the article are joined by line feeds; white space inside a block is one space.
    Every page is aligned with one of median length of its host, and each text is counted
    with its place over all different pages of the host. It is template on at least three
    pages and a tenth of all, and on half of them where pages are few, so that some copies
    of an article do not make its text template. A host with fewer than three different
    pages has too little to compare, and only the marked parts are left out. A null or empty
    page gives an empty text; repeated rows give repeated results; other columns are not
    read. An empty table gives an empty result.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        url_parts(F.col(url_col))[0].alias("host"),
    )
    filled = rows.where("html <> ''").select("host", "html", F.length("html").alias("size"))
    # Stored, here and below, so that the joins deal the pages anew: joined straight to the
    # aggregation, all pages of a very large host would have to stay in one task.
    middle = stored(
        filled.groupBy("host").agg(F.percentile_approx("size", 0.5).alias("middle")), "host-lengths"
    )
    nearest = F.struct(F.abs(F.col("size") - F.col("middle")), F.xxhash64("html"))
    examples = stored(
        filled.join(middle, "host").groupBy("host").agg(F.min_by("html", nearest).alias("example")),
        "host-examples",
    )

    def note(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = lru_cache(64)(parse)
        for frame in frames:
            found = []
            for host, page, example in zip(frame["host"], frame["html"], frame["example"], strict=True):
                parsed = parse(page)
                texts = "\n".join(block.text for block in _blocks(parsed))
                same = xxhash.xxh64_intdigest(texts.encode("utf-8", "replace")) >> 1
                hints = {id(node) for node in _hinted(parsed)}
                keys = {(key, at in hints) for at, key in traits(parsed, tree(example)).items()}
                found += [(host, same, key, hint) for key, hint in keys] + [(host, same, -1, False)]
            yield pd.DataFrame(found, columns=["host", "page", "key", "hint"])

    counted = stored(
        filled.join(examples, "host")
        .select("host", "html", "example")
        .mapInPandas(note, "host string, page long, key long, hint boolean")
        .distinct()
        .groupBy("host", "key", "hint")
        .agg(F.count(F.lit(1)).alias("on"))
        .where("on >= 3"),
        "recurring-traits",
    )
    totals = counted.where("key = -1").select("host", F.col("on").alias("all"))
    wide = F.greatest(F.least(F.col("all") / 2, F.lit(10)), F.col("all") / 10)
    template = (
        counted.join(totals, "host")
        .where(F.col("hint") | (F.col("on") >= wide))
        .groupBy("host")
        .agg(F.collect_set("key").alias("template"))
    )
    known = stored(examples.join(template, "host", "left"), "host-templates")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = lru_cache(64)(parse)
        for frame in frames:
            texts = [
                extract(page, example and tree(example), None if keys is None else set(keys))
                for page, example, keys in zip(frame["html"], frame["example"], frame["template"], strict=True)
            ]
            yield pd.DataFrame(
                {"id": frame["id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]}
            )

    kind = pages.schema[id_col].dataType.simpleString()
    return (
        rows.join(known, "host", "left")
        .select("id", "url", "html", "example", "template")
        .mapInPandas(read, f"id {kind}, url string, text string, n_chars long")
        .withColumnsRenamed({"id": id_col, "url": url_col})
    )
